"""Relational databases over JDBC: partitioned scans, batched appends and table re-creation.

These need the database's JDBC driver on the classpath and a reachable server.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Spark types and the column types a re-created target table uses for them.
SQL_TYPES = {
    T.StringType: "TEXT",
    T.LongType: "BIGINT",
    T.IntegerType: "INTEGER",
    T.DoubleType: "DOUBLE PRECISION",
    T.BooleanType: "BOOLEAN",
    T.DateType: "DATE",
    T.TimestampType: "TIMESTAMP",
}


def custom_schema(schema: T.StructType) -> str:
    """A ``customSchema`` option: the declared Spark types for the columns read."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def read_jdbc(spark: SparkSession, url: str, table: str, schema: T.StructType | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              predicates: list[str] | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Scan a table, in parallel when a numeric partition column or a list of predicates is given.

    A text key such as user_id cannot drive range partitioning, so pass
    ``predicates`` (for example hash buckets of the key) to split such scans.
    """
    props = dict(properties or {})
    if schema is not None:
        props["customSchema"] = custom_schema(schema)
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def column_types(schema: T.StructType, nullable_text_default: bool = True) -> str:
    """``createTableColumnTypes`` for a result: text and 64-bit integers as declared types.

    Nullable text columns keep the dialect's default type when
    ``nullable_text_default`` is set, since some databases refuse NULL in VARCHAR
    parameters bound as long text.
    """
    parts = []
    for f in schema.fields:
        sql = SQL_TYPES.get(type(f.dataType))
        if sql is None or (isinstance(f.dataType, T.StringType) and f.nullable and nullable_text_default):
            continue
        parts.append(f"{f.name} {sql}")
    return ", ".join(parts)


def recreate_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Drop and create ``table`` from the result's column names and types, with no rows."""
    writer = df.limit(0).write.mode("overwrite").option("truncate", "false")
    types = column_types(df.schema)
    if types:
        writer = writer.option("createTableColumnTypes", types)
    writer.jdbc(url, table, properties=properties or {})


def write_jdbc(df: DataFrame, url: str, table: str, batchsize: int = 10_000, num_partitions: int | None = None,
               properties: dict[str, str] | None = None) -> None:
    """Append all rows in batches, one connection per partition (at most ``num_partitions``)."""
    writer = df.write.mode("append").option("batchsize", batchsize)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    writer.jdbc(url, table, properties=properties or {})


def export_table(df: DataFrame, url: str, table: str, schema: T.StructType, batchsize: int = 10_000,
                 properties: dict[str, str] | None = None) -> DataFrame:
    """Recreate the target from the result, append the rows in batches, and read the table back."""
    recreate_jdbc_table(df, url, table, properties)
    write_jdbc(df, url, table, batchsize, properties=properties)
    return read_jdbc(df.sparkSession, url, table, schema=schema, properties=properties)
