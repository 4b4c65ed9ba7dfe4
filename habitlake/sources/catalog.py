"""Catalog tables: create, scan, store query results, and refresh a namespace of results."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _name(namespace: str, table: str) -> str:
    return f"`{namespace}`.`{table}`"


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if it is missing; an existing one keeps its location and tables."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{where}")


def create_table(spark: SparkSession, namespace: str, table: str, schema: StructType,
                 replace: bool = False) -> None:
    """Create an empty Parquet table with a declared schema; ``replace`` drops an existing one first."""
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {_name(namespace, table)}")
    spark.catalog.createTable(f"{namespace}.{table}", source="parquet", schema=schema)


def scan_table(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """All rows of a stored table."""
    return spark.table(_name(namespace, table))


def create_table_as(df: DataFrame, namespace: str, table: str) -> None:
    """Store a query result as a table, replacing any earlier version of it."""
    df.write.mode("overwrite").format("parquet").saveAsTable(f"{namespace}.{table}")


def refresh_namespace(spark: SparkSession, namespace: str, results: dict[str, DataFrame],
                      location: str | None = None, parallel_writes: int = 4) -> DataFrame:
    """Rewrite each named result as a table of ``namespace`` and drop the namespace's other tables.

    Tables are replaced one by one, so readers of the other tables keep working,
    and other namespaces are never touched. Up to ``parallel_writes`` tables are
    written at once as concurrent Spark jobs, which keeps the cluster busy while
    small results commit. Column names and types come from each result's schema.
    Returns ``(namespace, table_name, row_count)`` read from the stored tables.
    """
    create_namespace(spark, namespace, location)
    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        for done in [pool.submit(create_table_as, df, namespace, table) for table, df in results.items()]:
            done.result()
    for t in spark.catalog.listTables(namespace):
        if t.name not in results and not t.isTemporary:
            spark.sql(f"DROP TABLE IF EXISTS {_name(namespace, t.name)}")
    counts = [scan_table(spark, namespace, table).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(namespace).alias("namespace"), F.lit(table).alias("table_name"), "row_count")
              for table in results]
    return reduce(DataFrame.unionByName, counts)
