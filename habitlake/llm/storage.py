"""Intermediate tables in the shared folder, and running totals over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitlake.session import run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it as read back.

    This cuts the lineage, computes expensive columns once and survives lost executors.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_position(df: DataFrame) -> DataFrame:
    """Add ``part`` and ``row``: the task that handled a row and the row's place in it.

    The positions hold only once ``df`` is stored; a recomputed scan may number anew.
    """
    position = F.monotonically_increasing_id()
    return df.select("*", F.shiftright(position, 33).cast("int").alias("part"),
                     position.bitwiseAND((1 << 33) - 1).alias("row"))


def join_same(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal ``keys``, NULL equal to NULL; the keys stay once."""
    other = {name: f"__{name}" for name in keys}
    condition = F.lit(True)
    for name, renamed in other.items():
        condition = condition & F.col(name).eqNullSafe(F.col(renamed))
    return left.join(right.withColumnsRenamed(other), condition, how).drop(*other.values())


def running_total(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``keys`` before a row.

    Rows follow ``part`` and ``row`` (see ``with_row_position``). Each part's total is
    summed first and only those totals are put in order per key, so no task ever holds
    all rows of a key.
    """
    totals = df.groupBy(*keys, "part").agg(F.sum(value).alias("__sum"))
    before = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(*keys, "part", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__base"))
    inside = (Window.partitionBy(*keys, "part").orderBy("row")
              .rowsBetween(Window.unboundedPreceding, -1))
    local = df.withColumn("__local", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return (join_same(local, bases, [*keys, "part"])
            .select(*df.columns, (F.col("__local") + F.col("__base")).alias(name)))
