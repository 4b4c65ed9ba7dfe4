"""Numbering rows and looking at neighbouring rows of a key, however many rows the key has.

A window over a key brings all its rows into one task. These functions use windows over
slices of a key instead and carry what the slices need to know about each other in one
row per slice, so a key with a third of all rows is spread like any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitlake.session import shared_dir


def _matches(left: str, right: str, names: list[str]) -> Column:
    """Equal ``names`` on two aliased sides, NULL equal to NULL."""
    return reduce(Column.__and__, (F.col(f"{left}.{n}").eqNullSafe(F.col(f"{right}.{n}")) for n in names))


def number_rows(df: DataFrame, keys: list[str], by: str, name: str = "number", slices: int = 1024) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... over the rows of equal ``keys``, without gaps.

    ``by`` tells the rows of a key apart; it deals them to ``slices`` and orders them
    there. The same rows get the same numbers in every run.
    """
    dealt = df.withColumn("_slice", F.pmod(F.xxhash64(by), F.lit(slices)).cast("int"))
    place = [*keys, "_slice"]
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    bases = dealt.groupBy(*place).agg(F.count(F.lit(1)).alias("_rows")).select(
        *place, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_base"))
    inside = dealt.withColumn("_inside", F.row_number().over(Window.partitionBy(*place).orderBy(by)) - 1)
    return (inside.alias("r").join(bases.alias("b"), _matches("r", "b", place))
            .select(*(F.col(f"r.{c}") for c in df.columns), (F.col("_base") + F.col("_inside")).alias(name)))


def in_stretches(df: DataFrame, keys: list[str], order: list[str], stretches: int | None = None) -> DataFrame:
    """Add ``stretch``, a number that follows ``keys`` and then ``order``.

    Stretches have about equally many rows, so a key with many rows has several. Without
    ``stretches``, Spark chooses how many there are by the size of the data. The result is
    checkpointed, because a repeated range shuffle may draw other borders.
    """
    shared_dir(df.sparkSession)
    return df.repartitionByRange(*([stretches] if stretches else []), *keys, *order).withColumn("stretch", F.spark_partition_id()).checkpoint()


def with_neighbour(df: DataFrame, keys: list[str], order: list[str], value: Column, name: str, step: int) -> DataFrame:
    """Add ``name``: a struct whose field ``value`` is that of the row before (``step`` -1) or after (1).

    Rows follow ``order`` within ``keys`` and carry the ``stretch`` of ``in_stretches``, also
    if some rows were filtered out since. The first or last row of a key gets NULL.
    """
    place = [*keys, "stretch"]
    wrapped, moved = F.struct(value.alias("value")), (F.lag if step < 0 else F.lead)
    edge = (F.max_by if step < 0 else F.min_by)(wrapped, F.struct(*order)).alias("_edge")
    edges = df.groupBy(*place).agg(edge).select(
        *place, moved("_edge").over(Window.partitionBy(*keys).orderBy("stretch")).alias("_beyond"))
    inside = df.withColumn("_near", moved(wrapped).over(Window.partitionBy(*place).orderBy(*order)))
    return (inside.alias("r").join(edges.alias("e"), _matches("r", "e", place))
            .select(*(F.col(f"r.{c}") for c in df.columns), F.coalesce("_near", "_beyond").alias(name)))
