"""Clustered table layout: files that each cover their own range of a key, sorted inside.

Readers filtering on the key then skip most files using Parquet min/max
statistics. A key that holds more rows than fit one file (the hot user of the
report replica) gets files of its own, spread over several tasks, so no single
task writes a third of the table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLUSTER_COLUMN = "cluster"


def _cluster_plan(df: DataFrame, key: str, rows_per_file: int) -> tuple[int, list[tuple[str, int]]]:
    """Row count and the keys with more than ``rows_per_file`` rows, from one aggregation.

    At most ``total / rows_per_file`` keys can exceed the limit, so the list
    brought to the driver is bounded by the number of output files.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    row = counts.agg(
        F.sum("n").alias("total"),
        F.collect_list(F.when(F.col("n") > rows_per_file, F.struct(F.col(key).alias("k"), "n"))).alias("hot"),
    ).first()
    total = row["total"] or 0
    hot = sorted((r["k"], r["n"]) for r in row["hot"] if r["k"] is not None)
    return total, hot


def with_clusters(df: DataFrame, key: str, rows_per_file: int = 1_000_000) -> tuple[DataFrame, int]:
    """Add the cluster id and salt used to lay out ``df`` by ``key``.

    Clusters number the gaps between hot keys (even ids) and the hot keys themselves
    (odd ids), so no file of ordinary keys can span a hot key. A hot key's rows are
    salted by row hash into as many groups as files it needs.
    """
    total, hot = _cluster_plan(df, key, rows_per_file)
    parts = max(1, math.ceil(total / rows_per_file))
    k = F.col(key)
    if not hot:
        return df.withColumn(CLUSTER_COLUMN, F.lit(0)).withColumn("_salt", F.lit(0)), parts
    hot_keys = F.array(*[F.lit(h) for h, _ in hot])
    below = F.size(F.filter(hot_keys, lambda h: h < k))
    is_hot = k.isin([h for h, _ in hot])
    fanout = F.create_map(*[x for h, n in hot for x in (F.lit(h), F.lit(math.ceil(n / rows_per_file)))])
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    out = (df.withColumn(CLUSTER_COLUMN, F.when(is_hot, below * 2 + 1).otherwise(F.coalesce(below * 2, F.lit(0))))
           .withColumn("_salt", F.when(is_hot, F.pmod(row_hash, F.element_at(fanout, k))).otherwise(F.lit(0))))
    parts += sum(math.ceil(n / rows_per_file) for _, n in hot)
    return out, parts


def write_clustered(df: DataFrame, path: str, key: str = "user_id", rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` to a new folder as files range-clustered and sorted by ``key``; rows and
    duplicates are kept. Each cluster is a sub-folder, so one task's output never mixes
    a hot key with ordinary keys in a file."""
    clustered, parts = with_clusters(df, key, rows_per_file)
    laid_out = (clustered.repartitionByRange(parts, CLUSTER_COLUMN, key, "_salt")
                .sortWithinPartitions(CLUSTER_COLUMN, key).drop("_salt"))
    laid_out.write.mode("errorifexists").partitionBy(CLUSTER_COLUMN).parquet(path)


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    """Read a clustered table back without its cluster column."""
    return spark.read.parquet(path).drop(CLUSTER_COLUMN)
