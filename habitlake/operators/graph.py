"""Connected components of an undirected graph held as an edge DataFrame.

The alternating large-star / small-star rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014), each a shuffle aggregation plus
a join. They converge in O(log n) rounds, so long chains do not cost one round
per hop as plain label propagation does. Each round's edges are checkpointed to
the shared checkpoint folder, cutting the lineage and surviving lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlake.session import shared_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _with_smallest(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """``edges`` joined with one row ``u``, ``m`` per node, where ``m`` is at most ``u``.

    The greater of the two is ``u`` again, but new to Spark, which therefore shuffles these rows
    for the join instead of reusing the aggregation's partitions. Only then can it split the
    edges of a hub over several tasks.
    """
    return edges.join(smallest.select(F.greatest("u", "m").alias("u"), "m"), "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's neighbourhood."""
    both = _both_ways(edges)
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (_with_smallest(both, smallest).where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    down = _both_ways(edges).where(F.col("v") < F.col("u"))
    smallest = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = _with_smallest(down, smallest)
    neighbours = linked.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = linked.select("u", F.col("m").alias("v"))
    return neighbours.unionByName(centre).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.hash("u", "v"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node of ``edges``; component is the smallest node id.

    Self-links make a node without other neighbours its own component. Between
    rounds only an edge count and two hash sums come back to the driver, to
    detect convergence.
    """
    shared_dir(edges.sparkSession)
    all_edges = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull())
    nodes = all_edges.select(F.col("u").alias("node")).unionByName(all_edges.select(F.col("v").alias("node"))).distinct()
    current = (all_edges.where(F.col("u") != F.col("v"))
               .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    current = current.checkpoint()
    previous, fingerprint = None, _fingerprint(current)
    while fingerprint != previous:
        current = _small_star(_large_star(current)).checkpoint()
        previous, fingerprint = fingerprint, _fingerprint(current)
    # At convergence every component is a star around its smallest node.
    centre = _both_ways(current).groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    return (nodes.join(centre, nodes.node == centre.u, "left")
            .select("node", F.coalesce("component", "node").alias("component")))
