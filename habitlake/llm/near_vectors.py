"""Embeddings of equal label that point the same way, found by an inverted multi-index.

The halves of the vectors have a codebook each; a pair of codewords is a cell of a grid.
A vector visits the cells nearest to it in a multi-sequence traversal: codewords of each
half in order of distance, pairs in order of the sum. The distance of a cell is that from
the vector to the cell's border, so once the sum exceeds the search radius no cell beyond
can hold a link, and the traversal has full recall. What it meets is verified in double
precision.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlake.llm.storage import join_same, stored
from habitlake.operators.graph import connected_components
from habitlake.sources.tables import read_table

BLOCK = 2048
FOUND = "node long, links long, root long"


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of length 1 in double precision, shorter ones filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of very large and small values in range
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def codebook(points: np.ndarray, size: int, turns: int = 10) -> np.ndarray:
    """At most ``size`` distinct codewords for ``points``, by k-means from spread-out beginnings."""
    words = np.unique(points, axis=0)
    words = words[np.linspace(0, len(words) - 1, min(size, len(words))).astype(int)]
    for _ in range(turns):
        nearest = _squares(points, words).argmin(axis=1)
        sums = np.zeros_like(words)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(words))[:, None]
        words = np.where(counts > 0, sums / np.maximum(counts, 1), words)
    return np.unique(words, axis=0)


def _squares(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.maximum(0, (points ** 2).sum(1)[:, None] + (words ** 2).sum(1) - 2 * points @ words.T)


def border_distances(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Squared distance from each point to the border of each codeword's region, 0 for its own."""
    squares = _squares(points, words)
    own = squares.argmin(axis=1)
    apart = np.sqrt(_squares(words, words))[own]
    apart[np.arange(len(points)), own] = 1
    return ((squares - squares[np.arange(len(points)), own][:, None]) / (2 * apart)) ** 2


def visited_cells(first: np.ndarray, second: np.ndarray, radius: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Points and the cells they visit: both halves' codewords by distance, until the sum exceeds ``radius``."""
    order = [d.argsort(axis=1) for d in (first, second)]
    near = [np.take_along_axis(d, o, axis=1) for d, o in zip((first, second), order, strict=True)]
    for i in range(first.shape[1]):
        if not (near[0][:, i] <= radius).any():
            break
        for j in range(second.shape[1]):
            points = np.flatnonzero(near[0][:, i] + near[1][:, j] <= radius)
            if not len(points):
                break
            yield points, order[0][points, i] * second.shape[1] + order[1][points, j]


def _router(books: tuple[np.ndarray, np.ndarray], width: int, radius: float) -> Callable:
    half = width // 2

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once in its own cell (``asks`` false) and once in every cell it visits."""
        for batch in batches:
            if not len(batch):
                continue
            rows = unit_rows(batch["embedding"], width)
            first, second = border_distances(rows[:, :half], books[0]), border_distances(rows[:, half:], books[1])
            own = first.argmin(axis=1) * second.shape[1] + second.argmin(axis=1)
            for points, cells, asks in [(np.arange(len(rows)), own, False),
                                        *((p, c, True) for p, c in visited_cells(first, second, radius))]:
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(points)) for c in batch.columns), pa.array(cells.astype(np.int64)),
                     pa.array([asks] * len(points))], [*batch.schema.names, "cell", "asks"])

    return route


def _comparer(width: int, least: float) -> Callable:
    def compare(tile: pa.Table) -> pa.Table:
        """Links between the asking vectors of a tile and those that lie in it."""
        asks = tile["asks"].to_numpy()
        node, copies = tile["node"].to_numpy(), tile["copies"].to_numpy()
        rows = unit_rows(tile["embedding"].combine_chunks(), width)
        asking, lying = np.flatnonzero(asks), np.flatnonzero(~asks)
        linked = rows[asking] @ rows[lying].T >= least
        links = linked @ copies[lying] - np.where(np.isin(node[asking], node[lying]), copies[asking], 0)
        # Within the tile every vector learns the smallest one it is connected to.
        low, high = node[asking].copy(), node[lying].copy()
        while linked.any():
            new_high = np.minimum(high, np.where(linked, low[:, None], np.iinfo(np.int64).max).min(axis=0))
            new_low = np.minimum(low, np.where(linked, new_high, np.iinfo(np.int64).max).min(axis=1))
            if (new_low == low).all() and (new_high == high).all():
                break
            low, high = new_low, new_high
        found = pa.table({"node": np.concatenate([node[asking], node[lying]]),
                          "links": np.concatenate([links, np.zeros(len(lying), np.int64)]).astype(np.int64),
                          "root": np.concatenate([low, high])})
        return found.filter(pa.array((found["links"].to_numpy() > 0) | (found["root"].to_numpy() != found["node"].to_numpy())))

    return compare


def linked_vectors(vectors: DataFrame, min_cosine: float = 0.98, sample: int = 20_000, per_cell: int = 4096) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for every row of ``vectors``.

    Vectors of equal ``label`` and length are linked if their cosine is at least
    ``min_cosine``. A vector that is NULL, empty, all zero or holds a NULL, NaN or infinite
    component, or whose label is NULL, is linked with nothing. Equal vectors are compared
    once and counted as often as they occur. Codebooks are fitted on ``sample`` vectors chosen
    by hash; the grid has about one cell for ``per_cell`` vectors. This changes the speed only.
    """
    narrow = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    sound = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
             & F.exists("embedding", lambda x: x != 0))
    keyed = narrow.withColumn("sound", F.coalesce(sound, F.lit(False)))
    digest = {"key": F.xxhash64("embedding"), "more": F.xxhash64(F.lit(1), "embedding")}
    good = keyed.where("sound").withColumns(digest)
    classes = stored(good.groupBy("label", "key", "more").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.any_value("embedding").alias("embedding")), "vector-classes")
    size = classes.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    width = (size[1] or 2) + (size[1] or 2) % 2
    chosen = classes.select("embedding", F.xxhash64("key", "more").alias("by")).orderBy("by").limit(sample).select("embedding").toArrow()
    rows = unit_rows(chosen["embedding"].combine_chunks(), width) if len(chosen) else np.ones((1, width))
    words = max(1, math.ceil(math.sqrt(size[0] / per_cell)))
    books = codebook(rows[:, :width // 2], words), codebook(rows[:, width // 2:], words)

    radius = 2 - 2 * min_cosine + 1e-9
    routed = stored(classes.select("label", "node", "copies", "embedding").mapInArrow(
        _router(books, width, radius), f"label {classes.schema['label'].dataType.simpleString()}, node long, copies long, "
        "embedding array<double>, cell long, asks boolean"), "vector-cells")
    # Large cells are cut into blocks on both sides; a tile is one block against another.
    place = ["label", "length", "cell"]
    routed = routed.withColumn("length", F.size("embedding"))
    blocks = lambda asks: F.ceil(F.count_if(F.col("asks") == asks) / BLOCK).cast("int")
    cells = routed.groupBy(*place).agg(blocks(True).alias("asking"), blocks(False).alias("lying")).where("asking > 0 AND lying > 0")
    dealt = join_same(routed, cells, place)
    own = F.pmod(F.xxhash64("node"), F.when(F.col("asks"), F.col("asking")).otherwise(F.col("lying"))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.when(F.col("asks"), F.col("lying")).otherwise(F.col("asking")) - 1))
    tiles = dealt.select("*", own.alias("own"), other.alias("other")).select(
        *place, "node", "copies", "embedding", "asks", F.when(F.col("asks"), F.col("own")).otherwise(F.col("other")).alias("row"),
        F.when(F.col("asks"), F.col("other")).otherwise(F.col("own")).alias("column"))
    found = stored(tiles.groupBy(*place, "row", "column").applyInArrow(_comparer(width, min_cosine), FOUND), "vector-links")

    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.where(F.col("node") != F.col("root")), "node", "root")
    named = stored(classes.select("label", "key", "more", "node", "copies").join(counts, "node", "left")
                   .join(components, "node", "left")
                   .select("label", "key", "more", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce("component", "node").alias("component_id")), "vector-names")
    linked = good.join(named, ["label", "key", "more"]).select("vec_id", "n_links", "component_id")
    return linked.unionByName(keyed.where("NOT sound").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.98; the smallest id of each component is kept."""
    found = linked_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
