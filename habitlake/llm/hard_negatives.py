"""Hard negatives: for an anchor and a positive, the rows of another label that score almost as high.

Every positive opens a window of scores below its own, and the windows of an anchor
overlap. The positives' scores cut the scale into disjoint slots instead. Tasks keep the
first few negatives of each slot, and so do the combining steps after them. The first
negatives below a positive are then those of its own slot, followed by those of the slots
underneath, so one pass over the rows answers all windows.

Anchors meet all rows in tiles: a block of anchors and a chunk of rows at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlake.llm.storage import stored

ANCHORS, ROWS, STEP = 1024, 1 << 15, 2048
SCORED = "anchor_id long, slot int, score long, vec_id long"
LARGEST = 2 ** 56


def scaled(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Rows fit for scoring, with components times ``scale`` rounded down.

    Rows without a label or vector and those with a NULL, NaN or infinite component are left
    out. The label becomes a number that is equal for equal labels.
    """
    whole = F.col("embedding").cast("array<double>")
    down = lambda x: F.rint(x - F.pmod(x, F.lit(1.0)))  # floor() gives 64-bit integers, which very large values exceed
    sound = F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.xxhash64("label").alias("label"),
                    F.transform(whole, lambda x: down(x * scale)).alias("vector")))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    lists = column.combine_chunks()
    rows = np.zeros((len(lists), width))
    rows[np.arange(width) < lists.value_lengths().to_numpy(zero_copy_only=False)[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return rows


def _distinct(table: pa.Table) -> pa.Table:
    """Rows in order of ``vec_id``, each id once."""
    table = table.sort_by([("vec_id", "ascending"), ("digest", "ascending")])
    ids = table["vec_id"].to_numpy()
    return table.filter(pa.array(np.diff(ids, prepend=ids[:1] - 1) != 0))


def inner_products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers, none beyond ``LARGEST``."""
    if np.abs(one).max(initial=0) * np.abs(other).max(initial=0) * one.shape[1] < 2 ** 53:
        return (one @ other.T).astype(np.int64)
    exact = np.vectorize(int, otypes=[object])
    return np.clip(exact(one) @ exact(other).T, -LARGEST, LARGEST).astype(np.int64)


def first_of_each(anchor: np.ndarray, slot: np.ndarray, score: np.ndarray, vec_id: np.ndarray, keep: int) -> np.ndarray:
    """Where the ``keep`` highest scores of each anchor and slot lie; ties go to the smaller id."""
    order = np.lexsort((vec_id, -score, slot, anchor))
    new = np.flatnonzero((np.diff(anchor[order], prepend=-1) != 0) | (np.diff(slot[order], prepend=-1) != 0))
    rank = np.arange(len(order)) - np.repeat(new, np.diff(new, append=len(order)))
    return order[rank < keep]


def _scorer(keep: int, percent: int | None) -> Callable:
    """Scores a tile. Without ``percent`` it keeps an anchor's best rows of its own label, else
    the best of other labels in each slot between its ``limits``."""

    def candidates(anchors: pa.Table, limits: np.ndarray | None, scores: np.ndarray, same: np.ndarray) -> tuple[np.ndarray, ...]:
        if limits is None:
            masked = np.where(same, scores, np.iinfo(np.int64).min)
            if scores.shape[1] > keep:  # only what reaches the last place of this step can be among the best
                same = same & (masked >= np.partition(masked, -keep, axis=1)[:, -keep, None])
            at = np.nonzero(same)
            return *at, np.zeros(len(at[0]), np.int32)
        at = np.nonzero(~same & (scores <= limits[:, :1]) & (100 * scores >= percent * limits[:, -1:]))
        return *at, ((limits[at[0]] >= scores[at][:, None]).sum(axis=1) - 1).astype(np.int32)

    def score(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        if len(rows) and len(anchors):
            rows, anchors = _distinct(rows), _distinct(anchors)
            width = max(int(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max()) for t in (rows, anchors))
            asking, lying = _matrix(anchors["vector"], width), _matrix(rows["vector"], width)
            anchor, vec_id = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
            labels = anchors["label"].to_numpy(), rows["label"].to_numpy()
            limits = None
            if percent is not None:  # fewer positives than others: the last limit repeats
                lists = [sorted(x, reverse=True) for x in anchors["limits"].to_pylist()]
                most = max(map(len, lists))
                limits = np.array([x + x[-1:] * (most - len(x)) for x in lists], np.int64)
            for start in range(0, len(vec_id), STEP):
                step = slice(start, start + STEP)
                scores, same = inner_products(asking, lying[step]), labels[0][:, None] == labels[1][step]
                if percent is None:
                    same &= anchor[:, None] != vec_id[step]
                i, j, slot = candidates(anchors, limits, scores, same)
                best = first_of_each(i, slot, scores[i, j], vec_id[step][j], keep)
                found.append((anchor[i[best]], slot[best], scores[i, j][best], vec_id[step][j[best]]))
        anchor, slot, scores, vec_id = (np.concatenate(c) for c in zip(*found, strict=True))
        best = first_of_each(anchor, slot, scores, vec_id, keep)
        return pa.table({"anchor_id": anchor[best], "slot": slot[best], "score": scores[best], "vec_id": vec_id[best]})

    return score


def _best(rows: DataFrame, anchors: DataFrame, sizes: tuple[int, int], keep: int, percent: int | None = None) -> DataFrame:
    """``best``: the ``keep`` best rows per ``anchor_id`` and ``slot``, as structs of ``down`` (the score's negative) and ``vec_id``."""
    chunks, blocks = (max(1, math.ceil(n / most)) for n, most in zip(sizes, (ROWS, ANCHORS), strict=True))
    digest = F.xxhash64("label", "vector").alias("digest")
    place = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    lying = rows.select("*", digest, place(chunks).alias("chunk"), every(blocks).alias("block")).groupBy("chunk", "block")
    asking = anchors.select("*", digest, place(blocks).alias("block"), every(chunks).alias("chunk")).groupBy("chunk", "block")
    scored = lying.cogroup(asking).applyInArrow(_scorer(keep, percent), SCORED)
    first = lambda lists: F.slice(F.sort_array(lists), 1, keep).alias("best")
    # Two steps, so that a list grows with the root of the number of chunks.
    share = F.pmod(F.xxhash64("vec_id"), F.lit(math.ceil(math.sqrt(chunks))))
    return (scored.groupBy("anchor_id", "slot", share).agg(first(F.collect_list(F.struct((-F.col("score")).alias("down"), "vec_id"))))
            .groupBy("anchor_id", "slot").agg(first(F.flatten(F.collect_list("best")))))


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """The hardest negatives of every anchor and positive, one row each.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` is a condition on its
    rows. A row's score is its inner product with the anchor, in whole numbers (see
    ``scaled``). An anchor's positives are the ``positives`` best other rows of its label.
    A negative has another label and a score from ``percent`` % of the positive's score up to
    that score; the best ``negatives`` of them are returned with their ``rank`` from 1 on.
    Ties go to the smaller ``vec_id``. An anchor with no positives, or a positive with no
    negatives, gives no row. Equal rows count once, and of different rows with one ``vec_id``
    a single one counts. Shorter vectors are filled up with zeros. Other columns are ignored.
    """
    rows = stored(scaled(vectors), "scaled-vectors")
    asking = stored(scaled(vectors.where(anchors)), "anchors")
    sizes = rows.count(), asking.count()
    liked = stored(_best(rows, asking, sizes, positives).select(F.col("anchor_id").alias("vec_id"), F.col("best").alias("liked")), "positives")
    limited = asking.join(liked.select("vec_id", F.transform("liked", lambda p: -p["down"]).alias("limits")), "vec_id")
    slots = _best(rows, limited, sizes, negatives, percent)
    # From the highest slot to the lowest, this is the order of scores.
    falling = slots.groupBy("anchor_id").agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("slot", "best"))), lambda s: s["best"])).alias("falling"))
    of_positive = (falling.join(liked.withColumnRenamed("vec_id", "anchor_id"), "anchor_id")
                   .select("anchor_id", "falling", F.inline("liked"))
                   .select("anchor_id", F.col("vec_id").alias("positive_id"), (-F.col("down")).alias("positive_score"), F.posexplode(
                       F.slice(F.filter("falling", lambda n: n["down"] >= F.col("down")), 1, negatives)).alias("place", "negative")))
    return of_positive.select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"), "positive_score",
        (-F.col("negative.down")).alias("negative_score")).where(100 * F.col("negative_score") >= percent * F.col("positive_score"))
