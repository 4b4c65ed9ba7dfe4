"""Splitting a corpus into shards that are balanced in bytes, tokens and rows at once.

This is vector bin packing. An item is a vector of bytes, tokens and rows, each as a share
of one shard's fair load. Items go, largest first, where the dot product of the item with
the shard's remaining capacity is highest. Documents of equal text form a group that stays
together; only a group larger than a whole shard is split. Small groups are gathered into
bundles by hash, so the items to place number a few hundred per shard whatever the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlake.llm.mixing import WORD
from habitlake.llm.storage import running_total, stored, with_row_position
from habitlake.sources.tables import read_table

LOADS = ["bytes", "tokens", "rows"]
BUNDLES = 256


def place(items: np.ndarray, shards: int, weights: tuple[float, ...] = (64.0, 1.0, 1.0)) -> np.ndarray:
    """The shard of each item; ``items`` are loads as shares of one shard's fair load.

    ``weights`` say how much each measure counts in the dot product: bytes come first.
    """
    free = np.ones((shards, items.shape[1])) * weights
    chosen = np.zeros(len(items), int)
    for i in np.argsort(-items.max(axis=1), kind="stable"):
        chosen[i] = np.argmax(free @ items[i])
        free[chosen[i]] -= items[i] * weights
    return chosen


def balanced_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Assign every document a ``shard`` and a gapless ``slot`` in it.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 8 for the id), ``text_crc32``,
    ``shard`` and ``slot``. A group counts as large from 1/256 of a shard's fair load in any
    measure; there can be only 3 * 256 of those per shard, and as many bundles hold the
    rest, which bounds what reaches the driver. A NULL text has no bytes and no tokens and
    forms a group with the empty text; repeated rows are separate documents.
    """
    text = F.coalesce("text", F.lit(""))
    sized = stored(with_row_position(docs.select(
        "doc_id", F.xxhash64(text).alias("group"), (F.octet_length(text) + 8).cast("long").alias("bytes"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("tokens"), F.lit(1).cast("long").alias("rows"),
        F.crc32(text.cast("binary")).alias("text_crc32"))), "sharding-sizes")
    fair = [max(1.0, (x or 0) / shards) for x in sized.agg(*(F.sum(c) for c in LOADS)).first()]
    groups = stored(sized.groupBy("group").agg(*(F.sum(c).alias(c) for c in LOADS)), "sharding-groups")
    share = F.greatest(*(F.col(c) / F.lit(f) for c, f in zip(LOADS, fair, strict=True)))
    large = groups.where(share * BUNDLES > 1).select("group", F.ceil(share).alias("splits"))
    # An item is a bundle (group NULL) or one of the equal parts of a large group.
    itemized = (sized.join(large, "group", "left")
                .withColumn("item", F.when(F.col("splits").isNull(), F.pmod(F.xxhash64("group"), F.lit(shards * BUNDLES)))
                            .otherwise(F.pmod(F.xxhash64("doc_id", "row"), F.col("splits"))))
                .withColumn("group", F.when(F.col("splits").isNotNull(), F.col("group"))))
    itemized = stored(itemized, "sharding-items")
    items = itemized.groupBy("group", "item").agg(*(F.sum(c).alias(c) for c in LOADS)).orderBy("group", "item").collect()
    loads = np.array([[r[c] for c in LOADS] for r in items], float).reshape(len(items), len(LOADS)) / fair
    chosen = place(loads, shards)
    placed = docs.sparkSession.createDataFrame(
        [(r["group"], r["item"], int(s)) for r, s in zip(items, chosen, strict=True)], "to_group long, to_item long, shard int")
    located = itemized.join(F.broadcast(placed), F.col("group").eqNullSafe(F.col("to_group")) & (F.col("item") == F.col("to_item")))
    numbered = running_total(located.select("doc_id", "bytes", "text_crc32", "shard", "part", "row", "rows"),
                             ["shard"], "rows", "slot")
    return numbered.select("doc_id", F.col("bytes").alias("size"), "text_crc32", "shard", "slot")


def even_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, tokens and rows."""
    shards = balanced_shards(read_table(spark, tables_dir, "documents"), shards=24)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
