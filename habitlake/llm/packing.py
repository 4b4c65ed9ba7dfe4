"""Packing documents into fixed-length training sequences that keep the source mixture.

Each source is a queue of documents. A window is a stretch of sequences, and every window
grants each source a quantum of tokens: its target share of the window. Sources take turns
and send whole documents while their balance is positive; what a source overdraws or saves
is carried to the next window (deficit round-robin). A source's balance depends only on the
tokens queued before a document, so a document's window is that running total divided by
the quantum. This carries deficits over windows and partitions without a sequential pass.
The documents then follow one another without gaps and are cut at sequence ends, which
leaves padding in the very last sequence only.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from habitlake.llm.storage import join_same, running_total
from habitlake.llm.token_files import read_array, write_token_files
from habitlake.llm.tokenizing import id_type
from habitlake.sources.tables import read_table

PIECES = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"
BLOCK = 1024


def _stream_positions(manifest: DataFrame, weights: DataFrame | None, window_tokens: int) -> DataFrame:
    """Add ``position``: the ids before each document in the packed stream."""
    totals = manifest.groupBy("source").agg(F.sum("n_tokens").alias("share"))
    if weights is not None:
        given = weights.select("source", F.col("weight").alias("__given"))
        totals = (join_same(totals, given, ["source"], "left")
                  .select("source", F.coalesce("__given", F.lit(0.0)).cast("double").alias("share")))
    quanta = totals.select("source", F.greatest(
        F.lit(1.0), F.lit(float(window_tokens)) * F.col("share") / F.sum("share").over(Window.partitionBy())).alias("quantum"))
    queued = running_total(manifest, ["source"], "n_tokens", "queued")
    turns = (join_same(queued, quanta, ["source"])
             .withColumn("window", F.floor(F.col("queued") / F.col("quantum"))).drop("quantum", "queued"))
    # A turn's documents are at most its quantum; a window's turns are at most the sources.
    sent = turns.groupBy("window", "source").agg(F.sum("n_tokens").alias("sent"))
    blocks = sent.groupBy(F.floor(F.col("window") / BLOCK).alias("block")).agg(F.sum("sent").alias("sent"))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("block", F.coalesce(F.sum("sent").over(earlier(Window.orderBy("block"))), F.lit(0)).alias("base"))
    inside = sent.withColumn("block", F.floor(F.col("window") / BLOCK)).withColumn(
        "in_block", F.coalesce(F.sum("sent").over(earlier(Window.partitionBy("block").orderBy("window", "source"))), F.lit(0)))
    bases = inside.join(blocks, "block").select("window", "source", (F.col("base") + F.col("in_block")).alias("base"))
    local = turns.withColumn("in_turn", F.coalesce(
        F.sum("n_tokens").over(earlier(Window.partitionBy("window", "source").orderBy("part", "row"))), F.lit(0)))
    return (join_same(local, bases, ["window", "source"])
            .select("doc_id", "file", "row", "n_tokens", (F.col("base") + F.col("in_turn")).alias("position")))


def _cutter(sequence_tokens: int, dtype: str) -> Callable:
    def cut(group: pa.Table) -> pa.Table:
        """The pieces of one file's documents, in the order of the file."""
        group = group.sort_by("row")
        ids = read_array(f"{group['file'][0].as_py()}.ids", dtype).astype("<u4")
        position, tokens = (group[c].to_numpy().astype(np.int64) for c in ("position", "n_tokens"))
        first, last = position // sequence_tokens, (position + tokens - 1) // sequence_tokens
        pieces = last - first + 1
        doc = np.repeat(np.arange(len(tokens)), pieces)
        nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        sequence = first[doc] + nth
        begins = np.maximum(sequence * sequence_tokens, position[doc])
        ends = np.minimum((sequence + 1) * sequence_tokens, (position + tokens)[doc])
        cuts = np.concatenate([[0], np.cumsum(ends - begins)]) * 4
        data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(cuts), pa.py_buffer(ids)])
        return pa.table({
            "doc_id": group["doc_id"].combine_chunks().take(pa.array(doc)), "start": begins - position[doc],
            "doc_tokens": tokens[doc], "sequence_id": sequence, "offset": begins - sequence * sequence_tokens,
            "ids": data.cast(pa.binary())})

    return cut


def pack(docs: DataFrame, tokenizer: str, end_id: int, sequence_tokens: int = 2048, window_sequences: int = 64,
         weights: DataFrame | None = None, keeps_space: bool = False) -> DataFrame:
    """Pack all documents; returns one row per piece with its token ``ids`` (32-bit, little-endian).

    ``weights`` (``source``, ``weight``) sets the target token shares; by default each
    source's share of all tokens, so that all queues run dry together. A source without a
    weight fills in slowly at one token a window. A NULL text is empty and packs its
    ``end_id``; a NULL source is a source of its own; repeated rows are packed as often as
    they occur. No documents give no rows.
    """
    dtype = id_type(tokenizer)
    manifest = write_token_files(docs, tokenizer, end_id, keeps_space, dtype)
    placed = _stream_positions(manifest, weights, window_sequences * sequence_tokens)
    return placed.groupBy("file").applyInArrow(_cutter(sequence_tokens, dtype), PIECES)


def packed_pieces(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Where every document lies in 2,048-token sequences of the 49k word vocabulary, closed by id 1."""
    pieces = pack(docs, os.path.join(tokenizer_dir, "word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def mixture_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed, every stretch of 64 sequences holding the corpus's mixture of sources."""
    return packed_pieces(read_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
