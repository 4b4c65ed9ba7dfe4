"""Tokenized documents as flat binary files that are read by memory map.

A store is a folder of file pairs, each with a few million ids: ``.ids`` holds the token ids
of its documents one after another as unsigned little-endian integers (16 bits where the
vocabulary allows, else 32), ``.offsets`` where each document starts in it as unsigned
64-bit integers, closed by the end. The manifest, a Parquet table beside them, has one row
per document. A task that is retried writes new files; the manifest names only those of
tasks that ended well.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from habitlake.llm.storage import stored
from habitlake.llm.tokenizing import encoder, id_type, slices
from habitlake.session import run_dir
from habitlake.sources.tables import read_table

ENCODED_BYTES = 8 << 20  # text encoded at once; every batch looks up its words among all that are remembered
FILE_IDS = 8 << 20  # a file is closed at the first document that ends beyond
MANIFEST = "doc_id long, source string, file string, part long, row long, n_tokens long"


def _open(uri: str, write: bool = False):
    from pyarrow import fs

    place = fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)
    system, path = place
    if write:
        system.create_dir(os.path.dirname(path), recursive=True)
        return system.open_output_stream(path)
    return pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path)


def read_array(uri: str, dtype: str) -> np.ndarray:
    """A file's numbers; a local or mounted file is mapped into memory, not copied."""
    with _open(uri) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def _writer(folder: str, tokenizer: str, keeps_space: bool, end_id: int, dtype: str, file_ids: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, count = TaskContext.get().partitionId(), 0
        encode = encoder(tokenizer, keeps_space).encode
        out, ends, rows = None, [np.zeros(1, np.uint64)], 0

        def close() -> None:
            out.close()
            with _open(f"{file}.offsets", write=True) as offsets:
                offsets.write(np.concatenate(ends).tobytes())

        for whole in batches:
            for batch in slices(whole, "text", ENCODED_BYTES):
                if out is not None and ends[-1][-1] >= file_ids:
                    close()
                    out, ends, rows = None, [np.zeros(1, np.uint64)], 0
                if out is None:
                    part, count = (task << 20) + count, count + 1
                    file = f"{folder}/{task:06d}-{uuid.uuid4().hex}"
                    out = _open(f"{file}.ids", write=True)
                ids, starts = encode(batch["text"])
                ids = np.insert(ids.astype(dtype), starts[1:], end_id)
                starts = starts + np.arange(len(starts))
                out.write(ids.tobytes())
                ends.append(ends[-1][-1] + starts[1:].astype(np.uint64))
                n = len(batch)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["source"], pa.array([file] * n), pa.array([part] * n, pa.int64()),
                     pa.array(np.arange(rows, rows + n)), pa.array(np.diff(starts))],
                    ["doc_id", "source", "file", "part", "row", "n_tokens"])
                rows += n
        if out is not None:
            close()

    return write


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, keeps_space: bool, dtype: str) -> DataFrame:
    """Encode every text whole, append ``end_id``, write the files as ``dtype`` and return the manifest.

    Documents lie in the files as they lie in the partitions of ``docs``. A NULL text is
    empty and holds ``end_id`` alone. ``docs`` needs ``doc_id``, ``text`` and ``source``;
    other columns are ignored.
    """
    folder = run_dir(docs.sparkSession, "token-files")
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                         F.col("source").cast("string").alias("source"))
    return stored(narrow.mapInArrow(_writer(folder, tokenizer, keeps_space, end_id, dtype, FILE_IDS), MANIFEST), "token-manifest")


def in_id_order(docs: DataFrame) -> DataFrame:
    """``docs`` spread over range partitions and sorted by ``doc_id``, equal ids by text."""
    return (docs.select("doc_id", "text", "source").repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text"))


def _reader(dtype: str) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, part, base in zip(*(batch[c].to_pylist() for c in ("file", "part", "base")), strict=True):
                ids = read_array(f"{file}.ids", dtype)
                offsets = read_array(f"{file}.offsets", "<u8").astype(np.int64)
                for row in range(0, len(offsets) - 1, 2000):
                    cut = offsets[row: row + 2001]
                    data = pa.py_buffer(ids[cut[0]: cut[-1]].astype("<u4"))
                    at = pa.py_buffer((cut - cut[0]) * 4)
                    n = len(cut) - 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part] * n, pa.int64()), pa.array(np.arange(row, row + n)), pa.array(cut[:-1] + base),
                         pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [None, at, data]).cast(pa.binary())],
                        ["part", "row", "start", "ids"])

    return read


def read_token_files(manifest: DataFrame, dtype: str) -> DataFrame:
    """Every document as the files hold it: ``part``, ``row``, ``start`` and ``ids``.

    ``ids`` are unsigned little-endian 32-bit integers. ``start`` counts the ids of all
    documents in earlier files and earlier in the file: each file's base is the running
    total over the files before it.
    """
    files = manifest.groupBy("file", "part").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    based = stored(files.select("file", "part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base")),
                   "token-bases")
    return (based.repartition(max(1, based.count()), "part")
            .mapInArrow(_reader(dtype), "part long, row long, start long, ids binary"))


def token_file_digests(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write ``docs`` in id order with a byte-level tokenizer, read the files back, and give
    per document where it starts in the whole store, its ids and their checksum."""
    dtype = id_type(tokenizer)
    manifest = write_token_files(in_id_order(docs), tokenizer, end_id, keeps_space=True, dtype=dtype)
    read = read_token_files(manifest, dtype).select(
        "part", "row", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    # Spark takes the reader's output for as small as the list of files; without the hint it would broadcast it.
    return (manifest.select("part", "row", "doc_id").join(read.hint("merge"), ["part", "row"])
            .select("doc_id", "start", "n_tokens", "ids_crc32"))


def byte_level_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all documents, 16-bit ids of the 50k byte-level vocabulary closed by id 2."""
    return token_file_digests(read_table(spark, tables_dir, "documents"),
                              os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
