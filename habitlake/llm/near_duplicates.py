"""Documents that share most of their five-word shingles, by b-bit MinHash.

Each document's shingle set is summed up by 128 minima. Bands of four minima are bucket
keys: documents at the threshold share a bucket with all but about five in a million. Of
each minimum the low four bits are kept, as bit planes, so that the similarity of two
documents follows from counting bits, corrected for low bits that agree by chance.

Buckets are not expanded into pairs. First each member is compared with the smallest of its
bucket, which settles groups of copies. Only where a bucket then still holds several
components are its members compared across them, block against block inside a task, where
bits rule out most pairs and only links come out. Every link is confirmed on the full sets,
which lie in flat files that tasks read by position instead of shuffling them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlake.llm.storage import stored
from habitlake.llm.token_files import _open
from habitlake.llm.tokenizing import slices
from habitlake.operators.graph import connected_components
from habitlake.session import run_dir
from habitlake.sources.tables import read_table

WORDS = 5
HASHES, BAND, PLANES = 128, 4, 4
BLOCK = 1024
SKETCH = ("doc_id long, n_shingles long, set_high long, set_low long, file string, at long, "
          "bands array<long>, bits array<long>")
MULTIPLIERS = np.random.default_rng(20240229).integers(0, 1 << 63, HASHES + WORDS + 2, dtype=np.uint64) * 2 + 1


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit numbers over all bits."""
    values = (values ^ (values >> np.uint64(31))) * MULTIPLIERS[-1]
    values = (values ^ (values >> np.uint64(29))) * MULTIPLIERS[-2]
    return values ^ (values >> np.uint64(32))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer than five words is one shingle."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    lists = pc.ascii_split_whitespace(trimmed)
    words = lists.flatten().dictionary_encode()
    hashes = pd.util.hash_array(np.array(words.dictionary.to_pylist(), object), categorize=False)
    hashes = hashes[words.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    empty = pc.equal(trimmed, "").to_numpy(zero_copy_only=False)
    n = max(0, len(hashes) - WORDS + 1)
    windows = np.zeros(n, np.uint64)
    for k in range(WORDS):
        windows += hashes[k: k + n] * MULTIPLIERS[HASHES + k]
    windows = _mixed(windows)
    sets, start = [], 0
    for end, blank in zip(ends.tolist(), empty.tolist(), strict=True):
        if blank:
            sets.append(windows[:0])
        elif end - start < WORDS:
            short = hashes[start:end] * MULTIPLIERS[HASHES: HASHES + end - start]
            sets.append(_mixed(short.sum(keepdims=True) + np.uint64(end - start)))
        else:
            sets.append(np.unique(windows[start: end - WORDS + 1]))
        start = end
    return sets


def _minima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each run of ``values`` the minimum under each hash function."""
    out = np.empty((len(starts), HASHES), np.uint64)
    hashed = np.empty_like(values)
    for k in range(HASHES):
        np.multiply(values, MULTIPLIERS[k], out=hashed)
        out[:, k] = np.minimum.reduceat(hashed, starts)
    return out


def sketches(sets: list[np.ndarray], block: int = 1 << 15) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and bit planes of non-empty shingle sets, worked in blocks that fit the cache."""
    sizes = np.array([len(s) for s in sets], np.int64)
    group = np.cumsum(sizes) // block
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sets)]
    minima = np.concatenate([_minima(np.concatenate(sets[a:b]), np.cumsum(sizes[a:b]) - sizes[a:b])
                             for a, b in zip(cuts, cuts[1:], strict=False) if b > a])
    keys = np.zeros((len(sets), HASHES // BAND), np.uint64) + np.arange(HASHES // BAND, dtype=np.uint64)
    for k in range(BAND):
        keys = _mixed(keys + minima[:, k::BAND] * MULTIPLIERS[k])
    low = _mixed(minima)
    planes = [np.packbits((low >> np.uint64(b)).astype(np.uint8) & 1, axis=1).view("<i8") for b in range(PLANES)]
    return keys.view(np.int64), np.concatenate(planes, axis=1)


def _sketcher(folder: str) -> Callable:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, out, written = f"{folder}/{uuid.uuid4().hex}.sets", None, 0
        for whole in batches:
            for batch in slices(whole, "text"):
                out = out or _open(file, write=True)
                sets = shingle_sets(batch["text"])
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                bands, bits = (sketches([sets[i] for i in full]) if len(full) else
                               (np.zeros((0, HASHES // BAND), np.int64), np.zeros((0, PLANES * HASHES // 64), np.int64)))
                for s in sets:
                    out.write(s.tobytes())
                digest = [np.array([np.bitwise_xor.reduce(s) if k else np.add.reduce(_mixed(s)) for s in sets], np.uint64).view(np.int64)
                          for k in range(2)]
                lists = lambda table: pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum((sizes > 0) * table.shape[1])]).astype(np.int32)), pa.array(table.ravel()))
                at = written + np.cumsum(sizes) - sizes
                written += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(sizes), *map(pa.array, digest), pa.array([file] * len(batch)), pa.array(at),
                     lists(bands), lists(bits)],
                    ["doc_id", "n_shingles", "set_high", "set_low", "file", "at", "bands", "bits"])
        if out:
            out.close()

    return sketch


def _set_reader() -> Callable[[str, int, int], np.ndarray]:
    """Reads ``n`` shingles of a file from the place ``at`` on; a few hundred files stay open."""
    files: dict = {}

    def read(file: str, at: int, n: int) -> np.ndarray:
        if file not in files:
            if len(files) >= 500:
                files.pop(next(iter(files))).close()
            files[file] = _open(file)
        return np.frombuffer(files[file].read_at(n * 8, at * 8), np.uint64)

    return read


def _similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether the intersection of two sorted sets is ``percent`` of their union or more."""
    place = np.minimum(np.searchsorted(one, other), len(one) - 1)
    common = int((one[place] == other).sum())
    return 100 * common >= percent * (len(one) + len(other) - common)


def _confirmer(percent: int) -> Callable:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The pairs that are links by their full sets."""
        read = _set_reader()
        for batch in batches:
            kept = []
            last, one = None, None
            for row in zip(*(batch[c].to_pylist() for c in ("a_file", "a_at", "a_n", "b_file", "b_at", "b_n")), strict=True):
                if row[:3] != last:
                    last, one = row[:3], read(*row[:3])
                kept.append(_similar(one, read(*row[3:]), percent))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return confirm


def _confirmed(pairs: DataFrame, places: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that are links by their full sets."""
    of = lambda side: places.select(F.col("node").alias(side), F.col("n").alias(f"{side}_n"), F.col("file").alias(f"{side}_file"),
                                    F.col("at").alias(f"{side}_at"))
    near = (pairs.distinct().join(of("a"), "a").join(of("b"), "b")
            .where(100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n")))
    return stored(near.mapInArrow(_confirmer(percent), "a long, b long"), "near-duplicate-links")


def differing_minima(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """In how many of the minima the low bits of a document differ from those of each other one."""
    planes = (one ^ others).reshape(len(others), PLANES, HASHES // 64)
    return np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(axis=1, dtype=np.int64)


def most_differing(percent: int) -> int:
    """The differing minima that a linked pair stays below but for one in a million."""
    chance = (1 - percent / 100) * (1 - 2.0 ** -PLANES)
    return round(HASHES * chance + 5 * (HASHES * chance * (1 - chance)) ** 0.5)


def _comparer(percent: int) -> Callable:
    limit = most_differing(percent)

    def compare(tile: pa.Table) -> pa.Table:
        """Links that join components of a bucket, between the documents of two of its blocks.

        A pair is compared in the first bucket it shares only, and not at all once links
        found here connect it.
        """
        read = _set_reader()
        node, component, n, own = (tile[c].to_numpy() for c in ("node", "component", "n", "own"))
        matrix = lambda name: tile[name].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(node), -1)
        bits, bands = matrix("bits"), matrix("bands")
        band = np.int64(tile["band"][0].as_py()).view(np.uint64)
        row, column = tile["row"][0].as_py(), tile["column"][0].as_py()
        component, links = component.copy(), []
        right = np.flatnonzero(own == column)
        for i in np.flatnonzero(own == row):
            others = right[(component[right] != component[i]) & ((row != column) | (right > i))]
            others = others[100 * np.minimum(n[others], n[i]) >= percent * np.maximum(n[others], n[i])]
            others = others[differing_minima(bits[i], bits[others]) <= limit]
            earlier = int(np.argmax(bands[i] == band))
            others = others[~(bands[others, :earlier] == bands[i, :earlier]).any(axis=1)]
            place = lambda k: (tile["file"][k].as_py(), tile["at"][k].as_py(), int(n[k]))
            one = read(*place(int(i))) if len(others) else None
            for j in others:
                if component[i] != component[j] and _similar(one, read(*place(int(j))), percent):
                    links.append((node[i], node[j]))
                    component[component == component[j]] = component[i]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def _links_across(undecided: DataFrame, percent: int) -> DataFrame:
    """Links between the components that meet in a bucket; large buckets are cut into blocks.

    The number of blocks is stored before it is joined, so that Spark can split the join of a large bucket.
    """
    blocks = stored(undecided.groupBy("band").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")), "near-duplicate-blocks")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    tiles = (undecided.join(blocks, "band").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("band", "node", "component", "n", "bits", "bands", "file", "at", "own",
                     F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column")))
    # A key of its own spreads the tiles of one bucket over tasks.
    tiles = tiles.withColumn("tile", F.concat_ws("/", "band", "row", "column"))
    found = tiles.groupBy("tile").applyInArrow(_comparer(percent), "a long, b long")
    return stored(found, "near-duplicate-links")


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Documents are linked if the intersection of their shingle sets has at least ``percent``
    of the size of the union. ``component_id`` is the smallest id reachable over links.
    NULL, empty and blank texts have no shingles and are linked with nothing. Rows that share
    a ``doc_id`` count as one document, linked with whatever one of them is linked with.
    """
    folder = run_dir(docs.sparkSession, "shingle-sets")
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = stored(narrow.mapInArrow(_sketcher(folder), SKETCH), "near-duplicate-sketches")
    full = sketched.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    key = ["n_shingles", "set_high", "set_low"]
    # Equal sets are one node, named after the smallest of their documents.
    classes = stored(full.groupBy(*key).agg(F.min("doc_id").alias("node")), "near-duplicate-classes")
    nodes = full.join(classes.select("node").distinct(), F.col("doc_id") == F.col("node"))
    places = stored(nodes.select("node", F.col("n_shingles").alias("n"), "file", "at", "bits", "bands"), "near-duplicate-nodes")

    banded = places.select("node", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last"))
                    .where(F.col("first") != F.col("last")).select("band", "first"), "near-duplicate-buckets")
    members = stored(banded.join(shared, "band"), "near-duplicate-members")
    first = members.where(F.col("first") != F.col("node")).select(F.col("first").alias("a"), F.col("node").alias("b"))
    links = _confirmed(first, places, percent)
    merged = stored(connected_components(links, "a", "b"), "near-duplicate-components")

    placed = (members.join(merged, "node", "left")
              .select("band", "node", F.coalesce("component", "node").alias("component")))
    open_bands = stored(placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        F.col("low") != F.col("high")).select("band"), "near-duplicate-open-buckets")
    undecided = stored(placed.join(open_bands, "band").join(places, "node"), "near-duplicate-undecided")
    late = _links_across(undecided, percent)
    every_link = links.unionByName(late)
    components = stored(connected_components(every_link, "a", "b"), "near-duplicate-components")

    named = stored(classes.join(components, "node", "left").select(*key, F.coalesce("component", "node").alias("component_id")),
                   "near-duplicate-names")
    alone = sketched.where((F.col("n_shingles") == 0) | F.col("doc_id").isNull()).select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return full.join(named, key).select("doc_id", "n_shingles", "component_id").unionByName(alone)


def without_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id."""
    groups = near_duplicate_groups(docs, percent)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents; the smallest id of each group is kept."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
