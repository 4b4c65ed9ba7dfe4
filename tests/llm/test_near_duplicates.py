"""Near duplicates of documents and vectors equal a comparison of every pair."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from habitlake.llm import near_duplicates, tokenizing
from habitlake.llm.near_duplicates import near_duplicate_groups, shingle_sets, without_near_duplicates
from habitlake.llm.near_vectors import linked_vectors


def components(ids, linked) -> dict:
    """The smallest id each id reaches."""
    low = {i: i for i in ids}
    while True:
        new = {i: min([low[i], *(low[j] for j in ids if linked(i, j))]) for i in ids}
        if new == low:
            return low
        low = new


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i: i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def made_up_texts() -> list[str | None]:
    """Copies with more and more changed words, a common passage, and odd texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    passage = [word() for _ in range(40)]
    texts: list[str | None] = [None, "", "  \n", "one two", "One  TWO", "one two three", "É é", "é É", "x " * 5000, "x " * 900]
    for _ in range(12):
        words = [word() for _ in range(60)] + passage
        for changes in range(8):
            texts.append(" ".join(words))
            for _ in range(1 + changes % 3):
                words[rng.randrange(len(words))] = word()
    return texts + texts[10:14]


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 3])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    docs = docs.selectExpr("*", "1 AS node", "'x' AS band", "2L AS n_shingles")  # clashing names
    sets = [shingles(t) for t in texts]
    near = lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])
    expected = components(range(len(texts)), near)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (len(sets[i]), expected[i]) for i in expected}
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [i for i in expected if expected[i] == i]


def test_slices_of_a_batch_read_like_the_whole(monkeypatch):
    texts = ["Été ÎLE über alles %d" % i * 20 for i in range(50)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    monkeypatch.setattr(tokenizing, "BATCH_BYTES", 3000)
    parts = list(tokenizing.slices(batch, "text"))
    assert len(parts) > 5
    sliced = [s.tolist() for part in parts for s in shingle_sets(part["text"])]
    assert sliced == [s.tolist() for s in shingle_sets(batch["text"])]


def test_no_documents_and_no_vectors(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


@pytest.mark.parametrize("per_cell", [4096, 8])
def test_links_equal_a_comparison_of_all_vectors(spark, per_cell):
    """Made-up vectors around a few directions, exact copies and unusable vectors."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 9))
    vectors = [(centres[i % 12] + rng.normal(size=9) * 0.08 * (i % 4)).tolist() for i in range(300)]
    vectors += vectors[:40]
    labels = [None if i % 50 == 7 else i % 3 for i in range(len(vectors))]
    odd = [None, [], [0.0] * 9, [math.nan] * 9, [math.inf] + [1.0] * 8, [None] + [1.0] * 8, vectors[0][:5], vectors[0][:5]]
    rows = list(zip(range(400), vectors + odd, labels + [0] * len(odd), strict=False))
    got = {r.vec_id: (r.n_links, r.component_id) for r in linked_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), per_cell=per_cell).collect()}

    usable = lambda v: bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)

    def linked(i, j):
        (_, a, la), (_, b, lb) = rows[i], rows[j]
        if i == j or la is None or la != lb or not usable(a) or not usable(b) or len(a) != len(b):
            return False
        return np.dot(a, b) / math.sqrt(np.dot(a, a) * np.dot(b, b)) >= 0.98

    ids = range(len(rows))
    links = {i: {j for j in ids if linked(i, j)} for i in ids}
    expected = components(ids, lambda i, j: j in links[i])
    assert got == {i: (len(links[i]), expected[i]) for i in ids}
