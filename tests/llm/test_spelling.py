"""Spelling variants against comparing every word with every other, on words made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from habitlake.llm import spelling
from habitlake.llm.spelling import count_words, followed, spelling_variants
from tests.conftest import bag


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + 1:] == b[at + 1:] or a[at + 1:] == b[at:] or a[at:] == b[at + 1:]


def plain(counts: dict[str, int]) -> list[tuple]:
    near = {w: sorted((o for o in counts if one_edit(w, o)), key=lambda o: (-counts[o], o)) for w in counts}
    form = {w: o[0] if o and counts[o[0]] >= 2 * counts[w] else None for w, o in near.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return [(w, form[w], root(w), n, len(near[w]), form[w] and counts[form[w]]) for w, n in counts.items()]


@pytest.mark.parametrize("sizes", [(1024, 30_000), (5, 40)])
def test_equals_comparing_all_words(spark, monkeypatch, sizes):
    monkeypatch.setattr(spelling, "BLOCK", sizes[0])
    monkeypatch.setattr(spelling, "AT_ONCE", sizes[1])
    chance = random.Random(11)
    words = {"".join(chance.choices("abé", k=chance.randint(1, 7))) for _ in range(500)}  # short ones with few letters: dense
    words |= {"same" + "".join(chance.choices("xyz", k=4)) for _ in range(60)} | {"a", "b", "ab", "a" * 300, "a" * 299, "b" + "a" * 299}
    counts = {w: chance.choice([1, 1, 2, 3, 8, 40]) for w in sorted(words)}
    got = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert bag(got.collect()) == bag(plain(counts))


def test_words_of_odd_texts(spark):
    texts = ["Größe GRÖSSE größe. größe_größe1", None, "", "x" * 3 + "\n", "don't Ñandú ñandú", "word " * 300_000 + "Words, words; WORDS", "ÀÀÀÀÀ àààààà ÿÿÿÿÿ×ÿ"]
    docs = spark.createDataFrame([(t, "n", 1) for t in texts], "text string, word string, n int")
    expected: Counter = Counter()
    for text in texts:
        expected.update(re.findall("[A-Za-zÀ-ÿ]+", "".join(c.lower() if c.isascii() else c for c in text or "")))
    got = count_words(docs, min_length=5, min_count=2)
    assert bag(got.collect()) == bag([(w, n) for w, n in expected.items() if len(w) >= 5 and n >= 2])


def test_no_words_and_long_chains(spark):
    nothing = spark.createDataFrame([], "word string, n long")
    assert spelling_variants(nothing).collect() == []
    chain = spark.createDataFrame([(f"w{i:02}", f"w{i + 1:02}") for i in range(40)], "word string, form string")
    assert {r.root for r in followed(chain).collect()} == {"w40"}
