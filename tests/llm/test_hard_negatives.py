"""Hard negatives against plain scoring of all pairs, on vectors made up for the test."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from habitlake.llm import hard_negatives
from habitlake.llm.hard_negatives import mine_hard_negatives
from tests.conftest import bag

COLUMNS = "vec_id long, label int, embedding array<double>, slot string, chunk int"


def plain(rows: list[tuple], positives: int = 5, negatives: int = 5) -> list[tuple]:
    """The rule stated for one anchor at a time, in exact whole numbers."""
    good = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for anchor in (i for i in good if i % 10 == 0):
        label, vector = good[anchor]
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, other == label) for i, (other, v) in good.items() if i != anchor)
        for score, positive in [(-s, i) for s, i, same in ranked if same][:positives]:
            window = [(-s, i) for s, i, same in ranked if not same and 80 * score <= -100 * s <= 100 * score][:negatives]
            found += [(anchor, positive, rank, i, score, s) for rank, (s, i) in enumerate(window, 1)]
    return found


@pytest.mark.parametrize("tiles", [(1024, 1 << 15, 2048), (4, 30, 7)])
def test_equals_scoring_all_pairs(spark, monkeypatch, tiles):
    for name, size in zip(("ANCHORS", "ROWS", "STEP"), tiles, strict=True):
        monkeypatch.setattr(hard_negatives, name, size)
    chance = random.Random(3)
    # Few different values, so that many scores are equal; one label holds a third of the rows.
    rows = [(i, chance.choice([0, 0, 1, 2, 3]), [chance.choice([-0.5, 0.1, 0.25, 0.5]) for _ in range(6)], "x", 1) for i in range(300)]
    odd = [None, [], [None] * 6, [math.nan, *[0.1] * 5], [math.inf] * 6, [0.5, 0.5], [0.0] * 6]
    rows += [(1000 + 5 * i, 1, v, None, None) for i, v in enumerate(odd)] + [(2000, None, [0.5] * 6, "", 0)]
    got = mine_hard_negatives(spark.createDataFrame(rows + rows[:40], COLUMNS), F.col("vec_id") % 10 == 0)
    assert bag(got.collect()) == bag(plain(rows)) and got.count() > 300


def test_very_large_components_are_scored_exactly(spark):
    rows = [(i, i % 2, [float(2 ** 18 + i), float(i)], None, None) for i in range(30)]
    got = mine_hard_negatives(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % 10 == 0, 2, 3)
    assert bag(got.collect()) == bag(plain(rows, 2, 3))
    huge = [(10 * i, i % 2, [1e300, -1.0], None, None) for i in range(4)]
    assert mine_hard_negatives(spark.createDataFrame(huge, COLUMNS), F.col("vec_id") % 10 == 0).count() == 8


def test_no_vectors_and_lone_labels(spark):
    every = F.col("vec_id") % 10 == 0
    assert mine_hard_negatives(spark.createDataFrame([], COLUMNS), every).collect() == []
    assert mine_hard_negatives(spark.createDataFrame([(10, 1, [1.0], "", 0), (20, 2, [1.0], "", 0)], COLUMNS), every).collect() == []
