"""Laws that hold for any input: counts add up, pivot totals bound their columns, and
replaying captured changes rebuilds every snapshot."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from habitlake.operators.aggregate import pivot_dynamic, pivot_fixed, value_counts
from habitlake.operators.changes import apply_events, capture_changes

KEYS = st.one_of(st.none(), st.sampled_from(["a", "A", "", "ND", " a", "photo", "text", "Привет"]))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3"]), KEYS), min_size=1, max_size=40))
def test_counts_and_pivots_add_up(spark, rows):
    df = spark.createDataFrame(rows, "user_id string, kind string")
    counts = value_counts(df, "kind").collect()
    assert sum(r["count"] for r in counts) == len(rows)
    fixed = pivot_fixed(df, "user_id", "kind", ["photo", "text"]).collect()
    for r in fixed:
        assert r.total >= r.photo + r.text
    dynamic = pivot_dynamic(df, "user_id", "kind").collect()
    per_user = Counter(u for u, _ in rows)
    for r in dynamic:
        assert r.total_amount == per_user[r.user_id]


SNAPSHOT_ROW = st.tuples(st.sampled_from(["1", "2", "3", "4"]), st.sampled_from(["x", "y", None]))


@SETTINGS
@given(st.lists(st.lists(SNAPSHOT_ROW, max_size=6), min_size=1, max_size=4))
def test_replaying_changes_rebuilds_snapshots(spark, snapshots):
    rows = [(f"s{i}", uid, name) for i, snap in enumerate(snapshots) for uid, name in snap]
    if not rows:
        return
    df = spark.createDataFrame(rows, "snap string, user_id string, name string")
    events = capture_changes(df, "snap", F.col("user_id"), ["user_id", "name"]).cache()
    present = sorted({r[0] for r in rows})
    for snap in present:
        rebuilt = Counter(tuple(r) for r in apply_events(events, "snap", snap).collect())
        expected = Counter(set((u, n) for s, u, n in rows if s == snap))
        assert rebuilt == expected, snap
    events.unpersist()


LIST_TEXT = st.text(alphabet=st.sampled_from(["[", "]", ",", " ", "'", '"', "a", "M", "П", "\t"]), max_size=14)


@SETTINGS
@given(st.lists(LIST_TEXT, min_size=1, max_size=25))
def test_token_split_matches_its_plain_statement(spark, texts):
    from habitlake.functions.columns import split_list
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(split_list("t")).collect()]
    expected = [[piece.lstrip(" ") for piece in t.strip("[]").split(",")] for t in texts]
    assert got == expected


@SETTINGS
@given(st.lists(st.lists(st.one_of(st.none(), st.text(max_size=6)), max_size=5), min_size=1, max_size=20))
def test_json_list_parse_round_trips(spark, lists):
    import json

    from habitlake.functions.columns import parse_json_list
    texts = [json.dumps(values, ensure_ascii=False) for values in lists]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_json_list("t")).collect()] == lists
