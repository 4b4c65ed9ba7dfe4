"""Inputs where one key holds a third or more of all rows give exact results.

The rows are made up for the test: a hot report sender, a hub in the mate graph, and a
user with many versions in one export.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from habitlake import schemas
from habitlake.operators.aggregate import pivot_fixed
from habitlake.operators.changes import capture_changes
from habitlake.operators.graph import _large_star, _small_star, connected_components
from habitlake.plans.reports import REVIEW_STATUSES
from tests.conftest import bag

STATUSES = ["approved", "waiting", "rejected", "deleted", "expired", None]


def _reports(spark):
    rows = []
    for i in range(12_000):
        user = "hot" if i % 3 == 0 else f"u{i % 97}"
        day = dt.date(2024, 1, 1) + dt.timedelta(days=(i * 7) % 200)
        rows.append((user, "photo", f"{day} 10:00:00", STATUSES[i % len(STATUSES)], "ND", str(day)))
    return spark.createDataFrame(rows, schemas.REPORTS_DATA), rows


def test_status_counts_with_a_hot_user(spark):
    df, rows = _reports(spark)
    got = {r.user_id: tuple(r)[1:] for r in pivot_fixed(df, "user_id", "status", REVIEW_STATUSES).collect()}
    per_user: dict[str, Counter] = {}
    for user, _, _, status, _, _ in rows:
        per_user.setdefault(user, Counter())[status] += 1
    for user, c in per_user.items():
        total = sum(n for s, n in c.items() if s is not None)
        assert got[user] == (c["approved"], c["waiting"], c["rejected"], c["deleted"], total)


def test_streaks_with_a_hot_user(spark, tmp_path):
    from habitlake.plans import reports
    df, rows = _reports(spark)
    folder = str(tmp_path)
    df.write.mode("overwrite").parquet(f"{folder}/reports_data.parquet")
    got = {r.user_id: (r.active_days, r.longest_streak, r.streak_start)
           for r in reports.user_report_streaks(spark, folder).collect()}
    days = sorted({dt.date.fromisoformat(r[2][:10]) for r in rows if r[0] == "hot"})
    best, start, run, run_start = 0, None, 0, None
    for i, d in enumerate(days):
        run, run_start = (run + 1, run_start) if i and days[i - 1] + dt.timedelta(days=1) == d else (1, d)
        if run > best:
            best, start = run, run_start
    assert got["hot"] == (len(days), best, start)


def test_capture_with_many_versions_of_one_key(spark):
    rows = [("e1", "hot", f"v{i}") for i in range(3000)] + [("e2", "hot", f"v{i}") for i in range(1500, 4500)]
    rows += [("e1", f"k{i}", "x") for i in range(200)] + [("e2", f"k{i}", "y") for i in range(200)]
    df = spark.createDataFrame(rows, "source_file string, user_id string, name string")
    events = capture_changes(df, "source_file", F.col("user_id"), ["user_id", "name"])
    ops = Counter((r.source_file, r.op) for r in events.where(F.col("user_id") == "hot").collect())
    assert ops == Counter({("e1", "r"): 3000, ("e2", "d"): 1500, ("e2", "c"): 1500})
    assert events.where((F.col("op") == "u")).count() == 200


def test_components_of_a_hub(spark):
    edges = [("hub", f"leaf{i:04d}") for i in range(3000)] + [(f"leaf{i:04d}", f"tail{i:04d}") for i in range(50)]
    edges += [("p1", "p2"), ("p2", "p3"), ("solo", "solo")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df, "src", "dst").collect()}
    assert len(got) == 1 + 3000 + 50 + 3 + 1
    assert {c for n, c in got.items() if n.startswith(("hub", "leaf", "tail"))} == {"hub"}
    assert got["p3"] == "p1" and got["solo"] == "solo"
    assert bag([(c,) for c in got.values()])[("hub",)] == 3051


def test_edges_of_a_hub_are_split_over_tasks(spark):
    ids = spark.range(200_000)
    edges = lambda hub: ids.select((F.col("id") + 1000).alias("u"), F.when(F.col("id") % 3 == 0, hub).otherwise(F.col("id") % 1000).alias("v"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        # The first step follows edges to greater nodes, the second to smaller ones.
        for star, hub in ((_large_star, 0), (_small_star, 1_000_000)):
            linked = star(edges(hub))
            linked.collect()
            assert "skew=true" in linked._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
