"""Estimates and samples stay within their stated bounds of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from habitlake.plans import habit, reports
from tests.conftest import bag


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_distinct_reporters_within_five_percent(spark, request, dataset):
    sf_dir = request.getfixturevalue(dataset)
    exact = {r.day: r.n for r in spark.read.parquet(f"{sf_dir}/reports_data.parquet")
             .groupBy(F.substring("date", 1, 10).alias("day")).agg(F.countDistinct("user_id").alias("n")).collect()}
    est = {r.day: r.reporters for r in reports.approx_distinct_reporters_daily(spark, sf_dir).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert est[day] >= 1 and abs(est[day] - n) <= 0.05 * n


def _nearest_rank(values, p):
    values = sorted(values)
    return values[max(0, math.ceil(p * len(values)) - 1)]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_report_count_quantiles_within_ten_percent(spark, request, dataset):
    sf_dir = request.getfixturevalue(dataset)
    counts = [r.n for r in spark.read.parquet(f"{sf_dir}/reports_data.parquet").where("user_id <> ''")
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).collect()]
    row = reports.approx_report_count_quantiles(spark, sf_dir).collect()
    assert len(row) == 1
    for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        exact = _nearest_rank(counts, p)
        assert abs(row[0][col] - exact) <= 0.1 * exact, col


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_top_choices_thresholds(spark, request, dataset):
    sf_dir = request.getfixturevalue(dataset)
    table = spark.read.parquet(f"{sf_dir}/habit_data.parquet")
    n = table.count()
    exact = {r.habit_choice: r.c for r in table.where("habit_choice IS NOT NULL")
             .groupBy("habit_choice").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.habit_choice: r.rows for r in habit.approx_top_habit_choices(spark, sf_dir).collect()}
    for value, c in exact.items():
        if c >= 0.01 * n:
            assert value in got
        if c < 0.005 * n:
            assert value not in got
    for value, est in got.items():
        assert abs(est - exact[value]) <= 0.05 * exact[value]


def test_review_sample_per_status(spark, sf001):
    table = spark.read.parquet(f"{sf001}/reports_data.parquet")
    sample = reports.sample_reports_for_review(spark, sf001)
    again = reports.sample_reports_for_review(spark, sf001)
    assert bag(sample.collect()) == bag(again.collect())
    assert sample.exceptAll(table).count() == 0
    sizes = {r.status: r.n for r in table.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    chosen = {r.status: r.n for r in sample.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    for status, n in sizes.items():
        k = chosen.get(status, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2, status


def test_preview_is_ten_rows_of_the_table(spark, sf001):
    from habitlake.plans import pers
    rows = pers.preview_table(spark, sf001)
    assert rows.count() == 10
    assert rows.exceptAll(spark.read.parquet(f"{sf001}/pers_data.parquet")).count() == 0


def test_review_sample_ignores_split_sizes(spark, sf001):
    first = bag(reports.sample_reports_for_review(spark, sf001).collect())
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
        again = reports.sample_reports_for_review(spark, sf001)
        assert again.rdd.getNumPartitions() > 1
        assert bag(again.collect()) == first
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    other_seed = bag(reports.sample_reports_for_review(spark, sf001, seed=7).collect())
    assert other_seed != first
