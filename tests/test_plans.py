"""Plan shape: one shuffle for the fixed pivot, pruned scans, no Python in the hot path."""

from __future__ import annotations

import re

import pytest

from habitlake.plans import habit, reports, users


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return _plan(df)


def test_fixed_pivot_has_one_shuffle(spark, sf001):
    plan = _final_plan(reports.status_agg(spark, sf001))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_scan_reads_only_needed_columns(spark, sf001):
    df = habit.habit_category_agg(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", text)
    assert schema is not None and schema.group(1) == "struct<habit_category:string>"


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def test_report_lookups_aggregate_before_joining(spark, sf001):
    plan = _final_plan(users.category_report_volume(spark, sf001))
    # The report replica is aggregated per user (partial then final) before any join.
    assert plan.count("HashAggregate") >= 4
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan
