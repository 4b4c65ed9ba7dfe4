"""The count, pivot and activity results match the same SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from habitlake.plans import habit, pers, reports
from tests.conftest import assert_same_bag, duck_rows

CASES = [
    (habit.habit_category_agg, habit.HABIT_CATEGORY_NON_NULL_COUNTS_SQL),
    (habit.habit_choice_agg, habit.HABIT_CHOICE_NON_NULL_COUNTS_SQL),
    (habit.habit_mate_sex_agg, habit.HABIT_MATE_SEX_NON_NULL_COUNTS_SQL),
    (habit.habit_notification_time_agg, habit.NOTIFICATION_TIME_TOKEN_COUNTS_SQL),
    (habit.habit_notification_day_agg, habit.NOTIFICATION_DAY_TOKEN_COUNTS_SQL),
    (habit.habit_category_group_table, habit.HABIT_CATEGORY_ROW_COUNTS_SQL),
    (habit.habit_choice_group_table, habit.HABIT_CHOICE_ROW_COUNTS_SQL),
    (habit.habit_sex_group_table, habit.HABIT_MATE_SEX_ROW_COUNTS_SQL),
    (habit.habit_notification_day_group_table, habit.NOTIFICATION_DAY_ELEMENT_COUNTS_SQL),
    (habit.habit_notification_time_group_table, habit.NOTIFICATION_TIME_ELEMENT_COUNTS_SQL),
    (habit.notification_slot_load, habit.REMINDERS_PER_SLOT_SQL),
    (pers.sex_agg, pers.SEX_NON_NULL_COUNTS_SQL),
    (pers.age_agg, pers.AGE_NON_NULL_COUNTS_SQL),
    (pers.pers_sex_group_table, pers.SEX_ROW_COUNTS_SQL),
    (pers.pers_age_group_table, pers.AGE_ROW_COUNTS_SQL),
    (pers.pers_age_part_group_table, pers.AGE_BAND_ROW_COUNTS_SQL),
    (pers.duplicate_usernames, pers.SHARED_USERNAMES_SQL),
    (reports.pari_report_agg, reports.REPORT_KIND_COUNTS_PER_USER_SQL),
    (reports.status_agg, reports.STATUS_COUNTS_PER_USER_SQL),
    (reports.kind_status_matrix, reports.KIND_STATUS_ROWS_SQL),
    (reports.daily_report_counts, reports.DAILY_ROWS_AND_REPORTERS_SQL),
    (reports.weekly_approval_rate, reports.WEEKLY_APPROVAL_SHARE_SQL),
    (reports.user_report_streaks, reports.LONGEST_DAILY_STREAKS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_matches_sql(spark, request, dataset, query, sql):
    sf_dir = request.getfixturevalue(dataset)
    assert_same_bag(query(spark, sf_dir), duck_rows(sf_dir, sql))


@pytest.mark.parametrize("query,column", [(reports.report_pari_report_pivot_table, "pari_report"),
                                          (reports.report_status_pivot_table, "status")])
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_dynamic_pivots_match_brute_force_counts(spark, request, dataset, query, column):
    from collections import Counter, defaultdict

    from habitlake.operators.aggregate import pivot_column_names
    sf_dir = request.getfixturevalue(dataset)
    rows = spark.read.parquet(f"{sf_dir}/reports_data.parquet").select("user_id", column).collect()
    counts: dict[str, Counter] = defaultdict(Counter)
    for user, value in rows:
        counts[user][value] += 1
    values = sorted({v for _, v in rows}, key=lambda v: (v is not None, v or ""))
    names = pivot_column_names(values, {"user_id", "total_amount"})
    got = query(spark, sf_dir)
    assert got.columns == ["user_id", *names, "total_amount"]
    expected = {(u, *[c[v] for v in values], sum(c.values())) for u, c in counts.items()}
    assert {tuple(r) for r in got.collect()} == expected
