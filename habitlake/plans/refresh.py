"""Refreshes of the published result tables, one-off or continuous.

Two sets of results are published. The Spark set lives in namespaces
``habit_data_aggregate``, ``pers_data_aggregate`` and ``report_data_aggregate``;
the SQL set in ``habit_agg``, ``pers_agg`` and ``report_agg``. A refresh rewrites
each table of one namespace and drops tables the run no longer writes; other
namespaces stay as they are. Stored tables are unsorted: ordering is a property
of a query's returned rows, not of a table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlake.operators.aggregate import group_aggregate, pivot_dynamic, pivot_fixed
from habitlake.plans import habit, pers, reports
from habitlake.plans.reports import REVIEW_STATUSES
from habitlake.session import run_dir
from habitlake.sources.catalog import refresh_namespace
from habitlake.sources.tables import read_table_stream
from habitlake.streaming.live import read_live_result, start_live_result, start_periodic_rebuild


def _location(spark: SparkSession, namespace: str) -> str:
    return f"{run_dir(spark, 'warehouse')}/{namespace}.db"


def _refresh(spark: SparkSession, namespace: str, results: dict[str, DataFrame]) -> DataFrame:
    return refresh_namespace(spark, namespace, results, _location(spark, namespace))


def habit_results(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    """The habit results stored by the Spark-set refresh, unsorted."""
    return {
        "habit_category_group_table": habit.habit_category_group_table(spark, sf_dir, ordered=False),
        "habit_choice_group_table": habit.habit_choice_group_table(spark, sf_dir, ordered=False),
        "habit_sex_group_table": habit.habit_sex_group_table(spark, sf_dir, ordered=False),
        "habit_notification_day_group_table": habit.habit_notification_day_group_table(spark, sf_dir, ordered=False),
        "habit_notification_time_group_table": habit.habit_notification_time_group_table(spark, sf_dir, ordered=False),
    }


def pers_results(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    """The personal results stored by the Spark-set refresh, unsorted."""
    return {
        "pers_sex_group_table": pers.pers_sex_group_table(spark, sf_dir, ordered=False),
        "pers_age_group_table": pers.pers_age_group_table(spark, sf_dir, ordered=False),
        "pers_age_part_group_table": pers.pers_age_part_group_table(spark, sf_dir, ordered=False),
    }


def report_results(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    """The report pivots stored by the Spark-set refresh."""
    return {
        "report_pari_report_pivot_table": reports.report_pari_report_pivot_table(spark, sf_dir),
        "report_status_pivot_table": reports.report_status_pivot_table(spark, sf_dir),
    }


def sql_results(spark: SparkSession, sf_dir: str) -> dict[str, dict[str, DataFrame]]:
    """The nine SQL-set results by namespace, unsorted."""
    return {
        "habit_agg": {
            "habit_category_agg": habit.habit_category_agg(spark, sf_dir, ordered=False),
            "habit_choice_agg": habit.habit_choice_agg(spark, sf_dir, ordered=False),
            "habit_mate_sex_agg": habit.habit_mate_sex_agg(spark, sf_dir, ordered=False),
            "habit_notification_time_agg": habit.habit_notification_time_agg(spark, sf_dir, ordered=False),
            "habit_notification_day_agg": habit.habit_notification_day_agg(spark, sf_dir, ordered=False),
        },
        "pers_agg": {
            "sex_agg": pers.sex_agg(spark, sf_dir, ordered=False),
            "age_agg": pers.age_agg(spark, sf_dir, ordered=False),
        },
        "report_agg": {
            "pari_report_agg": reports.pari_report_agg(spark, sf_dir),
            "status_agg": reports.status_agg(spark, sf_dir),
        },
    }


def refresh_habit_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite the habit results in namespace habit_data_aggregate; returns stored row counts."""
    return _refresh(spark, "habit_data_aggregate", habit_results(spark, sf_dir))


def refresh_pers_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite the personal results in namespace pers_data_aggregate; returns stored row counts."""
    return _refresh(spark, "pers_data_aggregate", pers_results(spark, sf_dir))


def refresh_report_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite the report pivots in namespace report_data_aggregate; returns stored row counts."""
    return _refresh(spark, "report_data_aggregate", report_results(spark, sf_dir))


def refresh_sql_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One run of the SQL-set refresh: all nine tables in their three namespaces."""
    summaries = [_refresh(spark, ns, results) for ns, results in sql_results(spark, sf_dir).items()]
    return reduce(DataFrame.unionByName, summaries)


def start_sql_refresh(spark: SparkSession, sf_dir: str, checkpoint: str, interval: str | None = "2 minutes"):
    """Keep the SQL-set results current: rebuild them at most every ``interval`` when any of
    the three replicas received new files."""
    arrivals = [read_table_stream(spark, sf_dir, name).select("user_id") for name in ("pers_data", "habit_data", "reports_data")]
    return start_periodic_rebuild(reduce(DataFrame.unionByName, arrivals),
                                  lambda: refresh_sql_results(spark, sf_dir), checkpoint, interval)


# --- live results ---------------------------------------------------------------------------------

def _live(spark: SparkSession, job: str, result: DataFrame, finish=None, interval=None) -> DataFrame:
    folder = run_dir(spark, job)
    start_live_result(result, f"{folder}/result", f"{folder}/checkpoint", interval, finish).awaitTermination()
    return read_live_result(spark, f"{folder}/result")


def live_status_counts_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-user status counts over the report replica read as a stream (conditional counts stream as is)."""
    return pivot_fixed(read_table_stream(spark, sf_dir, "reports_data"), "user_id", "status", REVIEW_STATUSES)


def live_habit_category_counts_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Non-NULL habit category counts over the habit replica read as a stream."""
    return group_aggregate(read_table_stream(spark, sf_dir, "habit_data"), "habit_category", ordered=False)


def live_report_kind_counts_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts per (user, report kind); the pivot into one column per kind happens on each
    trigger's complete result, since a stream cannot pivot on values it has not seen."""
    stream = read_table_stream(spark, sf_dir, "reports_data")
    return stream.groupBy("user_id", "pari_report").agg(F.count(F.lit(1)).alias("n"))


def pivot_kind_counts(counts: DataFrame) -> DataFrame:
    """Pivot streamed (user, kind) counts into one column per kind plus a row total."""
    return pivot_dynamic(counts, "user_id", "pari_report", measure="n", materialize=False)


def live_status_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the live status counts once over what is available and read the stored result."""
    return _live(spark, "live-status", live_status_counts_stream(spark, sf_dir))


def live_habit_category_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the live category counts once over what is available and read the stored result."""
    return _live(spark, "live-category", live_habit_category_counts_stream(spark, sf_dir))


def live_report_kind_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the live kind pivot once over what is available and read the stored result."""
    return _live(spark, "live-kind-pivot", live_report_kind_counts_stream(spark, sf_dir), pivot_kind_counts)


def start_live_status_counts(spark: SparkSession, sf_dir: str, result_path: str, checkpoint: str,
                             interval: str | None = "2 minutes"):
    """Keep the status counts below ``result_path`` current every ``interval`` while new reports arrive."""
    return start_live_result(live_status_counts_stream(spark, sf_dir), result_path, checkpoint, interval)


def start_live_habit_category_counts(spark: SparkSession, sf_dir: str, result_path: str, checkpoint: str,
                                     interval: str | None = "2 minutes"):
    """Keep the category counts below ``result_path`` current every ``interval`` while new habits arrive."""
    return start_live_result(live_habit_category_counts_stream(spark, sf_dir), result_path, checkpoint, interval)


def start_live_report_kind_pivot(spark: SparkSession, sf_dir: str, result_path: str, checkpoint: str,
                                 interval: str | None = "2 minutes"):
    """Keep the kind pivot below ``result_path`` current every ``interval`` while new reports arrive."""
    return start_live_result(live_report_kind_counts_stream(spark, sf_dir), result_path, checkpoint, interval,
                             pivot_kind_counts)


# --- DuckDB statements of what each refresh stores: the row count of every table ----------------

def _stored_counts_sql(namespace: str, tables: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{namespace}' AS namespace, '{name}' AS table_name, "
        f"(SELECT count(*) FROM ({sql.strip()})) AS row_count" for name, sql in tables.items())


_DISTINCT_USERS_SQL = "SELECT DISTINCT user_id FROM reports_data"

HABIT_RESULT_TABLE_SIZES_SQL = _stored_counts_sql("habit_data_aggregate", {
    "habit_category_group_table": habit.HABIT_CATEGORY_ROW_COUNTS_SQL,
    "habit_choice_group_table": habit.HABIT_CHOICE_ROW_COUNTS_SQL,
    "habit_sex_group_table": habit.HABIT_MATE_SEX_ROW_COUNTS_SQL,
    "habit_notification_day_group_table": habit.NOTIFICATION_DAY_ELEMENT_COUNTS_SQL,
    "habit_notification_time_group_table": habit.NOTIFICATION_TIME_ELEMENT_COUNTS_SQL,
})
PERS_RESULT_TABLE_SIZES_SQL = _stored_counts_sql("pers_data_aggregate", {
    "pers_sex_group_table": pers.SEX_ROW_COUNTS_SQL,
    "pers_age_group_table": pers.AGE_ROW_COUNTS_SQL,
    "pers_age_part_group_table": pers.AGE_BAND_ROW_COUNTS_SQL,
})
REPORT_RESULT_TABLE_SIZES_SQL = _stored_counts_sql("report_data_aggregate", {
    "report_pari_report_pivot_table": _DISTINCT_USERS_SQL,
    "report_status_pivot_table": _DISTINCT_USERS_SQL,
})
SQL_RESULT_TABLE_SIZES_SQL = " UNION ALL ".join([
    _stored_counts_sql("habit_agg", {
        "habit_category_agg": habit.HABIT_CATEGORY_NON_NULL_COUNTS_SQL,
        "habit_choice_agg": habit.HABIT_CHOICE_NON_NULL_COUNTS_SQL,
        "habit_mate_sex_agg": habit.HABIT_MATE_SEX_NON_NULL_COUNTS_SQL,
        "habit_notification_time_agg": habit.NOTIFICATION_TIME_TOKEN_COUNTS_SQL,
        "habit_notification_day_agg": habit.NOTIFICATION_DAY_TOKEN_COUNTS_SQL,
    }),
    _stored_counts_sql("pers_agg", {"sex_agg": pers.SEX_NON_NULL_COUNTS_SQL, "age_agg": pers.AGE_NON_NULL_COUNTS_SQL}),
    _stored_counts_sql("report_agg", {"pari_report_agg": reports.REPORT_KIND_COUNTS_PER_USER_SQL,
                                      "status_agg": reports.STATUS_COUNTS_PER_USER_SQL}),
])
