"""Results over the habit replica: category, choice and mate-sex counts, reminder list counts.

Two families exist side by side because downstream readers rely on both:

* the ``*_agg`` results count non-NULL values (the NULL group reports 0) and split
  list text at plain commas, keeping quotes;
* the ``*_group_table`` results count rows (the NULL group included) and parse list
  text as JSON arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlake.functions.columns import parse_json_list
from habitlake.operators.aggregate import element_counts, group_aggregate, token_counts, value_counts
from habitlake.plans.common import duck_json_list, duck_split_list, table
from habitlake.session import shared_dir


def _habit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return table(spark, sf_dir, "habit_data")


# --- counts of non-NULL values --------------------------------------------------

def habit_category_agg(spark: SparkSession, sf_dir: str, ordered: bool = True) -> DataFrame:
    """Non-NULL habit categories counted per value, sorted by count."""
    return group_aggregate(_habit(spark, sf_dir), "habit_category", ordered=ordered)


def habit_choice_agg(spark: SparkSession, sf_dir: str, ordered: bool = True) -> DataFrame:
    """Non-NULL habit choices counted per value, sorted by count."""
    return group_aggregate(_habit(spark, sf_dir), "habit_choice", ordered=ordered)


def habit_mate_sex_agg(spark: SparkSession, sf_dir: str, ordered: bool = True) -> DataFrame:
    """Non-NULL preferred mate sexes counted per value, sorted by count."""
    return group_aggregate(_habit(spark, sf_dir), "habit_mate_sex", ordered=ordered)


def habit_notification_time_agg(spark: SparkSession, sf_dir: str, ordered: bool = True) -> DataFrame:
    """Comma-split tokens of the reminder-time list text, quotes kept, counted."""
    return token_counts(_habit(spark, sf_dir), "habit_notification_time", ordered=ordered)


def habit_notification_day_agg(spark: SparkSession, sf_dir: str, ordered: bool = True) -> DataFrame:
    """Comma-split tokens of the reminder-day list text, quotes kept, counted."""
    return token_counts(_habit(spark, sf_dir), "habit_notification_day", ordered=ordered)


def non_null_counts_sql(column: str, source: str = "habit_data") -> str:
    """DuckDB statement of a non-NULL count per value of one column."""
    return (f"SELECT {column}, count({column}) AS count FROM {source} "
            f"GROUP BY {column} ORDER BY count DESC, {column}")


def token_counts_sql(column: str) -> str:
    """DuckDB statement of the comma-split token counts of one list column."""
    return (f"SELECT tok AS {column}, count(*) AS count FROM "
            f"(SELECT unnest({duck_split_list(column)}) AS tok FROM habit_data WHERE {column} IS NOT NULL) "
            f"GROUP BY tok ORDER BY count DESC, tok")


HABIT_CATEGORY_NON_NULL_COUNTS_SQL = non_null_counts_sql("habit_category")
HABIT_CHOICE_NON_NULL_COUNTS_SQL = non_null_counts_sql("habit_choice")
HABIT_MATE_SEX_NON_NULL_COUNTS_SQL = non_null_counts_sql("habit_mate_sex")
NOTIFICATION_TIME_TOKEN_COUNTS_SQL = token_counts_sql("habit_notification_time")
NOTIFICATION_DAY_TOKEN_COUNTS_SQL = token_counts_sql("habit_notification_day")


# --- row counts, NULL group included ------------------------------------------------

def habit_category_group_table(spark: SparkSession, sf_dir: str, ordered: bool = True) -> DataFrame:
    """Habit rows per category, the NULL group counted, sorted by count."""
    return value_counts(_habit(spark, sf_dir), "habit_category", ordered=ordered)


def habit_choice_group_table(spark: SparkSession, sf_dir: str, ordered: bool = True) -> DataFrame:
    """Habit rows per chosen habit, the NULL group counted, sorted by count."""
    return value_counts(_habit(spark, sf_dir), "habit_choice", ordered=ordered)


def habit_sex_group_table(spark: SparkSession, sf_dir: str, ordered: bool = True) -> DataFrame:
    """Habit rows per preferred mate sex, the NULL group counted, sorted by count."""
    return value_counts(_habit(spark, sf_dir), "habit_mate_sex", ordered=ordered)


def habit_notification_day_group_table(spark: SparkSession, sf_dir: str, ordered: bool = True) -> DataFrame:
    """Elements of the reminder-day lists read as JSON arrays, counted."""
    return element_counts(_habit(spark, sf_dir), "habit_notification_day", "notification_day", ordered=ordered)


def habit_notification_time_group_table(spark: SparkSession, sf_dir: str, ordered: bool = True) -> DataFrame:
    """Elements of the reminder-time lists read as JSON arrays, counted."""
    return element_counts(_habit(spark, sf_dir), "habit_notification_time", "notification_time", ordered=ordered)


def row_counts_sql(column: str, source: str = "habit_data", alias: str | None = None) -> str:
    """DuckDB statement of the row count per value of one column, NULL included."""
    alias = alias or column
    return (f"SELECT {column} AS {alias}, count(*) AS count FROM {source} "
            f"GROUP BY {column} ORDER BY count DESC, {alias} NULLS FIRST")


def element_counts_sql(column: str, alias: str) -> str:
    """DuckDB statement of the JSON-array element counts of one list column."""
    return (f"SELECT el AS {alias}, count(*) AS count FROM "
            f"(SELECT unnest({duck_json_list(column)}) AS el FROM habit_data) "
            f"GROUP BY el ORDER BY count DESC, el NULLS FIRST")


HABIT_CATEGORY_ROW_COUNTS_SQL = row_counts_sql("habit_category")
HABIT_CHOICE_ROW_COUNTS_SQL = row_counts_sql("habit_choice")
HABIT_MATE_SEX_ROW_COUNTS_SQL = row_counts_sql("habit_mate_sex")
NOTIFICATION_DAY_ELEMENT_COUNTS_SQL = element_counts_sql("habit_notification_day", "notification_day")
NOTIFICATION_TIME_ELEMENT_COUNTS_SQL = element_counts_sql("habit_notification_time", "notification_time")


# --- reminder load and frequent choices ----------------------------------------------

def notification_slot_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reminders per (weekday, time) pair: every listed day with every listed time of a row.

    Identical list pairs are counted first (schedules repeat a lot), so the
    per-row day x time product is only expanded once per distinct schedule.
    """
    habit = _habit(spark, sf_dir)
    schedules = (habit.groupBy("habit_notification_day", "habit_notification_time")
                 .agg(F.count(F.lit(1)).alias("n")))
    days = schedules.select(
        F.explode(parse_json_list("habit_notification_day")).alias("notification_day"),
        "habit_notification_time", "n").where(F.col("notification_day").isNotNull())
    pairs = days.select(
        "notification_day", F.explode(parse_json_list("habit_notification_time")).alias("notification_time"), "n"
    ).where(F.col("notification_time").isNotNull())
    return pairs.groupBy("notification_day", "notification_time").agg(F.sum("n").alias("reminders"))


REMINDERS_PER_SLOT_SQL = f"""
WITH s AS (SELECT habit_notification_day, habit_notification_time, count(*) AS n
           FROM habit_data GROUP BY ALL),
d AS (SELECT unnest({duck_json_list('habit_notification_day')}) AS notification_day, habit_notification_time, n FROM s),
t AS (SELECT notification_day, unnest({duck_json_list('habit_notification_time')}) AS notification_time, n
      FROM d WHERE notification_day IS NOT NULL)
SELECT notification_day, notification_time, sum(n)::BIGINT AS reminders
FROM t WHERE notification_time IS NOT NULL GROUP BY ALL
"""


def approx_top_habit_choices(spark: SparkSession, sf_dir: str, support: float = 0.01) -> DataFrame:
    """Habit choices holding at least ``support`` of all rows, with their row counts.

    Counting is exact and cheap here: the aggregation combines map-side, so each
    partition ships one row per distinct choice. The counts are checkpointed, so the
    table is scanned once; the threshold is applied against the row count, a scalar
    subquery over the same counts.
    """
    habit = _habit(spark, sf_dir)
    shared_dir(spark)
    counts = habit.groupBy("habit_choice").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    total = counts.agg(F.sum("rows")).scalar()
    return (counts.where(F.col("habit_choice").isNotNull() & (F.col("rows") >= F.lit(support) * total))
            .select("habit_choice", F.col("rows").cast("double").alias("rows")))
