"""From workbook exports to operational tables and their change feed.

The users sheet is split into personal, habit and pairing sets, cleaned,
validated against the operational tables' types and lengths, and loaded all or
nothing. Consecutive exports are compared to produce change events, which are
published as flat JSON messages on one topic per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlake import schemas
from habitlake.functions.columns import MISSING, date_prefix, normalize_quotes, strip_spaces
from habitlake.operators.changes import capture_changes, change_messages
from habitlake.operators.prepare import (fill_missing, length_checks, load_all_or_nothing, split_columns,
                                         violations, whole_number)
from habitlake.plans.common import table
from habitlake.session import run_dir
from habitlake.sources.csv import read_csv, write_csv
from habitlake.sources.topics import read_topic, write_topic

STAGING_SETS = {
    "pers_data": schemas.PERS_COLUMNS,
    "habit_data": schemas.HABIT_COLUMNS,
    "pari_data": schemas.PARI_COLUMNS,
}


def stage_split(sheet: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the three column sets of the sheet as CSV folders below ``folder``."""
    sets = split_columns(sheet, STAGING_SETS)
    for name, df in sets.items():
        write_csv(df, f"{folder}/{name}")
    return sets


def split_pari_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage all three sets and return the pairing set, which is only ever staged."""
    sets = stage_split(table(spark, sf_dir, "user_sheet"), run_dir(spark, "staging"))
    return sets["pari_data"]


def stage_csv_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the users sheet as staging CSV and read it back with the all-text schema."""
    folder = run_dir(spark, "sheet-csv")
    write_csv(table(spark, sf_dir, "user_sheet"), folder)
    return read_csv(spark, folder, schemas.USER_SHEET)


# --- cleaning and validation ---------------------------------------------------------------

def clean_pers(sheet: DataFrame) -> DataFrame:
    """Personal columns typed and filled, with the names of failed checks per row."""
    age_text = F.col("age")
    blank = age_text.isNull() | age_text.rlike(r"^\s*\z")
    age = whole_number(age_text)
    filled = sheet.select(
        "user_id",
        F.coalesce("name", F.lit(MISSING)).alias("name"),
        age.alias("age"),
        F.coalesce("sex", F.lit(MISSING)).alias("sex"),
        F.coalesce("username", F.lit(MISSING)).alias("username"),
        F.coalesce(date_prefix("date_registration"), F.lit(MISSING)).alias("date_registration"),
        (~blank & age.isNull()).alias("_bad_age"))
    checks = length_checks(schemas.PERS_MAX_LENGTHS, ["user_id", "name"]) + [("age", F.col("_bad_age"))] + \
        length_checks(schemas.PERS_MAX_LENGTHS, ["sex", "username", "date_registration"])
    return filled.select(*schemas.PERS_COLUMNS, violations(checks).alias("violations"))


def clean_habit(sheet: DataFrame) -> DataFrame:
    """Habit columns filled with the missing marker and list text turned into JSON."""
    filled = fill_missing(sheet.select(*schemas.HABIT_COLUMNS), schemas.HABIT_COLUMNS)
    lists = ["habit_notification_day", "habit_notification_time"]
    out = filled.select(*[normalize_quotes(c).alias(c) if c in lists else F.col(c) for c in schemas.HABIT_COLUMNS])
    checks = length_checks(schemas.HABIT_MAX_LENGTHS, ["user_id"])
    return out.select("*", violations(checks).alias("violations"))


def prepare_pers_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean and validate the personal columns; load them only if no row has a violation."""
    cleaned = clean_pers(table(spark, sf_dir, "user_sheet"))
    load_all_or_nothing(cleaned, run_dir(spark, "operational") + "/pers_data")
    return cleaned


def prepare_habit_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the habit columns, fix list quotes, validate; load only if no row has a violation."""
    cleaned = clean_habit(table(spark, sf_dir, "user_sheet"))
    load_all_or_nothing(cleaned, run_dir(spark, "operational") + "/habit_data")
    return cleaned


# --- change capture and publishing ------------------------------------------------------------

def sheet_change_events(sheet: DataFrame, columns: list[str]) -> DataFrame:
    """Change events of one column set between consecutive exports (images as raw text,
    user_id with surrounding spaces removed)."""
    keyed = sheet.select("source_file", strip_spaces("user_id").alias("_key"),
                         *[strip_spaces("user_id").alias("user_id") if c == "user_id" else F.col(c)
                           for c in columns])
    return capture_changes(keyed, "source_file", F.col("_key"), columns)


def user_change_events(sheet: DataFrame) -> DataFrame:
    """Personal-data change events between consecutive exports."""
    return sheet_change_events(sheet, schemas.PERS_COLUMNS)


def capture_user_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal-data change events between consecutive workbook exports."""
    return user_change_events(table(spark, sf_dir, "user_sheet")).drop("snapshot_no")


def export_messages(sheet: DataFrame) -> DataFrame:
    """Change messages of the personal and habit tables captured from the exports.

    Values publish as the operational tables hold them: ages as JSON integers when
    the text is a whole number (else null), list text with double quotes.
    """
    pers = change_messages(user_change_events(sheet), "pers_data", schemas.PERS_COLUMNS,
                           typed={"age": whole_number})
    lists = {c: normalize_quotes for c in ("habit_notification_day", "habit_notification_time")}
    habit = change_messages(sheet_change_events(sheet, schemas.HABIT_COLUMNS), "habit_data",
                            schemas.HABIT_COLUMNS, typed=lists)
    return pers.unionByName(habit)


def publish_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the captured changes to topics postgres.public.pers_data and
    postgres.public.habit_data, one flat JSON message per event, a user's messages in the order of the exports, and
    read the topics back."""
    sink = {"format": "files", "path": run_dir(spark, "topics")}
    write_topic(export_messages(table(spark, sf_dir, "user_sheet")), sink)
    return read_topic(spark, sink)


# --- DuckDB statements of the staging rules, used to check the jobs above --------------------------

PAIRING_SET_SQL = f"SELECT {', '.join(schemas.PARI_COLUMNS)} FROM user_sheet"
# CSV holds no difference between an empty cell and a missing one, so '' reads back as NULL.
SHEET_ROWS_SQL = "SELECT " + ", ".join(f"NULLIF({c}, '') AS {c}" for c in schemas.USER_SHEET_COLUMNS) + " FROM user_sheet"

CLEAN_PERSONAL_ROWS_SQL = r"""
WITH s AS (
  SELECT user_id, coalesce(name, 'ND') AS name,
         CASE WHEN regexp_full_match(age, '-?[0-9]+(\.0+)?')
              THEN TRY_CAST(regexp_replace(age, '\.0+$', '') AS BIGINT) END AS age,
         age IS NOT NULL AND NOT regexp_full_match(age, '\s*') AS has_age,
         coalesce(sex, 'ND') AS sex, coalesce(username, 'ND') AS username,
         coalesce(substr(date_registration, 1, 10), 'ND') AS date_registration
  FROM user_sheet)
SELECT user_id, name, age, sex, username, date_registration,
       list_filter([CASE WHEN length(user_id) > 20 THEN 'user_id' END,
                    CASE WHEN length(name) > 20 THEN 'name' END,
                    CASE WHEN has_age AND age IS NULL THEN 'age' END,
                    CASE WHEN length(sex) > 15 THEN 'sex' END,
                    CASE WHEN length(username) > 30 THEN 'username' END,
                    CASE WHEN length(date_registration) > 20 THEN 'date_registration' END],
                   lambda x: x IS NOT NULL) AS violations
FROM s
"""

CLEAN_HABIT_ROWS_SQL = "SELECT " + ", ".join(
    (f"replace(coalesce({c}, 'ND'), '''', '\"') AS {c}" if c in ("habit_notification_day", "habit_notification_time")
     else f"coalesce({c}, 'ND') AS {c}") for c in schemas.HABIT_COLUMNS
) + ", list_filter([CASE WHEN length(user_id) > 20 THEN 'user_id' END], lambda x: x IS NOT NULL) AS violations " \
    "FROM user_sheet"
