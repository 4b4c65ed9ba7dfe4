"""Does the database agree with the workbook exports?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlake import schemas
from habitlake.functions.columns import MISSING, strip_spaces
from habitlake.plans.common import table
from habitlake.plans.feed import HABIT_CURRENT_STATE_SQL, PERS_CURRENT_STATE_SQL, merge_habit_changes, merge_pers_changes
from habitlake.plans.staging import CLEAN_HABIT_ROWS_SQL, CLEAN_PERSONAL_ROWS_SQL, clean_habit, clean_pers

PERSONAL, HABIT = schemas.PERS_COLUMNS[1:], schemas.HABIT_COLUMNS[1:]


def values_per_user(pers: DataFrame, habit: DataFrame, name: str) -> DataFrame:
    """Per user of either table, a struct ``name`` with the smallest known value of every column, as text."""
    def known(rows: DataFrame, columns: list[str]) -> DataFrame:
        text = lambda c: F.col(c).cast("string")
        return (rows.where(strip_spaces("user_id") != "").groupBy(strip_spaces("user_id").alias("user_id"))
                .agg(*(F.min(F.when(~text(c).isin("", MISSING), text(c))).alias(c) for c in columns)))
    both = known(pers, PERSONAL).join(known(habit, HABIT), "user_id", "full")
    return both.select("user_id", F.struct(*PERSONAL, *HABIT).alias(name))


def differences(export: DataFrame, database: DataFrame) -> DataFrame:
    """One row per differing value of users on both sides, and one per user who is on one side only.

    The sides have ``user_id`` and a struct ``export`` or ``database`` of text values.
    """
    row = lambda column, left, right: F.struct(F.lit(column).alias("column_name"), left.alias("export_value"), right.alias("database_value"))
    nothing, user = F.lit(None).cast("string"), F.col("user_id")
    values = F.filter(F.array(*(row(c, F.col("export")[c], F.col("database")[c]) for c in (*PERSONAL, *HABIT))),
                      lambda r: ~r["export_value"].eqNullSafe(r["database_value"]))
    found = (F.when(F.col("database").isNull(), F.array(row("user_id", user, nothing)))
             .when(F.col("export").isNull(), F.array(row("user_id", nothing, user))).otherwise(values))
    return export.join(database, "user_id", "full").select("user_id", F.inline(found))


def reconcile_export_with_database(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every value on which the latest export and the tables rebuilt from the change feed disagree."""
    sheet = table(spark, sf_dir, "user_sheet")
    latest = sheet.where(F.col("source_file") == sheet.agg(F.max("source_file")).scalar())
    return differences(values_per_user(clean_pers(latest), clean_habit(latest), "export"),
                       values_per_user(merge_pers_changes(spark, sf_dir), merge_habit_changes(spark, sf_dir), "database"))


def _duck_side(pers: str, habit: str) -> str:
    known = lambda columns: ", ".join(f"min(CASE WHEN CAST({c} AS VARCHAR) NOT IN ('', 'ND') THEN CAST({c} AS VARCHAR) END) AS {c}" for c in columns)
    users = lambda rows, columns: f"(SELECT trim(user_id, ' ') AS user_id, {known(columns)} FROM ({rows}) WHERE trim(user_id, ' ') <> '' GROUP BY 1)"
    return f"SELECT * FROM {users(pers, PERSONAL)} FULL JOIN {users(habit, HABIT)} USING (user_id)"


_LATEST = "FROM (SELECT * FROM user_sheet WHERE source_file = (SELECT max(source_file) FROM user_sheet))"
_EXPORT = _duck_side(*(sql.replace("FROM user_sheet", _LATEST) for sql in (CLEAN_PERSONAL_ROWS_SQL, CLEAN_HABIT_ROWS_SQL)))
DISAGREEMENTS_SQL = f"""
WITH e AS ({_EXPORT}), d AS ({_duck_side(PERS_CURRENT_STATE_SQL, HABIT_CURRENT_STATE_SQL)})
SELECT user_id, 'user_id' AS column_name, user_id AS export_value, NULL AS database_value FROM e ANTI JOIN d USING (user_id)
UNION ALL SELECT user_id, 'user_id', NULL, user_id FROM d ANTI JOIN e USING (user_id)
""" + "".join(f"UNION ALL SELECT user_id, '{c}', e.{c}, d.{c} FROM e JOIN d USING (user_id) WHERE e.{c} IS DISTINCT FROM d.{c}\n"
              for c in (*PERSONAL, *HABIT))
