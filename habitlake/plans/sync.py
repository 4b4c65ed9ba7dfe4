"""Workbook exports applied one after another: operational tables, their replicas and the published results.

Everything lies below one folder and is numbered by export:

* ``operational/<table>/version=<n>`` – the table after the export, one row per user
* ``rejected/<table>/version=<n>`` – rows of the export that broke a rule, with the rules
* ``<table>.parquet/version=<n>`` – the replica rows that the export added
* ``applied/version=<n>`` – the name of the export, written last

An export that failed half-way has no name there and is applied again under its number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from habitlake import schemas
from habitlake.functions.columns import strip_spaces
from habitlake.plans import habit, pers
from habitlake.plans.common import table
from habitlake.plans.refresh import habit_results, pers_results
from habitlake.plans.staging import CLEAN_HABIT_ROWS_SQL, CLEAN_PERSONAL_ROWS_SQL, clean_habit, clean_pers
from habitlake.session import run_dir, shared_dir
from habitlake.sources.catalog import refresh_namespace, scan_table
from habitlake.streaming.sinks import newest_version

CLEANED = {"pers_data": clean_pers, "habit_data": clean_habit}
RESULTS = {"pers_data_aggregate": pers_results, "habit_data_aggregate": habit_results}


def replaced_rows(stored: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Per user the row before (``old``) and after (``new``) an export, NULL where there is none.

    The smallest valid row of the export wins. Users whose rows all broke a rule keep their
    stored row, users that the export does not list lose it.
    """
    image = F.struct(*stored.columns)
    listed = (cleaned.groupBy("user_id").agg(F.min(F.when(F.size("violations") == 0, image)).alias("valid"))
              .withColumn("listed", F.lit(True)))
    return (stored.select("user_id", image.alias("old")).join(listed, "user_id", "full")
            .select("old", F.when(F.col("listed"), F.coalesce("valid", "old")).alias("new")))


def replica_changes(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows that an append-only replica gets: every new or different row, and a blank one per deletion."""
    blank = {f.name: F.lit("" if f.dataType == T.StringType() else 0) for f in schema}
    value = lambda c: F.when(F.col("new").isNull(), blank[c]).otherwise(F.col("new")[c])
    changed = rows.where(~F.col("old").eqNullSafe(F.col("new")))
    return changed.select(*(F.coalesce(value(f.name), blank[f.name]).cast(f.dataType).alias(f.name) for f in schema))


def sync_exports(sheet: DataFrame, folder: str) -> list[str]:
    """Apply the exports that are newer than those already applied below ``folder``; returns their names."""
    spark = sheet.sparkSession
    shared_dir(spark)

    def write(df: DataFrame, place: str, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{folder}/{place}/version={version}")

    def finish(name: str, version: int) -> None:
        write(spark.range(1).select(F.lit(name).alias("source_file")), "applied", version)

    version = newest_version(spark, f"{folder}/applied")
    if version is None:
        version = 0
        for name in CLEANED:
            for place in (f"operational/{name}", f"{name}.parquet"):
                write(spark.createDataFrame([], schemas.REPLICATED[name]), place, version)
        finish("", version)
    newest = spark.read.parquet(f"{folder}/applied/version={version}").first().source_file
    names = sorted(r.source_file for r in sheet.where(F.col("source_file") > newest).select("source_file").distinct().collect())
    for version, export in enumerate(names, version + 1):
        rows = sheet.where(F.col("source_file") == export).withColumn("user_id", strip_spaces("user_id"))
        for name, clean in CLEANED.items():
            schema = schemas.REPLICATED[name]
            cleaned = clean(rows)
            stored = spark.read.schema(schema).parquet(f"{folder}/operational/{name}/version={version - 1}")
            replaced = replaced_rows(stored, cleaned).checkpoint()
            write(cleaned.where(F.size("violations") > 0), f"rejected/{name}", version)
            write(replaced.where("new IS NOT NULL").select("new.*"), f"operational/{name}", version)
            write(replica_changes(replaced, schema), f"{name}.parquet", version)
        finish(export, version)
    return names


def sync_exports_to_results(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Bring new exports into the tables below ``folder``, publish the results and return them, one row per value.

    With the ``folder`` of an earlier run only newer exports are applied; by default it is a new one.
    """
    folder = folder or run_dir(spark, "sync")
    sync_exports(table(spark, sf_dir, "user_sheet"), folder)
    counts = []
    for namespace, results in RESULTS.items():
        named = results(spark, folder)
        refresh_namespace(spark, namespace, named, f"{run_dir(spark, 'warehouse')}/{namespace}.db")
        for name in named:
            stored = scan_table(spark, namespace, name)
            value, count = stored.columns
            counts.append(stored.select(F.lit(name).alias("table_name"), F.col(value).cast("string").alias("value"), F.col(count).alias("count")))
    return reduce(DataFrame.unionByName, counts)


# The state of a user after an export is its last valid row since the user was last missing.
def _duck_replica(clean: str, columns: list[str]) -> str:
    rows = clean.replace("FROM user_sheet", "FROM (SELECT * REPLACE (trim(user_id, ' ') AS user_id) FROM user_sheet)")
    rows = rows.replace("SELECT user_id, coalesce(name", "SELECT source_file, user_id, coalesce(name").replace("SELECT user_id, name, age", "SELECT source_file, user_id, name, age")
    rows = rows.replace("SELECT coalesce(user_id", "SELECT source_file, coalesce(user_id")
    order = ", ".join("known := age IS NOT NULL, age := coalesce(age, 0)" if c == "age" else f"{c} := {c}" for c in columns)
    blank = lambda c: "0" if c == "age" else "''"
    return f"""(
WITH c AS ({rows}),
v AS (SELECT user_id, source_file, min(struct_pack({order})) FILTER (WHERE len(violations) = 0) AS valid, true AS listed FROM c GROUP BY ALL),
g AS (SELECT u.user_id, f.source_file, valid, listed FROM (SELECT DISTINCT user_id FROM v) u CROSS JOIN (SELECT DISTINCT source_file FROM v) f
      LEFT JOIN v ON v.user_id = u.user_id AND v.source_file = f.source_file),
s AS (SELECT *, count(*) FILTER (WHERE listed IS NULL) OVER (PARTITION BY user_id ORDER BY source_file) AS spell FROM g),
t AS (SELECT user_id, source_file, last_value(valid IGNORE NULLS) OVER (PARTITION BY user_id, spell ORDER BY source_file) AS new FROM s),
d AS (SELECT new, lag(new) OVER (PARTITION BY user_id ORDER BY source_file) AS old FROM t)
SELECT {", ".join(f"CASE WHEN new IS NULL THEN {blank(c)} ELSE new.{c} END AS {c}" for c in columns)} FROM d WHERE new IS DISTINCT FROM old)"""


_RESULT_SQL = {
    "pers_sex_group_table": pers.SEX_ROW_COUNTS_SQL,
    "pers_age_group_table": pers.AGE_ROW_COUNTS_SQL,
    "pers_age_part_group_table": pers.AGE_BAND_ROW_COUNTS_SQL,
    "habit_category_group_table": habit.HABIT_CATEGORY_ROW_COUNTS_SQL,
    "habit_choice_group_table": habit.HABIT_CHOICE_ROW_COUNTS_SQL,
    "habit_sex_group_table": habit.HABIT_MATE_SEX_ROW_COUNTS_SQL,
    "habit_notification_day_group_table": habit.NOTIFICATION_DAY_ELEMENT_COUNTS_SQL,
    "habit_notification_time_group_table": habit.NOTIFICATION_TIME_ELEMENT_COUNTS_SQL,
}
SYNCED_RESULTS_SQL = (f"WITH pers_data AS {_duck_replica(CLEAN_PERSONAL_ROWS_SQL, schemas.PERS_COLUMNS)}, "
                      f"habit_data AS {_duck_replica(CLEAN_HABIT_ROWS_SQL, schemas.HABIT_COLUMNS)} "
                      + " UNION ALL ".join(f"SELECT '{name}' AS table_name, CAST(value AS VARCHAR) AS value, n AS count FROM ({sql}) AS t(value, n)"
                                           for name, sql in _RESULT_SQL.items()))
