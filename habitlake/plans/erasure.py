"""Erasing users who deleted their account from every table that still holds their data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlake.functions.columns import strip_spaces
from habitlake.operators.changes import latest_state
from habitlake.plans.common import table
from habitlake.plans.feed import PERS_CURRENT_STATE_SQL, table_changes
from habitlake.session import run_dir
from habitlake.sources.tables import table_path

CLEANED = ["pers_data", "habit_data", "reports_data", "user_sheet", "photo_messages", "photo_files"]


def deleted_users(feed: DataFrame) -> DataFrame:
    """``user_id`` of everyone whose last change of personal data in ``feed`` is a deletion."""
    last = latest_state(table_changes(feed, "pers_data"), ["user_id"], [])
    return last.where(F.col("deleted") & (F.col("user_id") != "")).select("user_id")


def erase_users(spark: SparkSession, tables_dir: str, users: DataFrame, out_dir: str) -> DataFrame:
    """Write the six tables below ``out_dir`` without the rows of ``users``; rows kept and erased per table.

    The result has the layout of ``tables_dir``, so the job can run on it again. A photo file
    goes if an erased message lists it and no kept message does. All other rows stay as they are.
    """
    erased = f"{out_dir}/erased-users"
    users.write.parquet(erased)  # stored once: each join below shuffles it anew, which lets Spark split hot users
    gone = spark.read.schema("user_id string").parquet(erased)

    def without(df: DataFrame, key: F.Column) -> DataFrame:
        return df.join(gone.withColumnRenamed("user_id", "_gone"), key == F.col("_gone"), "left_anti")

    source = {name: table(spark, tables_dir, name) for name in CLEANED}
    owner = {"user_sheet": strip_spaces("user_id"), "photo_messages": F.col("from_id").cast("string")}
    for name in CLEANED[:-1]:
        without(source[name], owner.get(name, F.col("user_id"))).write.parquet(table_path(out_dir, name))

    listed = lambda messages: messages.select(F.explode("photo.file_id").alias("file_id"))
    kept = listed(spark.read.parquet(table_path(out_dir, "photo_messages")))
    dropped = listed(source["photo_messages"].join(gone, F.col("from_id").cast("string") == gone["user_id"], "left_semi"))
    unlisted = dropped.distinct().join(kept, "file_id", "left_anti")
    source["photo_files"].join(unlisted, "file_id", "left_anti").write.parquet(table_path(out_dir, "photo_files"))

    rows = lambda df, name, column: df.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(name).alias("table_name"), *(F.when(F.lit(c == column), F.col("n")).otherwise(0).alias(c) for c in ("all", "kept")))
    counted = [rows(df, name, column) for name in CLEANED
               for df, column in ((source[name], "all"), (spark.read.parquet(table_path(out_dir, name)), "kept"))]
    return (reduce(DataFrame.unionByName, counted).groupBy("table_name")
            .agg(F.sum("kept").alias("rows_kept"), (F.sum("all") - F.sum("kept")).alias("rows_erased")))


def erase_deleted_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Erase the users whose account is deleted from all replicas, exports and photo tables."""
    return erase_users(spark, sf_dir, deleted_users(table(spark, sf_dir, "change_feed")), run_dir(spark, "erased"))


_DELETED = f"""
s AS ({PERS_CURRENT_STATE_SQL}),
k AS (SELECT DISTINCT json_extract_string(j, '$."before.user_id"') AS user_id
      FROM (SELECT CASE WHEN json_valid(msg_value) THEN msg_value END AS j FROM change_feed WHERE topic = 'postgres.public.pers_data')
      WHERE json_extract_string(j, '$.op') = 'd'),
gone AS (SELECT user_id FROM k WHERE user_id <> '' AND user_id NOT IN (SELECT user_id FROM s)),
"""
ERASED_ROWS_SQL = f"""
WITH {_DELETED}
msg AS (SELECT photo, CAST(from_id AS VARCHAR) IN (SELECT user_id FROM gone) AS e FROM photo_messages),
f AS (SELECT file_id, bool_and(e) AS e FROM (SELECT unnest(list_transform(photo, lambda p: p.file_id)) AS file_id, e FROM msg) GROUP BY 1),
r AS (SELECT 'pers_data' AS t, user_id IN (SELECT user_id FROM gone) AS e FROM pers_data
      UNION ALL SELECT 'habit_data', user_id IN (SELECT user_id FROM gone) FROM habit_data
      UNION ALL SELECT 'reports_data', user_id IN (SELECT user_id FROM gone) FROM reports_data
      UNION ALL SELECT 'user_sheet', trim(user_id, ' ') IN (SELECT user_id FROM gone) FROM user_sheet
      UNION ALL SELECT 'photo_messages', e FROM msg
      UNION ALL SELECT 'photo_files', file_id IN (SELECT file_id FROM f WHERE e) FROM photo_files)
SELECT t AS table_name, count(*) FILTER (NOT e) AS rows_kept, count(*) FILTER (e) AS rows_erased FROM r GROUP BY 1
"""
