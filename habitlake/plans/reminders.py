"""Which reminders the bot has to send, from the habit settings now in force."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlake.functions.columns import parse_json_list, strip_spaces, utc_date
from habitlake.plans.bets import WEEKDAYS, weekday_of
from habitlake.plans.common import duck_json_list, table
from habitlake.plans.feed import HABIT_CURRENT_STATE_SQL, merge_habit_changes
from habitlake.session import run_dir


def week_of_reminders(settings: DataFrame, first_day: Column) -> DataFrame:
    """One row per reminder of the seven days from ``first_day``, all in UTC.

    ``settings`` has one row per user. Days are weekday names in English or Russian, times are
    written HH:MM; other list elements are ignored and repeated ones count once.
    """
    number = F.create_map(*(F.lit(x) for i, names in enumerate(WEEKDAYS) for name in names for x in (name, i)))
    days = F.array_distinct(F.transform(parse_json_list("habit_notification_day"), lambda name: F.try_element_at(number, name)))
    times = F.array_distinct(F.filter(parse_json_list("habit_notification_time"), lambda t: t.rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z")))
    listed = (settings.where(strip_spaces("user_id") != "").select("user_id", "habit_choice", F.explode(days).alias("weekday"), times.alias("times"))
              .where("weekday IS NOT NULL").select("user_id", "habit_choice", "weekday", F.explode("times").alias("time")))
    date = F.unix_date(first_day) + F.pmod(F.col("weekday") - weekday_of(first_day), F.lit(7))
    minutes = F.substring("time", 1, 2).cast("long") * 60 + F.substring("time", 4, 2).cast("long")
    return listed.select("user_id", F.timestamp_seconds(date * F.lit(86_400) + minutes * 60).alias("remind_at"), "habit_choice")


def plan_reminders(spark: SparkSession, sf_dir: str, first_day: dt.date | None = None) -> DataFrame:
    """Write the list of reminders of a week and return it; by default of the week after the newest change message."""
    newest = table(spark, sf_dir, "change_feed").agg(F.date_add(utc_date(F.max("msg_timestamp")), 1)).scalar()
    path = run_dir(spark, "reminders")
    week_of_reminders(merge_habit_changes(spark, sf_dir), F.lit(first_day) if first_day else newest).write.parquet(path)
    return spark.read.parquet(path)


_DUCK_WEEKDAYS = ", ".join(f"'{name}': {i}" for i, names in enumerate(WEEKDAYS) for name in names)
REMINDERS_SQL = f"""
WITH s AS (SELECT * FROM ({HABIT_CURRENT_STATE_SQL}) WHERE trim(user_id, ' ') <> ''),
f AS (SELECT CAST(max(msg_timestamp) AS DATE) + 1 AS first FROM change_feed),
d AS (SELECT DISTINCT user_id, habit_choice, MAP {{{_DUCK_WEEKDAYS}}}[name] AS weekday
      FROM (SELECT user_id, habit_choice, unnest({duck_json_list("habit_notification_day")}) AS name FROM s)),
t AS (SELECT DISTINCT user_id, time FROM (SELECT user_id, unnest({duck_json_list("habit_notification_time")}) AS time FROM s)
      WHERE regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]'))
SELECT d.user_id, first + CAST((weekday + 8 - isodow(first)) % 7 AS INTEGER) + CAST(time || ':00' AS TIME) AS remind_at, habit_choice
FROM d JOIN t ON t.user_id = d.user_id, f WHERE weekday IS NOT NULL
"""
