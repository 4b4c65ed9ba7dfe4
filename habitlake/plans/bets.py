"""How well users keep their bets and their own schedules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlake.functions.columns import date_prefix, normalize_quotes, parse_json_list, strip_spaces, valid_day, valid_time
from habitlake.plans.common import duck_json_list, table
from habitlake.plans.users import current_values

# Weekday names in reminder lists, Monday first.
WEEKDAYS = [["Mon", "Пн"], ["Tue", "Вт"], ["Wed", "Ср"], ["Thu", "Чт"], ["Fri", "Пт"], ["Sat", "Сб"], ["Sun", "Вс"]]


# --- settled bets ---------------------------------------------------------------------------

def finished_bets(sheet: DataFrame) -> DataFrame:
    """The bets of a users sheet that have a start, an end and two members: one row per chat link."""
    members = (sheet.where("pari_chat_link <> ''").groupBy("pari_chat_link", strip_spaces("user_id").alias("user_id"))
               .agg(F.min(valid_time("time_pari_start")).alias("start"), F.max(valid_time("time_pari_end")).alias("end")))
    return (members.groupBy("pari_chat_link")
            .agg(F.count(F.lit(1)).alias("members"), F.min("user_id").alias("user_a"), F.max("user_id").alias("user_b"),
                 F.min("start").alias("bet_start"), F.max("end").alias("bet_end"))
            .where("members = 2 AND bet_start IS NOT NULL AND bet_end IS NOT NULL").drop("members"))


def days_kept(spells: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``days`` to rows of ``user_id``, ``start`` and ``end``: the calendar days with a report in that time.

    A user's reports are first reduced to the first and last of each day. A day counts if
    either lies in the spell, which is exact except for spells within one day: those meet
    the reports of that day themselves. So a user's reports never meet in one task, and no
    array holds more than one entry a day.
    """
    times = reports.select(F.col("user_id").alias("reporter"), valid_time("date").alias("sent")).where("sent IS NOT NULL").distinct()
    active = (times.groupBy("reporter", date_prefix("sent").alias("day")).agg(F.min("sent").alias("first"), F.max("sent").alias("last"))
              .groupBy("reporter").agg(F.collect_list(F.struct("first", "last")).alias("active"))
              # A key of its own makes Spark shuffle the days again, so the join of a user with many spells can be split.
              .withColumn("reporter", F.concat("reporter", F.lit(""))))
    within_day = date_prefix("start") == date_prefix("end")
    inside = lambda t: t.between(F.col("start"), F.col("end"))
    long = spells.where(~within_day).join(active, F.col("user_id") == F.col("reporter"), "left").withColumn(
        "days", F.coalesce(F.size(F.filter("active", lambda d: inside(d["first"]) | inside(d["last"]))), F.lit(0)).cast("long"))
    # The day is part of the key, which spreads a user with many reports.
    short = (spells.where(within_day).join(times, (F.col("user_id") == F.col("reporter")) & (date_prefix("start") == date_prefix("sent"))
                                           & inside(F.col("sent")), "left")
             .groupBy(*spells.columns).agg(F.count_if(F.col("sent").isNotNull()).alias("hits"))
             .withColumn("days", F.least("hits", F.lit(1)).cast("long")))
    return long.select(*spells.columns, "days").unionByName(short.select(*spells.columns, "days"))


def settled(bets: DataFrame, reports: DataFrame) -> DataFrame:
    """The days each member of a bet reported on, and the ``winner`` (NULL if equal)."""
    spells = bets.select("*", F.explode(F.array("user_a", "user_b")).alias("user_id"),
                         F.col("bet_start").alias("start"), F.col("bet_end").alias("end"))
    of = lambda member: F.sum(F.when(F.col("user_id") == F.col(member), F.col("days")).otherwise(0))
    winner = F.when(F.col("days_a") > F.col("days_b"), F.col("user_a")).when(F.col("days_b") > F.col("days_a"), F.col("user_b"))
    return (days_kept(spells, reports).groupBy("pari_chat_link", "user_a", "user_b", "bet_start", "bet_end")
            .agg(of("user_a").alias("days_a"), of("user_b").alias("days_b")).withColumn("winner", winner))


def settle_bets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every finished bet with the days on which each mate had an approved report, and who wins."""
    approved = table(spark, sf_dir, "reports_data").where("status = 'approved'")
    return settled(finished_bets(table(spark, sf_dir, "user_sheet")), approved)


def _duck_time(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN {c} END")


SETTLED_BETS_SQL = f"""
WITH b AS (SELECT pari_chat_link, min(trim(user_id, ' ')) AS user_a, max(trim(user_id, ' ')) AS user_b,
                  min({_duck_time("time_pari_start")}) AS bet_start, max({_duck_time("time_pari_end")}) AS bet_end
           FROM user_sheet WHERE pari_chat_link <> '' GROUP BY 1 HAVING count(DISTINCT trim(user_id, ' ')) = 2),
r AS (SELECT user_id, {_duck_time("date")} AS t FROM reports_data WHERE status = 'approved'),
d AS (SELECT pari_chat_link, user_id, count(DISTINCT t[:10]) AS days
      FROM b JOIN r ON r.user_id IN (user_a, user_b) AND t BETWEEN bet_start AND bet_end GROUP BY ALL),
n AS (SELECT b.*, coalesce(x.days, 0) AS days_a, coalesce(y.days, 0) AS days_b
      FROM b LEFT JOIN d x ON x.pari_chat_link = b.pari_chat_link AND x.user_id = user_a
             LEFT JOIN d y ON y.pari_chat_link = b.pari_chat_link AND y.user_id = user_b
      WHERE bet_start IS NOT NULL AND bet_end IS NOT NULL)
SELECT *, CASE WHEN days_a > days_b THEN user_a WHEN days_b > days_a THEN user_b END AS winner FROM n
"""


# --- habits after the bet -------------------------------------------------------------------------

def habits_after_bets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per habit category, on what share of days partners reported during their bet and in the equally long time after.

    Bets whose time after runs past the last report of anyone are left out, as are those that
    end before they start. A member of several bets counts in each.
    """
    sheet, reports = table(spark, sf_dir, "user_sheet"), table(spark, sf_dir, "reports_data")
    category = F.lower(strip_spaces("habit_category"))
    categories = current_values(sheet, {"habit_category": F.when(category != "", category)})
    first, last = (F.to_date(date_prefix(c)) for c in ("bet_start", "bet_end"))
    members = (finished_bets(sheet).where("bet_start <= bet_end")
               .select(F.explode(F.array("user_a", "user_b")).alias("user_id"), first.alias("first"), last.alias("last"))
               .withColumn("days", F.datediff("last", "first") + 1)
               .where(F.date_add("last", F.col("days")) <= reports.agg(F.max(valid_day("date"))).scalar()))
    # At most one entry a calendar day and user. The key of its own lets a user with many bets be split.
    active = reports.groupBy("user_id").agg(F.collect_set(valid_day("date")).alias("active")).select(F.concat("user_id", F.lit("")).alias("reporter"), "active")
    kept = lambda start, end: F.coalesce(F.size(F.filter("active", lambda day: day.between(start, end))), F.lit(0))
    counted = (members.join(active, F.col("user_id") == F.col("reporter"), "left")
               .withColumn("during", kept(F.col("first"), F.col("last")))
               .withColumn("after", kept(F.date_add("last", 1), F.date_add("last", F.col("days")))))
    per_user = counted.groupBy("user_id").agg(F.count(F.lit(1)).alias("members"), *(F.sum(c).alias(c) for c in ("days", "during", "after")))
    return (per_user.join(categories, "user_id", "left").groupBy("habit_category")
            .agg(F.sum("members").alias("members"), (F.sum("during") / F.sum("days")).alias("rate_during"), (F.sum("after") / F.sum("days")).alias("rate_after")))


HABITS_AFTER_BETS_SQL = f"""
WITH b AS (SELECT min(trim(user_id, ' ')) AS user_a, max(trim(user_id, ' ')) AS user_b,
                  min({_duck_time("time_pari_start")}) AS bet_start, max({_duck_time("time_pari_end")}) AS bet_end
           FROM user_sheet WHERE pari_chat_link <> '' GROUP BY pari_chat_link HAVING count(DISTINCT trim(user_id, ' ')) = 2),
r AS (SELECT DISTINCT user_id, TRY_CAST(date[:10] AS DATE) AS day FROM reports_data
      WHERE regexp_full_match(date[:10], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')),
m AS (SELECT unnest([user_a, user_b]) AS user_id, CAST(bet_start[:10] AS DATE) AS s, CAST(bet_end[:10] AS DATE) AS e
      FROM b WHERE bet_start <= bet_end),
k AS (SELECT row_number() OVER () AS id, *, e - s + 1 AS n FROM m WHERE e + CAST(e - s + 1 AS INTEGER) <= (SELECT max(day) FROM r)),
c AS (SELECT id, k.user_id, n, count(*) FILTER (WHERE day BETWEEN s AND e) AS during,
             count(*) FILTER (WHERE day > e AND day <= e + CAST(n AS INTEGER)) AS after
      FROM k LEFT JOIN r ON r.user_id = k.user_id GROUP BY ALL),
u AS (SELECT trim(user_id, ' ') AS user_id, source_file, min(nullif(lower(trim(habit_category, ' ')), '')) AS habit_category FROM user_sheet GROUP BY ALL),
l AS (SELECT DISTINCT ON (user_id) * FROM u ORDER BY user_id, source_file DESC)
SELECT habit_category, count(*) AS members, sum(during) / sum(n) AS rate_during, sum(after) / sum(n) AS rate_after
FROM c LEFT JOIN l ON l.user_id = c.user_id GROUP BY 1
"""


# --- adherence to the own schedule ------------------------------------------------------------

def weekday_of(day: Column) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.pmod(F.unix_date(day) + 3, F.lit(7))


def weekdays_between(weekday: Column, first: Column, last: Column) -> Column:
    """How often ``weekday`` occurs from day ``first`` to day ``last``, both included."""
    weeks = lambda day: F.floor((day + 3 - weekday) / 7)
    return weeks(F.unix_date(last)) - weeks(F.unix_date(first) - 1)


def schedule_adherence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Of the days on which each user of the latest export meant to report, how many they did.

    Days count from the user's first report to the last report of anyone. They are counted
    by weekday, not listed.
    """
    sheet, reports = table(spark, sf_dir, "user_sheet"), table(spark, sf_dir, "reports_data")
    latest = sheet.agg(F.max("source_file")).scalar()
    number = F.create_map(*(F.lit(x) for i, names in enumerate(WEEKDAYS) for name in names for x in (name, i)))
    users = (sheet.where(F.col("source_file") == latest).groupBy(strip_spaces("user_id").alias("user_id"))
             .agg(F.min("habit_notification_day").alias("days"))
             .select("user_id", F.explode(parse_json_list(normalize_quotes("days"))).alias("name"))
             .groupBy("user_id").agg(F.collect_set(F.try_element_at(number, "name")).alias("chosen")))
    last_day = reports.agg(F.max(valid_day("date"))).scalar()
    # At most one entry a calendar day and user.
    active = reports.groupBy(F.col("user_id").alias("reporter")).agg(F.collect_set(valid_day("date")).alias("active")).where(F.size("active") > 0)
    due = reduce(Column.__add__, (F.when(F.array_contains("chosen", w), weekdays_between(F.lit(w), F.array_min("active"), last_day)).otherwise(0)
                                  for w in range(len(WEEKDAYS))))
    kept = F.filter("active", lambda day: F.array_contains("chosen", weekday_of(day)))
    return (users.join(active, F.col("user_id") == F.col("reporter"))
            .select("user_id", due.alias("due_days"), F.size(kept).cast("long").alias("kept_days"), F.array_max(kept).alias("last_kept"))
            .where("due_days > 0")
            .select("user_id", "due_days", "kept_days", (F.col("kept_days") / F.col("due_days")).alias("adherence"), "last_kept"))


_DUCK_WEEKDAYS = ", ".join(f"'{name}': {i + 1}" for i, names in enumerate(WEEKDAYS) for name in names)
ADHERENCE_SQL = f"""
WITH u AS (SELECT trim(user_id, ' ') AS user_id, min(habit_notification_day) AS d FROM user_sheet
           WHERE source_file = (SELECT max(source_file) FROM user_sheet) GROUP BY 1),
c AS (SELECT DISTINCT user_id, MAP {{{_DUCK_WEEKDAYS}}}[name] AS w
      FROM (SELECT user_id, unnest({duck_json_list("d")}) AS name FROM u)),
r AS (SELECT DISTINCT user_id, TRY_CAST(date[:10] AS DATE) AS day FROM reports_data
      WHERE regexp_full_match(date[:10], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')),
f AS (SELECT user_id, min(day) AS first, (SELECT max(day) FROM r) AS last FROM r WHERE day IS NOT NULL GROUP BY 1),
due AS (SELECT user_id, CAST(unnest(range(first, last + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM f)
SELECT due.user_id, count(*) AS due_days, count(r.day) AS kept_days, count(r.day) / count(*) AS adherence, max(r.day) AS last_kept
FROM due JOIN c ON c.user_id = due.user_id AND c.w = isodow(due.day)
LEFT JOIN r ON r.user_id = due.user_id AND r.day = due.day GROUP BY 1
"""
