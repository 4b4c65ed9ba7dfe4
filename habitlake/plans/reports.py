"""Results over the report replica: per-user pivots, daily and weekly activity, streaks.

The report replica is the largest table and one test account sends about a tenth
of all reports, so every per-user result here aggregates with map-side combining
first; no plan holds one user's rows in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from habitlake.functions.columns import date_prefix, valid_day
from habitlake.operators.aggregate import pivot_dynamic, pivot_fixed
from habitlake.operators.layout import read_clustered, write_clustered
from habitlake.plans.common import table
from habitlake.session import run_dir

# Values the fixed pivots report as their own columns, in column order.
REPORT_KINDS = ["photo", "video_note", "text"]
REVIEW_STATUSES = ["approved", "waiting", "rejected", "deleted"]


def _reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    return table(spark, sf_dir, "reports_data")


# --- fixed and dynamic pivots -----------------------------------------------------

def pari_report_agg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per user, report rows by kind (photo, video_note, text) and all non-NULL kinds."""
    return pivot_fixed(_reports(spark, sf_dir), "user_id", "pari_report", REPORT_KINDS)


def status_agg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per user, report rows by status (approved, waiting, rejected, deleted) and all non-NULL statuses."""
    return pivot_fixed(_reports(spark, sf_dir), "user_id", "status", REVIEW_STATUSES)


def fixed_pivot_sql(column: str, values: list[str]) -> str:
    """DuckDB statement of a fixed pivot: conditional counts per listed value and a total."""
    cols = ", ".join(f"count(*) FILTER (WHERE {column} = '{v}') AS {v}" for v in values)
    return f"SELECT user_id, {cols}, count({column}) AS total FROM reports_data GROUP BY user_id"


REPORT_KIND_COUNTS_PER_USER_SQL = fixed_pivot_sql("pari_report", REPORT_KINDS)
STATUS_COUNTS_PER_USER_SQL = fixed_pivot_sql("status", REVIEW_STATUSES)


def report_pari_report_pivot_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per user, report rows for each kind found in the data, plus their total."""
    return pivot_dynamic(_reports(spark, sf_dir), "user_id", "pari_report")


def report_status_pivot_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per user, report rows for each status found in the data, plus their total."""
    return pivot_dynamic(_reports(spark, sf_dir), "user_id", "status")


# --- activity counts -----------------------------------------------------------------

def kind_status_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report rows per (kind, status) pair, NULL a value of its own."""
    return (_reports(spark, sf_dir).groupBy("pari_report", "status")
            .agg(F.count(F.lit(1)).alias("rows")))


KIND_STATUS_ROWS_SQL = 'SELECT pari_report, status, count(*) AS "rows" FROM reports_data GROUP BY ALL'


def daily_report_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report rows and distinct reporting users per day (first 10 characters of the date)."""
    return (_reports(spark, sf_dir).groupBy(date_prefix("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("user_id").alias("reporters")))


DAILY_ROWS_AND_REPORTERS_SQL = """
SELECT substr(date, 1, 10) AS day, count(*) AS "rows", count(DISTINCT user_id) AS reporters
FROM reports_data GROUP BY 1
"""


def weekly_approval_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of approved among approved and rejected report rows per ISO week and kind."""
    reviewed = (_reports(spark, sf_dir)
                .where(F.col("status").isin("approved", "rejected"))
                .select(F.trunc(valid_day("date"), "week").alias("week"), "pari_report", "status")
                .where(F.col("week").isNotNull()))
    out = reviewed.groupBy("week", "pari_report").agg(
        F.count(F.when(F.col("status") == "approved", 1)).alias("approved"),
        F.count(F.when(F.col("status") == "rejected", 1)).alias("rejected"))
    return out.withColumn("approval_rate", F.col("approved") / (F.col("approved") + F.col("rejected")))


DUCK_VALID_DAY = ("CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                  "THEN try_cast(substr(date, 1, 10) AS DATE) END")

WEEKLY_APPROVAL_SHARE_SQL = f"""
SELECT CAST(date_trunc('week', d) AS DATE) AS week, pari_report,
       count(*) FILTER (WHERE status = 'approved') AS approved,
       count(*) FILTER (WHERE status = 'rejected') AS rejected,
       count(*) FILTER (WHERE status = 'approved') / count(*) AS approval_rate
FROM (SELECT {DUCK_VALID_DAY} AS d, pari_report, status FROM reports_data
      WHERE status IN ('approved', 'rejected'))
WHERE d IS NOT NULL GROUP BY ALL
"""


def user_report_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Longest run of consecutive report days per user.

    Each user's distinct active days are collected as a set, built map-side and
    bounded by the calendar (one entry per day, however many reports a day holds),
    so the plan has a single shuffle. The sorted days are then folded in order:
    a day right after the previous one extends the current run, and a run replaces
    the best one only when strictly longer, which keeps the earliest of tied runs.
    """
    days = (_reports(spark, sf_dir).where(F.col("user_id") != "")
            .select("user_id", valid_day("date").alias("day")).where(F.col("day").isNotNull())
            .groupBy("user_id").agg(F.sort_array(F.collect_set("day")).alias("days")))
    start = F.struct(F.lit(None).cast("date").alias("prev"), F.lit(0).alias("run"),
                     F.lit(None).cast("date").alias("run_start"), F.lit(0).alias("best"),
                     F.lit(None).cast("date").alias("best_start"))

    def step(acc, day):
        follows = F.coalesce(F.date_add(acc["prev"], 1) == day, F.lit(False))
        run = F.when(follows, acc["run"] + 1).otherwise(F.lit(1))
        run_start = F.when(follows, acc["run_start"]).otherwise(day)
        better = run > acc["best"]
        return F.struct(day.alias("prev"), run.alias("run"), run_start.alias("run_start"),
                        F.when(better, run).otherwise(acc["best"]).alias("best"),
                        F.when(better, run_start).otherwise(acc["best_start"]).alias("best_start"))

    folded = days.select("user_id", F.size("days").cast("bigint").alias("active_days"),
                         F.aggregate("days", start, step).alias("s"))
    return folded.select("user_id", "active_days", F.col("s.best").cast("bigint").alias("longest_streak"),
                         F.col("s.best_start").alias("streak_start"))


LONGEST_DAILY_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, {DUCK_VALID_DAY} AS day FROM reports_data WHERE user_id <> ''),
r AS (SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS island
      FROM d WHERE day IS NOT NULL),
runs AS (SELECT user_id, island, count(*) AS length, min(day) AS start FROM r GROUP BY ALL),
ranked AS (SELECT *, max(length) OVER (PARTITION BY user_id) AS mx,
                  sum(length) OVER (PARTITION BY user_id) AS tot FROM runs)
SELECT user_id, CAST(any_value(tot) AS BIGINT) AS active_days, CAST(any_value(mx) AS BIGINT) AS longest_streak,
       min(start) AS streak_start
FROM ranked WHERE length = mx GROUP BY user_id
"""


# --- estimates and samples -----------------------------------------------------------

def approx_distinct_reporters_daily(spark: SparkSession, sf_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct reporters per day estimated with HyperLogLog++ sketches merged across partitions."""
    return (_reports(spark, sf_dir).groupBy(date_prefix("date").alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("reporters")))


def approx_report_count_quantiles(spark: SparkSession, sf_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of report rows per user, from a mergeable quantile sketch."""
    per_user = (_reports(spark, sf_dir).where(F.col("user_id") != "")
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return per_user.agg(q.alias("q")).select(
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row kept independently with probability ``fraction``.

    The draw is a hash of the row's file and position in it with the seed, so the
    same seed picks the same rows whatever the split sizes or partitioning, and
    repeated rows (at different positions) are drawn independently.
    """
    draw = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"), F.lit(seed))
    uniform = F.pmod(draw, F.lit(1 << 53)) / F.lit(float(1 << 53))
    return df.where(uniform < F.lit(fraction))


def sample_reports_for_review(spark: SparkSession, sf_dir: str, fraction: float = 0.01,
                              seed: int = 20240101) -> DataFrame:
    """About one report row in a hundred, each chosen independently, so every review
    status is sampled at the same rate; a fixed seed repeats the sample."""
    return bernoulli_sample(_reports(spark, sf_dir), fraction, seed)


# --- layout ----------------------------------------------------------------------------------

def cluster_replica_by_user(spark: SparkSession, sf_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite the report replica into a new table clustered and sorted by user_id, and read it back."""
    path = run_dir(spark, "reports-by-user")
    write_clustered(_reports(spark, sf_dir), path, "user_id", rows_per_file)
    return read_clustered(spark, path)


# --- retention -------------------------------------------------------------------------------

def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of each registration-month cohort that sends reports in each month, from the
    cohort's own month to the last one with reports of any cohort; a silent month shows 0.

    A user's cohort is the earliest valid registration month among the user's rows
    in the personal replica; activity months come from report dates. Both sides are
    reduced to one row per (user, month) before the join, so the test account's
    volume of reports never reaches the join.
    """
    pers = table(spark, sf_dir, "pers_data")
    cohorts = (pers.where(F.col("user_id") != "")
               .select("user_id", F.date_format(valid_day("date_registration"), "yyyy-MM").alias("cohort_month"))
               .where(F.col("cohort_month").isNotNull())
               .groupBy("user_id").agg(F.min("cohort_month").alias("cohort_month")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = (_reports(spark, sf_dir)
              .select("user_id", F.date_format(valid_day("date"), "yyyy-MM").alias("activity_month"))
              .where(F.col("activity_month").isNotNull()).distinct())
    per_month = (active.join(cohorts, "user_id").groupBy("cohort_month", "activity_month")
                 .agg(F.count(F.lit(1)).alias("active_users")))
    # One row per cohort from here on.
    activity = per_month.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("activity_month", "active_users"))).alias("active"),
        F.max("activity_month").alias("last"))
    start, end = (F.to_date(F.concat(c, F.lit("-01"))) for c in ("cohort_month", "last"))
    months = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))
    return (sizes.join(activity, "cohort_month", "left").withColumn("last", F.max("last").over(Window.partitionBy()))
            .select("cohort_month", "cohort_users", "active", F.explode(months).alias("month"))
            .withColumn("activity_month", F.date_format("month", "yyyy-MM"))
            .withColumn("active_users", F.coalesce(F.col("active")[F.col("activity_month")], F.lit(0)))
            .select("cohort_month", "activity_month", "cohort_users", "active_users",
                    (F.col("active_users") / F.col("cohort_users")).alias("retention")))


COHORT_RETENTION_SQL = f"""
WITH c AS (SELECT user_id, min(strftime(d, '%Y-%m')) AS cohort_month FROM (
             SELECT user_id, {DUCK_VALID_DAY.replace('date', 'date_registration')} AS d FROM pers_data
             WHERE user_id <> '') WHERE d IS NOT NULL GROUP BY user_id),
s AS (SELECT cohort_month, count(*) AS cohort_users FROM c GROUP BY cohort_month),
a AS (SELECT DISTINCT user_id, strftime(d, '%Y-%m') AS activity_month FROM (
        SELECT user_id, {DUCK_VALID_DAY} AS d FROM reports_data) WHERE d IS NOT NULL),
m AS (SELECT cohort_month, activity_month, count(*) AS active_users FROM a JOIN c USING (user_id) GROUP BY ALL),
g AS (SELECT cohort_month, cohort_users, strftime(unnest(generate_series(
        CAST(cohort_month || '-01' AS TIMESTAMP), (SELECT max(CAST(activity_month || '-01' AS TIMESTAMP)) FROM m),
        INTERVAL 1 MONTH)), '%Y-%m') AS activity_month FROM s)
SELECT cohort_month, activity_month, cohort_users, coalesce(active_users, 0) AS active_users,
       coalesce(active_users, 0) / cohort_users AS retention
FROM g LEFT JOIN m USING (cohort_month, activity_month)
"""
