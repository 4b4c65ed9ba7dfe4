"""How long reports wait for review, and how many are waiting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from habitlake.functions.columns import utc_hour
from habitlake.plans.common import table
from habitlake.plans.feed import nearest_rank_percentiles
from habitlake.session import shared_dir

DECISIONS = ["approved", "rejected", "deleted"]


def reviews(log: DataFrame) -> DataFrame:
    """One row per report that ever waited: its kind, when it first waited and when it was last decided.

    The log may hold its rows in any order and more than once.
    """
    return (log.groupBy("report_id")
            .agg(F.min("pari_report").alias("pari_report"),
                 F.min(F.when(F.col("status") == "waiting", F.col("changed_at"))).alias("waiting"),
                 F.max(F.when(F.col("status").isin(DECISIONS), F.col("changed_at"))).alias("decided"))
            .where("waiting IS NOT NULL"))


def review_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per report kind: reports decided and still waiting, and how long decisions took."""
    seconds = F.floor((F.unix_micros("decided") - F.unix_micros("waiting")) / F.lit(1_000_000))
    shared_dir(spark)
    counts = (reviews(table(spark, sf_dir, "report_reviews")).groupBy("pari_report", seconds.alias("latency"))
              .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    decided = counts.where("latency IS NOT NULL")
    ranks = nearest_rank_percentiles(decided, "pari_report", "latency", {"latency_p50_s": 0.5, "latency_p95_s": 0.95})
    totals = counts.groupBy("pari_report").agg(
        F.sum(F.when(F.col("latency").isNotNull(), F.col("n")).otherwise(0)).alias("reviewed"),
        F.sum(F.when(F.col("latency").isNull(), F.col("n")).otherwise(0)).alias("pending"), F.max("latency").alias("latency_max_s"))
    return (totals.join(ranks.withColumnRenamed("pari_report", "kind"), F.col("pari_report").eqNullSafe(F.col("kind")), "left")
            .select("pari_report", "reviewed", "pending", "latency_p50_s", "latency_p95_s", "latency_max_s"))


_DUCK_REVIEWS = """
WITH p AS (SELECT report_id, min(pari_report) AS pari_report, min(changed_at) FILTER (status = 'waiting') AS waiting,
                  max(changed_at) FILTER (status IN ('approved', 'rejected', 'deleted')) AS decided
           FROM report_reviews GROUP BY 1 HAVING count(*) FILTER (status = 'waiting') > 0)"""
REVIEW_LATENCY_SQL = f"""{_DUCK_REVIEWS},
l AS (SELECT pari_report, CAST(floor((epoch_us(decided) - epoch_us(waiting)) / 1000000) AS BIGINT) AS s FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY pari_report, s IS NULL ORDER BY s) AS n,
             count(s) OVER (PARTITION BY pari_report) AS total FROM l)
SELECT pari_report, count(s) AS reviewed, count(*) - count(s) AS pending, min(s) FILTER (n >= total * 0.5) AS latency_p50_s,
       min(s) FILTER (n >= total * 0.95) AS latency_p95_s, max(s) AS latency_max_s
FROM r GROUP BY 1
"""


def review_backlog_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per hour with any change: reports that began to wait, reports decided, and reports open at its end."""
    hours = F.array(F.struct(utc_hour("waiting").alias("hour"), F.lit(1).alias("opens")),
                    F.struct(utc_hour("decided").alias("hour"), F.lit(0).alias("opens")))
    per_hour = (reviews(table(spark, sf_dir, "report_reviews")).select(F.inline(hours)).where("hour IS NOT NULL")
                .groupBy("hour").agg(F.sum("opens").alias("opened"), F.sum(1 - F.col("opens")).alias("closed")))
    # One row per hour is left, so a single window is small.
    open_then = F.sum(F.col("opened") - F.col("closed")).over(Window.orderBy("hour"))
    return per_hour.select("hour", "opened", "closed", open_then.alias("backlog"))


REVIEW_BACKLOG_SQL = f"""{_DUCK_REVIEWS},
h AS (SELECT date_trunc('hour', waiting) AS hour, 1 AS opened, 0 AS closed FROM p
      UNION ALL SELECT date_trunc('hour', decided), 0, 1 FROM p WHERE decided IS NOT NULL),
s AS (SELECT hour, sum(opened) AS opened, sum(closed) AS closed FROM h GROUP BY 1)
SELECT *, sum(opened - closed) OVER (ORDER BY hour) AS backlog FROM s
"""
