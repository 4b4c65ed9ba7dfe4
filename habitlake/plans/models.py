"""Models of report reviews, report volume and reminder schedules, trained with Spark on whole tables."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from habitlake.functions.columns import parse_json_list, valid_day, valid_time
from habitlake.plans.bets import WEEKDAYS, weekday_of
from habitlake.plans.common import table
from habitlake.session import shared_dir


# --- will a report be rejected? ----------------------------------------------------------------

def review_features(reports: DataFrame) -> DataFrame:
    """Approved and rejected reports with what was known of the sender before that day.

    ``earlier`` is the number of the user's reviewed reports of earlier days and
    ``earlier_rejected`` the share of rejected ones among them, drawn towards the share of all
    users while there are few. Repeated rows count once.
    """
    decided = (reports.where(F.col("status").isin("approved", "rejected")).distinct()
               .select("user_id", F.coalesce("pari_report", F.lit("none")).alias("pari_report"), "date", valid_time("date").alias("sent"),
                       valid_day("date").alias("day"), (F.col("status") == "rejected").cast("double").alias("rejected"))
               .where("sent IS NOT NULL"))
    # One row per user and calendar day, so that the window of a user with many reports stays small.
    past = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda name: F.coalesce(F.sum(name).over(past), F.lit(0.0))
    days = (decided.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("rejected").alias("bad"))
            .select(F.concat("user_id", F.lit("")).alias("sender"), F.col("day").alias("on"), before("n").alias("earlier"), before("bad").alias("bad")))
    usual = decided.agg(F.avg("rejected")).scalar()
    return (decided.join(days, (F.col("user_id") == F.col("sender")) & (F.col("day") == F.col("on")))
            .select("user_id", "pari_report", "date", "day", "rejected", F.log1p("earlier").alias("earlier"),
                    ((F.col("bad") + 5 * usual) / (F.col("earlier") + 5)).alias("earlier_rejected"),
                    F.substring("date", 12, 2).alias("hour"), weekday_of(F.col("day")).cast("string").alias("weekday")))


def predicted_rejections(reports: DataFrame, trained_share: float = 0.8) -> DataFrame:
    """``p_rejected`` for every approved or rejected report.

    The model learns from the first ``trained_share`` of the reports in time; the later ones are
    ``held_out`` to judge it. Without both outcomes there is nothing to learn and no row.
    """
    shared_dir(reports.sparkSession)
    rows = review_features(reports).checkpoint()
    last_day = rows.agg(F.percentile_approx(F.unix_date("day"), trained_share, 10_000)).first()[0]
    held_out = F.unix_date("day") > F.lit(last_day)
    known = rows.where(~held_out)
    if known.select("rejected").distinct().count() < 2:
        return rows.select("user_id", "pari_report", "date", F.lit(True).alias("rejected"), F.lit(True).alias("held_out"), F.lit(0.0).alias("p_rejected")).limit(0)
    names = ["pari_report", "hour", "weekday"]
    numbers = [f"{name}_number" for name in names]
    steps = [StringIndexer(inputCols=names, outputCols=numbers, handleInvalid="keep"),
             OneHotEncoder(inputCols=numbers, outputCols=[f"{name}_flags" for name in names]),
             VectorAssembler(inputCols=["earlier", "earlier_rejected", *(f"{name}_flags" for name in names)], outputCol="features"),
             LogisticRegression(labelCol="rejected", regParam=0.001)]
    scored = Pipeline(stages=steps).fit(known).transform(rows)
    return scored.select("user_id", "pari_report", "date", (F.col("rejected") == 1).alias("rejected"), held_out.alias("held_out"), F.get(vector_to_array("probability"), 1).alias("p_rejected"))


def rejection_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each reviewed report was to be rejected, judged from what was known when it was sent."""
    return predicted_rejections(table(spark, sf_dir, "reports_data"))


# --- who will stop reporting? --------------------------------------------------------------------

def activity_periods(reports: DataFrame, length: int = 28, periods: int = 12) -> DataFrame:
    """Users who were active in the ``length`` days before a period, with what was known of them when it began.

    Period 0 (``back``) follows the last report day of anyone, period 1 ends with that day, and so on
    back to ``periods``. ``stopped`` says whether the user sent nothing in the period; it is NULL for period 0.
    """
    last = reports.agg(F.max(F.when(F.col("user_id") != "", valid_day("date")))).scalar()
    # At most one entry a calendar day and user.
    users = reports.where("user_id <> ''").groupBy("user_id").agg(F.collect_set(valid_day("date")).alias("active")).where(F.size("active") > 0)
    start = F.col("period_start")
    rows = (users.select("user_id", "active", F.explode(F.sequence(F.lit(0), F.lit(periods))).alias("back"))
            .withColumn("period_start", F.date_add(last, F.lit(1) - F.col("back") * length))
            .withColumn("known", F.filter("active", lambda day: day < start))
            .where(F.datediff(start, F.array_max("known")) <= length))
    stopped = ~F.exists("active", lambda day: day.between(start, F.date_add(start, length - 1)))
    within = lambda days: F.log1p(F.size(F.filter("known", lambda day: day >= F.date_sub(start, days))))
    return rows.select("user_id", "back", "period_start", F.when(F.col("back") > 0, stopped).alias("stopped"),
                       *(within(days).alias(f"days_{days}") for days in (7, 14, 28, 84)), F.log1p(F.size("known")).alias("days_ever"),
                       F.log(F.datediff(start, F.array_max("known"))).alias("silence"), F.log(F.datediff(start, F.array_min("known"))).alias("age"))


def stopping_risks(reports: DataFrame) -> DataFrame:
    """The risk that each active user stops reporting, for the period that ends with the last report day and the one after it.

    Each period has a model of its own, learned from the periods before it, so a risk rests only on
    earlier reports. Where these show one outcome or none, everyone gets their share, drawn towards a half.
    """
    shared_dir(reports.sparkSession)
    periods = activity_periods(reports).checkpoint()
    features = VectorAssembler(inputCols=[c for c in periods.columns if c.startswith("days_") or c in ("silence", "age")], outputCol="features")
    rows = features.transform(periods).withColumn("label", F.col("stopped").cast("double"))
    risks = []
    for back in (1, 0):
        known, asked = rows.where(F.col("back") > back), rows.where(F.col("back") == back)
        seen, stops = known.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
        if 0 < stops < seen:
            scored = LogisticRegression(regParam=0.001).fit(known).transform(asked)
            risk = F.get(vector_to_array("probability"), 1)
        else:
            scored, risk = asked, F.lit((stops + 1) / (seen + 2))
        risks.append(scored.select("period_start", "user_id", "stopped", F.round(risk, 6).alias("risk")))
    return risks[0].unionByName(risks[1])


def dropout_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each active user is to send no report in the last four weeks (to judge the estimate) and in the next four."""
    return stopping_risks(table(spark, sf_dir, "reports_data"))


# --- how many reports will come? ---------------------------------------------------------------

def forecast_days(reports: DataFrame, days: int = 28, weeks: int = 8) -> DataFrame:
    """Expected reports per kind for each of the ``days`` after the last report.

    A day is expected to bring the average of the same weekday over the last ``weeks`` weeks, of
    which later ones count more; days without reports count as 0. Repeated rows count once.
    """
    daily = reports.distinct().groupBy("pari_report", valid_day("date").alias("day")).agg(F.count(F.lit(1)).alias("n")).where("day IS NOT NULL")
    last = reports.agg(F.max(valid_day("date"))).scalar()
    age = F.floor(F.datediff(last, "day") / 7)  # whole weeks before the last one
    weight = F.lit(weeks) - F.col("age")
    level = (daily.withColumn("age", age).where(F.col("age") < weeks).groupBy("pari_report", weekday_of(F.col("day")).alias("weekday"))
             .agg((F.sum(F.col("n") * weight) / (weeks * (weeks + 1) / 2)).alias("expected")))
    coming = (reports.groupBy("pari_report").agg(F.max(F.lit(1))).select(F.col("pari_report").alias("kind"), last.alias("last"))
              .where("last IS NOT NULL").select("kind", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("ahead"), "last")
              .select("kind", F.date_add("last", F.col("ahead")).alias("day")))
    same = F.col("kind").eqNullSafe(F.col("pari_report")) & (weekday_of(F.col("day")) == F.col("weekday"))
    return coming.join(level, same, "left").select(F.col("kind").alias("pari_report"), "day", F.coalesce("expected", F.lit(0.0)).alias("expected_reports"))


def report_volume_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected reports per kind and day for the next four weeks."""
    return forecast_days(table(spark, sf_dir, "reports_data"))


# --- which schedules are alike? ----------------------------------------------------------------

def schedule_shares(habits: DataFrame, hours: int = 4) -> DataFrame:
    """Per user the share of their settings that name each weekday and each stretch of ``hours`` hours."""
    slots = [("d", i) for i in range(7)] + [("t", i) for i in range(24 // hours)]
    weekday = F.create_map(*(F.lit(x) for i, names in enumerate(WEEKDAYS) for name in names for x in (name, i)))
    listed = lambda column, kind: F.transform(F.coalesce(parse_json_list(column), F.array().cast("array<string>")), lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("value")))
    rows = (habits.where("user_id <> ''").distinct().withColumn("version", F.xxhash64(*habits.columns))
            .select("user_id", "version", F.inline(F.concat(listed("habit_notification_day", "d"), listed("habit_notification_time", "t")))))
    hour = F.when(F.col("value").rlike(r"\A[0-2]?[0-9]:[0-5][0-9]\z"), F.floor(F.substring_index("value", ":", 1).cast("int") / hours))
    placed = rows.select("user_id", "version", "kind", F.when(F.col("kind") == "d", F.try_element_at(weekday, "value")).otherwise(hour).alias("at")).where("at IS NOT NULL").distinct()
    versions = F.count_distinct("version")
    share = lambda kind, at: F.count_if((F.col("kind") == kind) & (F.col("at") == at)) / versions
    return placed.groupBy("user_id").agg(*(share(*slot).alias(f"{slot[0]}{slot[1]}") for slot in slots))


def habit_schedule_clusters(spark: SparkSession, sf_dir: str, clusters: int = 8) -> DataFrame:
    """The cluster of each user's reminder schedule, and the weekdays and hours that most of the cluster share.

    Users who never named a weekday or time are in no cluster and left out.
    """
    shared_dir(spark)
    shares = schedule_shares(table(spark, sf_dir, "habit_data")).checkpoint()
    slots = shares.columns[1:]
    rows = VectorAssembler(inputCols=slots, outputCol="features").transform(shares)
    if rows.isEmpty():
        return rows.select("user_id", F.lit(0).alias("cluster"), F.array().cast("array<string>").alias("typical")).limit(0)
    model = KMeans(k=clusters, seed=1).fit(rows)
    names = [names[0] for names in WEEKDAYS] + [f"{h:02}:00" for h in range(0, 24, 24 // (len(slots) - 7))]
    typical = {i: [name for name, share in zip(names, centre, strict=True) if share >= 0.5] for i, centre in enumerate(model.clusterCenters())}
    texts = F.array(*(F.array(*map(F.lit, typical[i])).cast("array<string>") for i in sorted(typical)))
    return model.transform(rows).select("user_id", F.col("prediction").alias("cluster"), F.get(texts, F.col("prediction")).alias("typical"))
