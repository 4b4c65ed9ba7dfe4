"""Jobs over the users sheet of the workbook exports.

A user's current row is taken from the greatest (latest) export that lists the
user. Ids are compared with surrounding spaces removed, mate ids also without a
trailing '.0'. Lookups into the report replica aggregate it per user first, so
the joins see one row per user and the test account's share of reports never
lands in a single join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlake.functions.columns import mate_key, strip_spaces
from habitlake.operators.graph import connected_components
from habitlake.plans.common import table


def _sheet(spark: SparkSession, sf_dir: str) -> DataFrame:
    return table(spark, sf_dir, "user_sheet")


def current_values(sheet: DataFrame, columns: dict[str, F.Column]) -> DataFrame:
    """Per user (trimmed id), the smallest non-NULL value of each column among the
    rows of the user's greatest export; NULL when all are NULL.

    Two aggregations, both combining map-side: per (user, export) the minima,
    then per user the minima of the greatest export via ``max_by``.
    """
    keyed = sheet.select(strip_spaces("user_id").alias("user_id"), "source_file",
                         *[expr.alias(name) for name, expr in columns.items()])
    per_export = keyed.groupBy("user_id", "source_file").agg(
        F.struct(*[F.min(name).alias(name) for name in columns]).alias("v"))
    latest = per_export.groupBy("user_id").agg(F.max_by("v", "source_file").alias("v"))
    return latest.select("user_id", *[F.col("v")[name].alias(name) for name in columns])


def report_totals(reports: DataFrame) -> DataFrame:
    """Per user id of the report replica: rows, approved rows and the greatest date text."""
    return reports.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(F.col("status") == "approved", 1)).alias("approved"),
        F.max("date").alias("last_report"))


DUCK_CURRENT = """
keyed AS (SELECT trim(user_id) AS user_id, source_file, habit_category, habit_choice,
                 regexp_replace(trim(mate_id), '\\.0$', '') AS mate_id FROM user_sheet),
latest AS (SELECT user_id, max(source_file) AS source_file FROM keyed GROUP BY user_id),
cur AS (SELECT k.user_id, min(habit_category) AS habit_category, min(habit_choice) AS habit_choice,
               min(mate_id) AS mate_id
        FROM keyed k JOIN latest l ON k.user_id = l.user_id AND k.source_file = l.source_file
        GROUP BY k.user_id)
"""


# --- reports per habit category -----------------------------------------------------

def category_report_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reports and reporters per habit category, the category taken from the latest export."""
    categories = current_values(_sheet(spark, sf_dir), {"habit_category": F.col("habit_category")})
    per_user = table(spark, sf_dir, "reports_data").groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_user.join(categories, "user_id", "left")
            .groupBy("habit_category")
            .agg(F.sum("n").alias("reports"), F.count(F.lit(1)).alias("reporters")))


REPORTS_PER_CURRENT_CATEGORY_SQL = f"""
WITH {DUCK_CURRENT},
r AS (SELECT user_id, count(*) AS n FROM reports_data GROUP BY user_id)
SELECT cur.habit_category, CAST(sum(n) AS BIGINT) AS reports, count(*) AS reporters
FROM r LEFT JOIN cur ON r.user_id = cur.user_id GROUP BY 1
"""


# --- mates -------------------------------------------------------------------------------

def _current_mates(sheet: DataFrame) -> DataFrame:
    return current_values(sheet, {"mate_id": mate_key("mate_id")})


def mate_pairs(sheet: DataFrame) -> DataFrame:
    """Each user's current mate, whether the mate names the user back, and whether the
    mate appears in any export."""
    current = _current_mates(sheet)
    named = current.where(F.col("mate_id").isNotNull() & (F.col("mate_id") != ""))
    mates = current.select(F.col("user_id").alias("mate_user"), F.col("mate_id").alias("mates_mate"))
    return (named.join(mates, named.mate_id == mates.mate_user, "left")
            .select("user_id", "mate_id",
                    F.coalesce(F.col("mates_mate") == F.col("user_id"), F.lit(False)).alias("mutual"),
                    F.col("mate_user").isNotNull().alias("mate_known")))


def mate_pair_consistency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each user's current mate, whether the mate names the user back, and whether the mate is known."""
    return mate_pairs(_sheet(spark, sf_dir))


MUTUAL_MATES_SQL = f"""
WITH {DUCK_CURRENT}
SELECT n.user_id, n.mate_id, coalesce(m.mate_id = n.user_id, false) AS mutual, m.user_id IS NOT NULL AS mate_known
FROM cur n LEFT JOIN cur m ON m.user_id = n.mate_id
WHERE n.mate_id IS NOT NULL AND n.mate_id <> ''
"""


def mate_report_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approved report counts of both partners of every mutual pair."""
    pairs = (mate_pairs(_sheet(spark, sf_dir)).where("mutual")
             .select(F.least("user_id", "mate_id").alias("user_a"),
                     F.greatest("user_id", "mate_id").alias("user_b")).distinct())
    approved = (table(spark, sf_dir, "reports_data").where(F.col("status") == "approved")
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
    a = approved.select(F.col("user_id").alias("user_a"), F.col("n").alias("approved_a"))
    b = approved.select(F.col("user_id").alias("user_b"), F.col("n").alias("approved_b"))
    return (pairs.join(a, "user_a", "left").join(b, "user_b", "left")
            .select("user_a", "user_b",
                    F.coalesce("approved_a", F.lit(0)).alias("approved_a"),
                    F.coalesce("approved_b", F.lit(0)).alias("approved_b")))


APPROVED_PER_MUTUAL_PAIR_SQL = f"""
WITH {DUCK_CURRENT},
pairs AS (SELECT DISTINCT least(n.user_id, n.mate_id) AS user_a, greatest(n.user_id, n.mate_id) AS user_b
          FROM cur n JOIN cur m ON m.user_id = n.mate_id
          WHERE n.mate_id <> '' AND m.mate_id = n.user_id),
ap AS (SELECT user_id, count(*) AS n FROM reports_data WHERE status = 'approved' GROUP BY user_id)
SELECT user_a, user_b, coalesce(a.n, 0) AS approved_a, coalesce(b.n, 0) AS approved_b
FROM pairs LEFT JOIN ap a ON a.user_id = user_a LEFT JOIN ap b ON b.user_id = user_b
"""


def mate_graph_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Connected components of the mate links of all exports, with component sizes."""
    sheet = _sheet(spark, sf_dir)
    edges = (sheet.select(strip_spaces("user_id").alias("src"), mate_key("mate_id").alias("dst"))
             .where(F.col("dst").isNotNull() & (F.col("dst") != "")).distinct())
    components = connected_components(edges, "src", "dst")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select(F.col("node").alias("user_id"), "component", "size")


# --- dashboard ---------------------------------------------------------------------------

def user_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Users of the latest export with their habit, mate and report activity."""
    sheet = _sheet(spark, sf_dir)
    latest_export = sheet.agg(F.max("source_file")).scalar()
    users = (sheet.where(F.col("source_file") == latest_export)
             .groupBy(strip_spaces("user_id").alias("user_id"))
             .agg(F.min("habit_category").alias("habit_category"),
                  F.min("habit_choice").alias("habit_choice"),
                  F.min(mate_key("mate_id")).alias("mate_id")))
    totals = report_totals(table(spark, sf_dir, "reports_data"))
    return (users.join(totals, "user_id", "left")
            .select("user_id", "habit_category", "habit_choice", "mate_id",
                    F.coalesce("reports", F.lit(0)).alias("reports"),
                    F.coalesce("approved", F.lit(0)).alias("approved"),
                    "last_report"))


USER_ACTIVITY_SQL = """
WITH u AS (SELECT trim(user_id) AS user_id, min(habit_category) AS habit_category, min(habit_choice) AS habit_choice,
                  min(regexp_replace(trim(mate_id), '\\.0$', '')) AS mate_id
           FROM user_sheet WHERE source_file = (SELECT max(source_file) FROM user_sheet)
           GROUP BY 1),
r AS (SELECT user_id, count(*) AS reports, count(*) FILTER (WHERE status = 'approved') AS approved,
             max(date) AS last_report FROM reports_data GROUP BY user_id)
SELECT u.user_id, habit_category, habit_choice, mate_id, coalesce(reports, 0) AS reports,
       coalesce(approved, 0) AS approved, last_report
FROM u LEFT JOIN r ON u.user_id = r.user_id
"""


MATE_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT trim(user_id) AS a, regexp_replace(trim(mate_id), '\\.0$', '') AS b FROM user_sheet
  WHERE mate_id IS NOT NULL AND regexp_replace(trim(mate_id), '\\.0$', '') <> ''),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(node, other) AS (SELECT a, b FROM u UNION SELECT r.node, u.b FROM reach r JOIN u ON u.a = r.other),
comp AS (SELECT node, least(node, min(other)) AS component FROM reach GROUP BY node)
SELECT node AS user_id, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""
