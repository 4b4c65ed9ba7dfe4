"""Results over the personal replica: sex and age counts, age bands, shared usernames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlake.functions.columns import age_band
from habitlake.operators.aggregate import group_aggregate, preview, value_counts
from habitlake.plans.common import table
from habitlake.plans.habit import non_null_counts_sql, row_counts_sql


def _pers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return table(spark, sf_dir, "pers_data")


def sex_agg(spark: SparkSession, sf_dir: str, ordered: bool = True) -> DataFrame:
    """Non-NULL sex values counted per value, sorted by count."""
    return group_aggregate(_pers(spark, sf_dir), "sex", ordered=ordered)


def age_agg(spark: SparkSession, sf_dir: str, ordered: bool = True) -> DataFrame:
    """Non-NULL ages counted per value, sorted by count."""
    return group_aggregate(_pers(spark, sf_dir), "age", ordered=ordered)


def pers_sex_group_table(spark: SparkSession, sf_dir: str, ordered: bool = True) -> DataFrame:
    """Personal rows per sex value, the NULL group counted, sorted by count."""
    return value_counts(_pers(spark, sf_dir), "sex", ordered=ordered)


def pers_age_group_table(spark: SparkSession, sf_dir: str, ordered: bool = True) -> DataFrame:
    """Personal rows per age, the NULL group counted, sorted by count."""
    return value_counts(_pers(spark, sf_dir), "age", ordered=ordered)


def pers_age_part_group_table(spark: SparkSession, sf_dir: str, ordered: bool = True) -> DataFrame:
    """Rows per age band; NULL and ages outside every band fall in the default band."""
    pers = _pers(spark, sf_dir).select(age_band("age").alias("age_part"))
    return value_counts(pers, "age_part", ordered=ordered)


SEX_NON_NULL_COUNTS_SQL = non_null_counts_sql("sex", "pers_data")
AGE_NON_NULL_COUNTS_SQL = non_null_counts_sql("age", "pers_data")
SEX_ROW_COUNTS_SQL = row_counts_sql("sex", "pers_data")
AGE_ROW_COUNTS_SQL = row_counts_sql("age", "pers_data")
AGE_BAND_ROW_COUNTS_SQL = """
SELECT age_part, count(*) AS count FROM (
  SELECT CASE WHEN age BETWEEN 0 AND 18 THEN '0 - 18' WHEN age BETWEEN 19 AND 30 THEN '19 - 30'
              WHEN age BETWEEN 31 AND 40 THEN '31 - 40' WHEN age BETWEEN 41 AND 60 THEN '41 - 60'
              WHEN age BETWEEN 61 AND 80 THEN '61 - 80' WHEN age BETWEEN 81 AND 100 THEN '81 - 100'
              ELSE 'Very old people' END AS age_part
  FROM pers_data)
GROUP BY age_part ORDER BY count DESC, age_part
"""


def duplicate_usernames(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Usernames held by two or more user ids, compared without case and surrounding white space."""
    pers = _pers(spark, sf_dir)
    named = pers.where((F.col("user_id") != "") & F.col("username").isNotNull()
                       & ~F.col("username").isin("", "ND"))
    keyed = named.select(
        F.lower(F.regexp_replace("username", r"(?U)^\s+|\s+$", "")).alias("username_key"), "user_id")
    # The id sets are built map-side first, so one shuffle carries at most one set per
    # key and partition; a set holds only the distinct ids sharing a username.
    ids = keyed.groupBy("username_key").agg(F.sort_array(F.collect_set("user_id")).alias("user_ids"))
    return (ids.select("username_key", "user_ids", F.size("user_ids").cast("bigint").alias("users"))
            .where(F.col("users") >= 2))


SHARED_USERNAMES_SQL = r"""
SELECT username_key, list_sort(list(DISTINCT user_id)) AS user_ids, count(DISTINCT user_id) AS users
FROM (SELECT lower(regexp_replace(username, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS username_key, user_id
      FROM pers_data
      WHERE user_id <> '' AND username IS NOT NULL AND username NOT IN ('', 'ND'))
GROUP BY username_key HAVING count(DISTINCT user_id) >= 2
"""


def preview_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Any ten rows of the personal replica."""
    return preview(_pers(spark, sf_dir), 10)
