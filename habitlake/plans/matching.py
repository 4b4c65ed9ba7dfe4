"""Proposing mates to users who wait for one.

Whether two users of a habit category fit depends only on the sex each has and the sex
each asks for, which makes nine classes of users. The classes of a category are matched
by their counts, and then the users by their number within the class. Users are never
compared in pairs, and no class has to meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlake.functions.columns import strip_spaces
from habitlake.operators.sequence import number_rows
from habitlake.plans.common import table
from habitlake.session import shared_dir

MALE, FEMALE = ["male", "м"], ["female", "ж"]
CLASSES = [(sex, wish) for sex in ("male", "female", "unknown") for wish in ("male", "female", "anyone")]


def _fit(one: int, other: int) -> bool:
    """True if users of two classes accept each other."""
    (sex, wish), (other_sex, other_wish) = CLASSES[one], CLASSES[other]
    return wish in (other_sex, "anyone") and other_wish in (sex, "anyone")


def _choices(user_class: int) -> int:
    return sum(_fit(user_class, other) for other in range(len(CLASSES)))


# Pairs of classes that fit. Those with the fewest other choices are served first.
FITTING = sorted(((a, b) for a in range(len(CLASSES)) for b in range(a, len(CLASSES)) if _fit(a, b)),
                 key=lambda pair: (_choices(pair[0]) + _choices(pair[1]), pair))


def waiting_users(sheet: DataFrame) -> DataFrame:
    """``user_id``, ``habit_category`` and class number ``kind`` of the users of the latest export who wait for a mate.

    A user waits if a search was started and no mate is named. If a user's rows differ, the
    smallest value of a column counts. A blank category is NULL.
    """
    latest = sheet.agg(F.max("source_file")).scalar()
    filled = lambda c: F.coalesce(F.max(strip_spaces(c) != ""), F.lit(False))
    users = (sheet.where(F.col("source_file") == latest).groupBy(strip_spaces("user_id").alias("user_id"))
             .agg(filled("time_find_start").alias("searching"), filled("mate_id").alias("paired"),
                  *(F.lower(strip_spaces(F.min(c))).alias(c) for c in ("sex", "habit_mate_sex", "habit_category")))
             .where("searching AND NOT paired"))
    sex = F.when(F.col("sex").isin(MALE), 0).when(F.col("sex").isin(FEMALE), 1).otherwise(2)
    wish = F.when(F.col("habit_mate_sex") == "male", 0).when(F.col("habit_mate_sex") == "female", 1).otherwise(2)
    category = F.when(F.col("habit_category") != "", F.col("habit_category"))
    return users.select("user_id", category.alias("habit_category"), (sex * 3 + wish).alias("kind"))


def _allotments(counts: Column) -> Column:
    """Which users of each class go to which pair of classes, from the number of users per class.

    An entry says that the users of class ``kind`` numbered from ``first`` on, ``users`` in
    all, go to pair ``pair``, ``seats`` of them to each match. Every pair of classes takes as
    many users as both still have, so afterwards no two users are left who fit.
    """
    entry = "struct<pair:int,kind:int,first:bigint,users:bigint,seats:int>"
    pairs = F.array(*(F.struct(F.lit(i).alias("pair"), F.lit(a).alias("a"), F.lit(b).alias("b"))
                      for i, (a, b) in enumerate(FITTING)))

    def serve(state: Column, pair: Column) -> Column:
        left, one, other = state["left"], F.get(state["left"], pair["a"]), F.get(state["left"], pair["b"])
        alike = pair["a"] == pair["b"]
        matches = F.when(alike, F.floor(one / 2)).otherwise(F.least(one, other))
        taken = lambda kind: F.when(kind == pair["a"], matches).otherwise(0) + F.when(kind == pair["b"], matches).otherwise(0)
        share = lambda kind: F.struct(pair["pair"], kind, F.get(counts, kind) - F.get(left, kind), taken(kind),
                                      F.when(alike, 2).otherwise(1)).cast(entry)
        return F.struct(F.transform(left, lambda n, kind: n - taken(kind)).cast("array<bigint>").alias("left"),
                        F.concat(state["entries"], F.array(share(pair["a"])), F.when(alike, F.array().cast(f"array<{entry}>"))
                                 .otherwise(F.array(share(pair["b"])))).alias("entries"))

    start = F.struct(counts.alias("left"), F.array().cast(f"array<{entry}>").alias("entries"))
    return F.aggregate(pairs, start, serve)["entries"]


def proposed_mates(waiting: DataFrame) -> DataFrame:
    """A fitting ``mate_id`` for as many users as the classes of their category allow, NULL for the rest.

    Mates name each other, and no two users left without one fit. ``waiting`` has the
    columns of ``waiting_users``; the same users get the same mates in every run.
    """
    shared_dir(waiting.sparkSession)
    waiting = waiting.checkpoint()
    counts = F.array(*(F.count_if(F.col("kind") == kind) for kind in range(len(CLASSES))))
    plans = (waiting.where("habit_category IS NOT NULL").groupBy("habit_category").agg(counts.alias("counts"))
             # A key of its own makes Spark shuffle the plans again, so a large category's join can be split.
             .select(F.concat("habit_category", F.lit("")).alias("category"), _allotments(F.col("counts")).alias("entries")))
    numbered = number_rows(waiting, ["habit_category", "kind"], "user_id")
    mine = F.get(F.filter("entries", lambda e: (e["kind"] == F.col("kind")) & F.col("number").between(
        e["first"], e["first"] + e["users"] - 1)), 0)
    placed = numbered.join(plans, F.col("habit_category") == F.col("category"), "left").withColumn("entry", mine)
    match = F.floor((F.col("number") - F.col("entry.first")) / F.col("entry.seats"))
    alone = F.when(F.col("entry").isNull(), F.col("user_id"))
    return (placed.groupBy("habit_category", F.col("entry.pair"), match, alone)
            .agg(F.min("user_id").alias("a"), F.max("user_id").alias("b"))
            .select("habit_category", F.explode(F.when(F.col("a") == F.col("b"), F.array(F.struct("a", F.lit(None).cast("string").alias("b"))))
                                                .otherwise(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))).alias("m"))
            .select(F.col("m.a").alias("user_id"), "habit_category", F.col("m.b").alias("mate_id")))


def match_waiting_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every user of the latest export who waits for a mate, with a proposed one where somebody fits."""
    return proposed_mates(waiting_users(table(spark, sf_dir, "user_sheet")))
