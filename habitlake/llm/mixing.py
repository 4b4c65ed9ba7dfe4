"""Mixing sources to target weights by repeating or leaving out whole documents.

A source's target divided by its size is the expected number of copies of each of its
documents. Whole copies are certain; the fractions are rounded by pivotal sampling: two
documents trade their fractional words, in a random direction that keeps both expectations,
until one of them is in or out. A source's total never changes while its documents trade,
so it ends within half a document of its target. Documents trade in small groups, each group
passes one undecided document on, and those meet in groups again: a reduction tree. Documents
that are large for their source trade first; the others then make up for what is missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from habitlake.llm.storage import join_same, stored, with_row_position
from habitlake.sources.tables import read_table

PARTS = [20, 200]  # documents with more than a 20th of their source's words are decided first, then those with more than a 200th
WORD = r"[^\x20\x09-\x0D]+"
GROUP = 32


def repeating_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Give sources in code point order, NULL last, the weights 1 to ``cycle``, repeating."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.select("source", ((F.row_number().over(order) - 1) % cycle + 1).alias("weight"))


def source_targets(sizes: DataFrame, max_copies: int) -> DataFrame:
    """Share all words among sources by weight; none gets more than ``max_copies`` times its size.

    ``sizes`` has ``source``, ``source_size`` and ``weight``. Sources are taken by how soon
    they are full. One that is full before the others' level leaves its excess to the rest.
    """
    full = F.col("source_size") * max_copies
    by_level = Window.orderBy("full_level", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = (sizes.withColumn("full_level", full / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(full).over(before), F.lit(0)))
                          / F.sum("weight").over(from_here))
              .withColumn("open", F.col("full_level") > F.col("level")))
    final = F.max(F.when(F.col("open"), F.col("level"))).over(Window.partitionBy())
    return levels.select("source", "source_size", F.when(F.col("open"), final * F.col("weight"))
                         .otherwise(full).cast("double").alias("target"))


def _uniform(*values: Column | str) -> Column:
    """A number in [0, 1) that depends on the values alone."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(1 << 53)


def _trade(level: int):
    def trade(state: Column, other: Column) -> Column:
        """``state.open`` and ``other`` trade words until one is decided; the other stays open."""
        own = state["open"]
        own_room, other_room = own["size"] - own["words"], other["size"] - other["words"]
        gain, loss = F.least(own_room, other["words"]), F.least(own["words"], other_room)
        gains = _uniform(own["doc_id"], other["doc_id"], F.lit(level)) * (gain + loss) < loss

        def ended(decided: Column, taken: bool, left: Column, words: Column) -> Column:
            return F.struct(
                F.concat(state["done"], F.array(F.struct(decided["part"].alias("part"), decided["row"].alias("row"),
                                                         F.lit(taken).alias("picked")))).alias("done"),
                F.struct(left["size"].alias("size"), left["doc_id"].alias("doc_id"), left["part"].alias("part"),
                         left["row"].alias("row"), words.alias("words")).alias("open"))

        return (F.when(gains & (own_room <= other["words"]), ended(own, True, other, other["words"] - own_room))
                .when(gains, ended(other, False, own, own["words"] + other["words"]))
                .when(own["words"] <= other_room, ended(own, False, other, other["words"] + own["words"]))
                .otherwise(ended(other, True, own, own["words"] - other_room)))

    return trade


def pivotal_rounding(items: DataFrame) -> DataFrame:
    """Decide every item of ``part``, ``row``, ``source``, ``doc_id``, ``size`` and ``words``,
    where 0 < ``words`` < ``size``; returns ``part``, ``row`` and ``picked``.

    The picked sizes of a source add up to its words, give or take half an item.
    """
    fields = ["size", "doc_id", "part", "row", "words"]
    counts = stored(items.groupBy("source").agg(F.count(F.lit(1)).alias("n")), "mixing-counts")
    most = counts.agg(F.max("n")).first()[0] or 0
    open_items, decided, level = items, [], 0
    while most > 1:
        groups = F.ceil(F.col("n") / F.lit(GROUP))
        dealt = (join_same(open_items, counts, ["source"])
                 .select("source", "n", F.struct(*fields).alias("item"),
                         F.pmod(F.xxhash64("doc_id", F.lit(level)), groups).alias("group")))
        gathered = dealt.groupBy("source", "group").agg(F.sort_array(F.collect_list("item"), asc=False).alias("items"))
        nothing = F.array().cast("array<struct<part:int,row:bigint,picked:boolean>>")
        traded = gathered.select("source", F.aggregate(
            F.slice("items", 2, F.size("items")),
            F.struct(nothing.alias("done"), F.col("items")[0].alias("open")), _trade(level)).alias("state"))
        traded = stored(traded, "mixing-level")
        decided.append(traded.select(F.inline("state.done")))
        open_items = traded.select("source", "state.open.*").where((F.col("words") > 0) & (F.col("words") < F.col("size")))
        settled = traded.select("state.open.*").where((F.col("words") <= 0) | (F.col("words") >= F.col("size")))
        decided.append(settled.select("part", "row", (F.col("words") > 0).alias("picked")))
        counts = stored(open_items.groupBy("source").agg(F.count(F.lit(1)).alias("n")), "mixing-counts")
        most, level = counts.agg(F.max("n")).first()[0] or 0, level + 1
    # One document of each source is left; the nearer total is at most half of it away.
    last = open_items.select("part", "row", (F.col("words") * 2 >= F.col("size")).alias("picked"))
    for more in decided:
        last = last.unionByName(more)
    return last


def decided_by_size(items: DataFrame) -> DataFrame:
    """Round the ``share`` (0 to 1) of every item to in or out; returns ``part``, ``row`` and ``picked``.

    Items that are large for their source come first. What they take too much or too little
    changes the share of the smaller ones, so that only a small item's size can be missing
    in the end.
    """
    decided, left = [], items
    for part in [*PARTS, None]:
        large = F.lit(True) if part is None else F.col("size") * part > F.col("source_size")
        now = left.where(large)
        undecided = now.where("share > 0 AND share < 1").select("source", "size", "doc_id", "part", "row", (F.col("size") * F.col("share")).alias("words"))
        picks = stored(pivotal_rounding(undecided).unionByName(now.where("share IN (0, 1)").select("part", "row", (F.col("share") == 1).alias("picked"))), "mixing-decided")
        decided.append(picks)
        if part is not None:
            taken = F.when(large, F.when(F.col("picked"), F.col("size")).otherwise(0.0)).otherwise(0.0)
            missing = F.sum(F.col("size") * F.col("share")) - F.sum(taken)
            shares = (left.join(picks, ["part", "row"], "left").groupBy("source")
                      .agg(missing.alias("missing"), F.sum(F.when(~large, F.col("size"))).alias("room")).where("room > 0")
                      .select("source", F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("missing") / F.col("room"))).alias("share")))
            left = stored(join_same(left.where(~large).drop("share"), shares, ["source"]), "mixing-left")
    return reduce(DataFrame.unionByName, decided)


def copies_for_mixture(docs: DataFrame, weights: DataFrame | None = None, max_copies: int = 3) -> DataFrame:
    """How often the mix takes each document, so that the sources' words meet their weights.

    Returns ``part``, ``row``, ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of the
    source) and ``copies``, one row per row of ``docs``. ``weights`` has ``source`` and
    ``weight``; without it sources weigh 1, 2, 3, repeating. The choice depends on the
    documents alone, so a rerun makes the same one. A NULL or blank text has no words and
    gets the certain copies only; a NULL source is a source of its own; repeated rows are
    separate documents.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(with_row_position(docs.select("doc_id", "source", size.alias("size"))), "mixing-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        weights = repeating_weights(sizes)
    given = weights.select("source", "weight")
    targets = stored(source_targets(join_same(sizes, given, ["source"]), max_copies), "mixing-targets")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    planned = (join_same(sized, targets, ["source"])
               .select("part", "row", "doc_id", "source", "size", "source_size", "target",
                       F.floor(expected).alias("certain"), (expected - F.floor(expected)).alias("fraction")))
    picked = decided_by_size(planned.select("source", F.col("size").cast("double").alias("size"), "source_size", "doc_id", "part", "row",
                                            F.col("fraction").alias("share")).where("size > 0 AND share > 0"))
    return (planned.join(picked, ["part", "row"], "left")
            .select("part", "row", "doc_id", "size", "source_size", "target",
                    (F.col("certain") + F.coalesce(F.col("picked").cast("long"), F.lit(0))).alias("copies")))


def mixed(docs: DataFrame, weights: DataFrame | None = None, max_copies: int = 3) -> DataFrame:
    """The mixture itself: ``docs`` with each row as often as the mix takes it.

    Rows that share a ``doc_id`` are taken equally often, as often as the most taken of them.
    """
    plan = copies_for_mixture(docs, weights, max_copies).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    taken = plan.where("copies > 0").select(
        F.col("doc_id").alias("__id"), F.sequence(F.lit(1), F.col("copies").cast("int")).alias("__copies"))
    joined = docs.join(taken, docs["doc_id"].eqNullSafe(F.col("__id")))
    return joined.withColumn("__copy", F.explode("__copies")).select(*docs.columns)


def weighted_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many of its words the mix takes, repeats counted, beside its source's target."""
    plan = copies_for_mixture(read_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
