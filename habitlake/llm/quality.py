"""Quality rules learned from labelled documents, as an ordered list of plain conditions.

Text statistics are computed once per document. Sequential covering then learns when a
document is bad: it grows a conjunction of thresholds one condition at a time, prunes
conditions that do not help on labelled rows held out from growing, removes the rows the
rule covers and goes on with the rest. The result is one Spark ``CASE`` expression that can
be read, reviewed and reused. Learning looks only at counts per statistic and threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlake.llm.storage import stored
from habitlake.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
# What a rule may look at: shares, so that long and short documents compare.
FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "n_words": "n_words",
}


def repeated_words(words: Column) -> Column:
    """Words that lie in three-word windows found twice or more in the text, first finds included.

    Windows are compared by 64-bit hash. Sorted by hash and place, equal windows are
    neighbours; the places of repeated ones, in order, cover up to three words each.
    """
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - 2), lambda i: F.xxhash64(
        F.element_at(words, i), F.element_at(words, i + 1), F.element_at(words, i + 2)))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.aggregate(F.sort_array(_repeats(placed)), F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
                           lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
                           lambda a: a["n"])

    return F.when(F.size(words) < 4, 0).otherwise(_let(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _repeats(placed: Column) -> Column:
    """The places whose hash a neighbour shares, of windows sorted by hash and place."""
    def shared(p: Column) -> Column:
        equal = lambda x, i, j: F.get(p, j)["h"] == x["h"]
        marked = F.filter(p, lambda x, i: F.coalesce(equal(x, i, i - 1), F.lit(False)) | F.coalesce(equal(x, i, i + 1), F.lit(False)))
        return F.transform(marked, lambda x: x["i"])
    return _let(placed, shared)


def text_statistics(docs: DataFrame, keep: str = "doc_id") -> DataFrame:
    """The column ``keep`` and the counts the rules use, over whole texts; a NULL text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    parts = docs.select(keep, text.alias("text"),
                        F.filter(F.split(text, SPACES), lambda w: w != "").alias("words"), lines.alias("lines"))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.regexp_replace("text", SPACES, "")),
        "n_symbols": F.regexp_count("text", F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
    }
    # A generator keeps the optimizer from computing a count anew wherever it is used.
    return parts.select(keep, F.inline(F.array(F.struct(*(c.cast("long").alias(name) for name, c in counts.items())))))


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)


@dataclass(frozen=True)
class Condition:
    """``feature`` at or above ``threshold``, or below it."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.above else value < self.threshold


Rule = tuple[Condition, ...]


def _holds(rule: Rule) -> Column:
    condition = F.lit(True)
    for part in rule:
        condition = condition & part.column()
    return condition


def _bins(cuts: dict[str, list[float]]) -> Column:
    """How many of its feature's cuts each value reaches."""
    reached = lambda name: F.size(F.filter(F.array(*map(F.lit, cuts[name])).cast("array<double>"), _reached_by(F.col(name))))
    return F.array(*(F.struct(F.lit(name).alias("feature"), reached(name).alias("bin")) for name in cuts))


def _reached_by(value: Column):
    return lambda cut: value >= cut


def _best_conditions(rows: DataFrame, cuts: dict[str, list[float]], good: int, bad: int,
                     min_precision: float) -> tuple[tuple[float, Condition, int, int] | None, list[Condition]]:
    """The condition with the highest information gain, and per feature and side the widest precise one.

    Counts per feature and cut are all it collects.
    """
    counts = (rows.withColumn("bins", _bins(cuts)).select("bad", F.inline("bins")).groupBy("feature", "bin")
              .agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect())
    gain = lambda b, g: b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good))) if b else 0.0
    best, precise = None, {}
    for name, edges in sorted(cuts.items()):
        bins = {r["bin"]: (r["bad"], r["good"]) for r in counts if r["feature"] == name}
        for i, edge in enumerate(edges, 1):
            b, g = (sum(v[k] for at, v in bins.items() if at >= i) for k in (0, 1))
            for above, nb, ng in ((True, b, g), (False, bad - b, good - g)):
                found = (gain(nb, ng), Condition(name, above, edge), nb, ng)
                if nb + ng < bad + good and (best is None or found[0] > best[0] + 1e-9):
                    best = found
                if nb and nb >= min_precision * (nb + ng) and nb > precise.get((name, above), (0,))[0]:
                    precise[name, above] = (nb, found[1])
    return best if best and best[0] > 0 else None, [condition for _, condition in precise.values()]


def _cuts(rows: DataFrame, cuts_per_feature: int) -> dict[str, list[float]]:
    """Thresholds worth trying: quantiles of all rows and of the bad ones, closer together towards both ends."""
    tails = [2.0 ** -k for k in range(2, 14)]
    shares = sorted({0.0, 1.0, *(i / cuts_per_feature for i in range(1, cuts_per_feature)), *tails, *(1 - t for t in tails)})
    edges = rows.agg(*(F.percentile_approx(value, shares, 10_000).alias(f"{name}_{part}") for name in FEATURES
                       for part, value in (("all", F.col(name)), ("bad", F.when(F.col("bad") == 1, F.col(name)))))).first()
    return {name: sorted({*(edges[f"{name}_all"] or []), *(edges[f"{name}_bad"] or [])}) for name in FEATURES}


def learn_rules(labelled: DataFrame, max_conditions: int = 3, min_precision: float = 0.95,
                min_covered: int = 10, cuts_per_feature: int = 64) -> list[Rule]:
    """Learn when a document is bad from ``FEATURES`` and ``bad`` (0 or 1).

    Two thirds of the rows grow rules, the rest prune and judge them. A rule stays if it
    covers ``min_covered`` bad rows and at least ``min_precision`` of what it covers is bad,
    on both parts. Thresholds are chosen anew for the rows that each rule leaves, until no
    such rule is found. No labelled rows, or only one class, give no rules.
    """
    fold = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(3)) == 0
    rows = labelled.select("doc_id", "bad", *FEATURES, fold.alias("held_out")).checkpoint()
    rules: list[Rule] = []
    while True:
        left = rows.where(~F.coalesce(covered(rules), F.lit(False)))
        growing = left.where(~F.col("held_out"))
        counts = growing.agg(F.sum("bad"), F.sum(1 - F.col("bad"))).first()
        bad, good = counts[0] or 0, counts[1] or 0
        if not bad or not good:
            return rules
        # Fewer bad rows than this could meet by chance under one of the thousands of thresholds tried.
        needed = max(min_covered, 14 / math.log2((bad + good) / bad))
        cuts = _cuts(growing, cuts_per_feature)
        rule: Rule = ()
        starts: list[Rule] = []
        while bad and good and len(rule) < max_conditions:
            found, precise = _best_conditions(growing.where(_holds(rule)), cuts, good, bad, min_precision)
            if not rule:
                starts += [(condition,) for condition in precise]
            if found is None:
                break
            rule, bad, good = (*rule, found[1]), found[2], found[3]
            starts.append(rule)
        if not starts:
            return rules
        # Of the rule's beginnings and the single precise conditions, the shortest that is as good as any on held-out rows.
        judged = left.agg(*(F.struct(*(F.count_if(_holds(start) & F.col("held_out").eqNullSafe(held) & (F.col("bad") == b))
                                       for held in (False, True) for b in (1, 0))) for start in starts)).first()
        worth = lambda c: (c[2] + 1) / (c[2] + c[3] + 2)
        stays = [(start, c) for start, c in zip(starts, judged, strict=True)
                 if c[2] and c[0] + c[2] >= needed and all(b >= min_precision * (b + g) for b, g in (c[:2], c[2:]))]
        if not stays:
            return rules
        rules.append(max(stays, key=lambda x: (round(worth(x[1]), 3), -len(x[0])))[0])


def covered(rules: list[Rule]) -> Column:
    """The decision list: true where the first rule that holds rejects; without rules, never."""
    verdict = F.lit(False)
    for rule in reversed(rules):
        verdict = F.when(_holds(rule), F.lit(True)).otherwise(verdict)
    return verdict


def with_features(statistics: DataFrame) -> DataFrame:
    """Add the shares in ``FEATURES`` that are not counts already."""
    return statistics.withColumns({name: F.expr(value) for name, value in FEATURES.items() if name != "n_words"})


def rules_from_labels(statistics: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn from all labelled documents that pass the base rules.

    ``statistics`` are those of ``with_features``. ``labels`` has ``doc_id`` and ``quality``
    (0 is bad); rows with a NULL in either are ignored.
    """
    known = labels.where(F.col("quality").isNotNull()).select(
        F.col("doc_id").alias("labelled_id"), (F.col("quality") == 0).cast("int").alias("bad"))
    return learn_rules(statistics.where(~base_failed()).join(known, F.col("doc_id") == F.col("labelled_id")))


def keeps(rules: list[Rule]) -> Column:
    """Whether the base rules and the learned ones keep a document, from its statistics."""
    return ~base_failed() & ~covered(rules)


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics, ``base_failed`` and ``kept`` for every row of ``docs``."""
    statistics = with_features(stored(text_statistics(docs), "text-statistics"))
    rules = rules_from_labels(statistics, labels)
    return statistics.withColumns({"base_failed": base_failed(), "kept": keeps(rules)})


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the base and learned rules keep, unchanged.

    Statistics are computed a second time to judge each row where it lies, which is cheaper
    than moving all texts to meet a stored verdict.
    """
    rules = rules_from_labels(with_features(stored(text_statistics(docs), "text-statistics")), labels)
    whole = docs.select(F.struct("*").alias("doc"), "text")
    return with_features(text_statistics(whole, keep="doc")).where(keeps(rules)).select("doc.*")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the base and the learned rules keep it."""
    judged = judged_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")
