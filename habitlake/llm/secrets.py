"""Finding secrets: known forms by pattern, unknown ones by how random their characters are.

Two Markov models give the probability of each character after the one before it, one for
random strings and one for ordinary identifiers. A long string is a secret if the first
explains it far better than the second, measured by the log-likelihood ratio. The models
are trained from labelled samples; a uniform prior stands for random strings of alphabets
that the samples lack.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlake.llm.spans import SPAN, listing, matches, of_kind
from habitlake.llm.storage import stored
from habitlake.sources.tables import read_table

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Runs of fewer characters than asked for fail whole, so these say the length right away.
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ["assign", "access", "hex", "random"]
CANDIDATE = r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.=-]{14,}[A-Za-z0-9+/_=-]"
ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def known_secrets(text: Column) -> Column:
    """Assigned values of six characters or more, access keys and long hexadecimal strings."""
    assigned = F.filter(matches(text, ASSIGNED, "assign", value_group=2), lambda s: F.length(s["value"]) >= 6)
    return F.concat(assigned, matches(text, ACCESS_KEY, "access"), matches(text, HEX, "hex"))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def character_pairs(value: Column) -> Column:
    """A number for each pair of neighbouring characters; characters outside the alphabet are alike."""
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    return _let(codes, lambda c: F.zip_with(F.slice(c, 1, F.size(c) - 1), F.slice(c, 2, F.size(c)),
                                            lambda a, b: a * (len(ALPHABET) + 1) + b))


def train_character_models(samples: DataFrame, prior: float = 20.0) -> list[float]:
    """The log-likelihood ratio of each character pair, from ``value`` and ``random`` (boolean).

    Only counts per pair of characters reach the driver. The random model is half uniform;
    ``prior`` is the weight, in characters, that a pair's second character has by itself in the
    ordinary model.
    """
    pairs = samples.select("random", F.explode(character_pairs(F.col("value"))).alias("pair"))
    counts = {(r["random"], r["pair"]): r["n"] for r in
              pairs.groupBy("random", "pair").agg(F.count(F.lit(1)).alias("n")).collect()}
    size = len(ALPHABET) + 1
    ordinary_of = [1 + sum(counts.get((False, before * size + after), 0) for before in range(size)) for after in range(size)]
    usual = [n / sum(ordinary_of) for n in ordinary_of]
    ratios = []
    for before in range(size):
        row = {k: [counts.get((k, before * size + after), 0) for after in range(size)] for k in (True, False)}
        random, ordinary = sum(row[True]), sum(row[False])
        for n_random, n_ordinary, share in zip(row[True], row[False], usual, strict=True):
            chance = (n_random / random + 1 / size) / 2 if random else 1 / size
            ratios.append(math.log(chance / ((n_ordinary + prior * share) / (ordinary + prior))))
    return ratios


def randomness(value: Column, ratios: list[float]) -> Column:
    """The log-likelihood ratio of a string: above 0 it looks random, below 0 ordinary."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    return F.aggregate(character_pairs(value), F.lit(0.0), lambda total, pair: total + F.get(table, pair))


def _overlaps(known: Column, start: Column, end: Column) -> Column:
    return F.exists(known, lambda k: (k["start"] < end) & (start < k["end"]))


def random_runs(candidate: Column, known: Column, ratios: list[float], min_ratio: float) -> Column:
    """The random strings in a candidate, as spans.

    Slashes, dots and equals signs may belong to a secret or lead to one, as in a path. Parts
    between them join as long as the ratio of the whole run stays at 1 per character or more.
    A run starts and ends with a part that reaches this by itself and holds no known secret.
    """
    parts = F.transform(F.split(candidate["value"], "(?<=[/.=])(?=[^/.=])"), lambda p: _let(
        F.regexp_replace(p, "[/.=]+$", ""), lambda body: F.struct(
            F.length(p).alias("size"), F.length(F.regexp_replace(p, "[/.]+$", "")).alias("length"),
            F.when(F.length(body) > 0, randomness(body, ratios)).otherwise(0.0).alias("ratio"), F.length(body).alias("chars"))))

    def step(state: Column, part: Column) -> Column:
        above = part["ratio"] - part["chars"]
        end, after = state["at"] + part["length"], state["at"] + part["size"]
        goes_on = (state["above"] + above >= 0) & ~_overlaps(known, state["at"], end)
        ratio = state["ratio"] + part["ratio"]
        run = F.struct(state["start"].alias("start"), end.alias("end"), ratio.alias("ratio"))
        return F.struct(after.alias("at"), F.when(goes_on, state["start"]).otherwise(after).alias("start"),
                        F.when(goes_on, state["above"] + above).otherwise(0.0).alias("above"),
                        F.when(goes_on, ratio).otherwise(0.0).alias("ratio"),
                        F.when(goes_on & (above >= 0), F.concat(state["runs"], F.array(run))).otherwise(state["runs"]).alias("runs"))

    none = F.array().cast("array<struct<start:int,end:int,ratio:double>>")
    first = F.struct(candidate["start"].alias("at"), candidate["start"].alias("start"), F.lit(0.0).alias("above"),
                     F.lit(0.0).alias("ratio"), none.alias("runs"))
    # Each part that lengthens a run adds it again; the last one is whole.
    whole = lambda runs: F.filter(runs, lambda r, i: ~F.coalesce(F.get(runs, i + 1)["start"] == r["start"], F.lit(False))
                                  & (r["ratio"] >= min_ratio) & (r["end"] - r["start"] >= 16))
    return F.transform(_let(F.aggregate(parts, first, step, lambda s: s["runs"]), whole), lambda r: F.struct(
        r["start"].alias("start"), r["end"].alias("end"), F.lit("random").alias("kind"),
        F.substring(candidate["value"], r["start"] - candidate["start"] + 1, r["end"] - r["start"]).alias("value")))


def find_secrets(docs: DataFrame, samples: DataFrame | None = None, min_ratio: float = 25.0) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``: known forms, then random strings.

    A string of 16 characters or more outside the known forms is a ``random`` secret from a
    log-likelihood ratio of ``min_ratio``, and at least 1 per character, on.
    Without labelled ``samples`` (``value``, ``random``) the known secrets are the random
    ones, and other long strings that do not mix letters and digits the ordinary ones. A NULL or empty text has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    known = docs.select("doc_id", text.alias("text")).withColumn("known", known_secrets(F.col("text")))
    found = stored(known.select("doc_id", "known", matches(F.col("text"), CANDIDATE, "random").alias("other")), "secret-candidates")
    if samples is None:
        other = F.filter("other", lambda c: ~_overlaps(F.col("known"), c["start"], c["end"]))
        samples = (found.select(F.explode("known.value").alias("value"), F.lit(True).alias("random"))
                   .unionByName(found.select(F.explode(other["value"]).alias("value"), F.lit(False).alias("random"))
                                .where("NOT (value RLIKE '[0-9]' AND value RLIKE '[A-Za-z]')")))
    ratios = train_character_models(samples)
    secret = F.flatten(F.transform("other", lambda c: random_runs(c, F.col("known"), ratios, min_ratio)))
    return found.select("doc_id", F.concat("known", secret).cast(f"array<{SPAN}>").alias("spans"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the counts of known secrets and the places of all that were found."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *(of_kind(F.col("spans"), k).alias(f"n_{k}") for k in KINDS[:3]),
                        F.sha2(listing(base, KINDS), 256).alias("base_sha256"), listing(F.col("spans"), KINDS).alias("spans"))
