"""Judging captured URLs by the block lists that were in force when they were fetched.

A list is a log of dated entries: a rule was added or removed. The entries of a rule become
validity intervals, and every capture is joined as of its fetch time with the intervals of
the rules that cover it. A later change of the list never changes what an old capture
was judged by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``rule``, ``listed_from`` and ``listed_until`` (NULL: still listed) from dated entries.

    ``entries`` has ``rule`` (a host, or a host and the start of a path), ``changed_at`` and
    ``listed`` (boolean). Rules compare in lower case without a final slash. Entries with a
    NULL in any of these are ignored; of entries at one moment, an addition wins; repeated
    additions or removals change nothing.
    """
    rule = F.regexp_replace(F.lower(F.trim("rule")), "/+$", "")
    moments = (entries.select(rule.alias("rule"), "changed_at", "listed").dropna()
               .where("rule != ''").groupBy("rule", "changed_at").agg(F.bool_or("listed").alias("listed")))
    in_time = Window.partitionBy("rule").orderBy("changed_at")
    changes = (moments.withColumn("before", F.coalesce(F.lag("listed").over(in_time), F.lit(False)))
               .where(F.col("listed") != F.col("before")))
    return (changes.withColumn("listed_until", F.lead("changed_at").over(in_time)).where("listed")
            .select("rule", F.col("changed_at").alias("listed_from"), "listed_until"))


def url_host(url: Column) -> Column:
    """The host of a web address in lower case, without user, port and final dot; else NULL."""
    host = F.lower(F.regexp_extract(url, r"^\s*(?i:https?)://(?:[^/?#@]*@)?([^/?#:@\s]+)", 1))
    return F.nullif(F.regexp_replace(host, r"\.+$", ""), F.lit(""))


def covering_rules(url: Column, path_depth: int) -> Column:
    """Every rule that would cover ``url``: its host and parent domains, and the host with up
    to ``path_depth`` leading folders of its path."""
    host = url_host(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(url, r"^[^:]+://[^/?#]+/([^?#]*)", 1)
    folders = F.filter(F.split(F.lower(path), "/"), lambda f: f != "")
    depth = F.least(F.size(folders), F.lit(path_depth))
    paths = F.when(depth > 0, F.transform(F.sequence(F.lit(1), depth), lambda i: F.concat_ws(
        "/", host, F.array_join(F.slice(folders, F.lit(1), i), "/")))).otherwise(F.array().cast("array<string>"))
    return F.when(host.isNotNull(), F.array_distinct(F.concat(domains, paths)))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked``, and the most specific ``rule`` in force with its ``listed_from``.

    ``captures`` needs ``url`` and ``fetched_at``. Captures without a web address or a fetch
    time are not blocked. Each distinct address and moment is judged once and rules in force
    are found by an equality join, so a host with a third of all captures is no burden.
    Paths are compared as deep as the deepest rule goes. Repeated captures keep their number.
    """
    path_depth = entries.agg(F.max(F.regexp_count("rule", F.lit("/")))).first()[0] or 0
    moments = captures.select(F.col("url").alias("__url"), F.col("fetched_at").alias("__at")).dropna().distinct()
    asked = moments.select("__url", "__at", F.explode(covering_rules(F.col("__url"), path_depth)).alias("rule"))
    active = asked.join(validity_intervals(entries), "rule").where(
        (F.col("__at") >= F.col("listed_from")) & (F.col("listed_until").isNull() | (F.col("__at") < F.col("listed_until"))))
    verdicts = active.groupBy("__url", "__at").agg(
        F.max(F.struct(F.length("rule").alias("length"), "rule", "listed_from")).alias("__best"))
    joined = captures.join(verdicts, (F.col("url") == F.col("__url")) & (F.col("fetched_at") == F.col("__at")), "left")
    return joined.select(*captures.columns, F.col("__best").isNotNull().alias("blocked"),
                         F.col("__best.rule").alias("rule"), F.col("__best.listed_from").alias("listed_from"))
