"""Where a pattern matches in a text, with DataFrame functions only.

A span is a struct of ``start`` and ``end`` (code points, end exclusive), ``kind`` and
``value``. Matches run from left to right and do not overlap, as in any regular expression
search. The text between matches gives their places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,kind:string,value:string>"


def matches(text: Column, pattern: str, kind: str, value_group: int = 0) -> Column:
    """The spans of ``pattern`` in ``text``; ``value`` is what the given group matched."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                         F.transform(found, F.length).alias("length"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        span = F.struct(start.alias("start"), (start + part["length"]).alias("end"), F.lit(kind).alias("kind"),
                        part["value"].alias("value"))
        return F.struct(F.concat(state["spans"], F.array(span)).alias("spans"), (start + part["length"]).alias("at"))

    none = F.array().cast(f"array<{SPAN}>")
    start = F.struct(none.alias("spans"), F.lit(0).alias("at"))
    # The last gap is followed by no match.
    return F.when(text.rlike(pattern), F.aggregate(F.slice(steps, 1, F.size(found)), start, step, lambda s: s["spans"])).otherwise(none)


def listing(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of every span, by start and then by the order of ``kinds``, comma-joined."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, kinds)), s["kind"]).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def of_kind(spans: Column, kind: str) -> Column:
    """How many spans are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
