"""List text and change messages that are nearly, but not exactly, one JSON value."""

from __future__ import annotations

from pyspark.sql import functions as F

from habitlake.functions.columns import parse_json_list, split_list
from habitlake.operators.changes import is_object, parse


def test_lists(spark):
    cases = [('["a", "b"]', ["a", "b"]), ("['a']", ["a"]), ('["a"] junk', None), ('["a"],["b"]', None), ("[1.50, 1e3, -2]", ["1.50", "1e3", "-2"]),
             ('["09:00", "1.5"]', ["09:00", "1.5"]), ("[]", []), ("ND", None), ("", None), (None, None), ('{"a": 1}', None)]
    got = spark.createDataFrame([(t,) for t, _ in cases], "t string").select("t", parse_json_list("t").alias("l")).collect()
    assert [(r.t, r.l) for r in got] == cases


def test_brackets_before_a_final_line_break_stay(spark):
    got = spark.createDataFrame([("[a, b]",), ("[a]\n",)], "t string").select(split_list("t").alias("l")).collect()
    assert [r.l for r in got] == [["a", "b"], ["a]\n"]]


def test_messages(spark):
    cases = [('{"op":"c"}', True), (' {"op":"c"} ', True), ('{"op":"c"} junk', False), ('{"op":"c"}{}', False),
             ('{"op":"c"},0', False), ("[1]", False), ('{"op":', False), ("", False), (None, False)]
    got = spark.createDataFrame([(t,) for t, _ in cases], "t string").select("t", is_object(parse(F.col("t"))).alias("ok")).collect()
    assert [(r.t, r.ok) for r in got] == cases


def test_strings_may_begin_with_the_number_mark(spark):
    """Made-up texts: U+0001 at the start of a string stays, alone, before digits and within an object."""
    texts = [(r'["\u0001", "\u00011", 1.50]',), (r'[{"k": "\u0001z", "n": 2.50}]',)]
    got = [r[0] for r in spark.createDataFrame(texts, "t string").select(parse_json_list("t")).collect()]
    assert got == [["\x01", "\x011", "1.50"], [r'{"k":"\u0001z","n":2.50}']]
