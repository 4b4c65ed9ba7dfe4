"""Column functions and counting operators on small rows built here, odd values included."""

from __future__ import annotations

from pyspark.sql import functions as F

from habitlake.functions.columns import age_band, date_prefix, normalize_quotes, parse_json_list, split_list
from habitlake.operators.aggregate import (group_aggregate, pivot_column_names, pivot_dynamic, pivot_fixed,
                                           value_counts)
from habitlake.operators.prepare import fill_missing, whole_number

LIST_CASES = [
    ('["Mon", "Tue"]', ['"Mon"', '"Tue"'], ["Mon", "Tue"]),
    ("['Mon', 'Tue']", ["'Mon'", "'Tue'"], ["Mon", "Tue"]),
    ("[]", [""], []),
    ("", [""], None),
    ("ND", ["ND"], None),
    (None, None, None),
    ("[1, 2]", ["1", "2"], ["1", "2"]),
    ('["a,b"]', ['"a', 'b"'], ["a,b"]),
    ('["a" , "a"]', ['"a" ', '"a"'], ["a", "a"]),
    ('["a", null]', ['"a"', "null"], ["a", None]),
    ('[["a"]]', ['"a"'], ['["a"]']),
    ('["a"', ['"a"'], None),
    ('["a[b", 1.50]', ['"a[b"', "1.50"], ["a[b", "1.50"]),
    ('[[1], -2.0e1]', ["1]", "-2.0e1"], ["[1]", "-2.0e1"]),
    ('[{"a": 1.50, "b": "2"}]', ['{"a": 1.50', '"b": "2"}'], ['{"a":1.50,"b":"2"}']),
]


def test_list_text_split_and_parse(spark):
    df = spark.createDataFrame([(c[0],) for c in LIST_CASES], "t string")
    rows = df.select(split_list("t").alias("tokens"), parse_json_list("t").alias("elements")).collect()
    for (text, tokens, elements), row in zip(LIST_CASES, rows):
        assert row.tokens == tokens, text
        assert row.elements == elements, text


def test_age_bands(spark):
    ages = [0, 18, 19, 30, 31, 40, 41, 60, 61, 80, 81, 100, 101, -1, None]
    df = spark.createDataFrame([(a,) for a in ages], "age bigint")
    got = [r[0] for r in df.select(age_band("age")).collect()]
    assert got == ["0 - 18", "0 - 18", "19 - 30", "19 - 30", "31 - 40", "31 - 40", "41 - 60", "41 - 60",
                   "61 - 80", "61 - 80", "81 - 100", "81 - 100", "Very old people", "Very old people",
                   "Very old people"]


def test_date_prefix_then_fill_and_quotes(spark):
    df = spark.createDataFrame([("2024-03-05 10:11:12", "['Mon', 'Tue']"), ("2024", None), (None, "[]")],
                               "d string, l string")
    out = fill_missing(df.select(date_prefix("d").alias("d"), normalize_quotes("l").alias("l")), ["d", "l"])
    assert [tuple(r) for r in out.collect()] == [("2024-03-05", '["Mon", "Tue"]'), ("2024", "ND"), ("ND", "[]")]


def test_whole_numbers(spark):
    texts = ["25", "25.0", "-1", "ND", "abc", "", "2.5", "27\n", None]
    df = spark.createDataFrame([(t,) for t in texts], "a string")
    got = [r[0] for r in df.select(whole_number(F.col("a"))).collect()]
    assert got == [25, 25, -1, None, None, None, None, None, None]


def test_null_group_counts_differ_between_families(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("A",), ("",), ("ND",)], "k string")
    non_null = {r[0]: r[1] for r in group_aggregate(df, "k").collect()}
    rows = {r[0]: r[1] for r in value_counts(df, "k").collect()}
    assert non_null[None] == 0 and rows[None] == 1
    assert non_null["a"] == rows["a"] == 2
    assert sum(rows.values()) == df.count()
    ordered = [r[0] for r in value_counts(df, "k").collect()]
    assert ordered == ["a", None, "", "A", "ND"]


def test_fixed_and_dynamic_pivots(spark):
    df = spark.createDataFrame([("1", "photo"), ("1", "photo"), ("1", "voice"), ("2", "text")],
                               "user_id string, pari_report string")
    fixed = {r.user_id: tuple(r)[1:] for r in pivot_fixed(df, "user_id", "pari_report",
                                                           ["photo", "video_note", "text"]).collect()}
    assert fixed == {"1": (2, 0, 0, 3), "2": (0, 0, 1, 1)}
    dyn = pivot_dynamic(df, "user_id", "pari_report")
    assert dyn.columns == ["user_id", "photo", "text", "voice", "total_amount"]
    assert {r.user_id: tuple(r)[1:] for r in dyn.collect()} == {"1": (2, 0, 1, 3), "2": (0, 1, 0, 1)}


def test_dynamic_pivot_odd_values(spark):
    values = [None, "", "x.y", "a", "A", "user_id", "total_amount"]
    df = spark.createDataFrame([("u", v) for v in values], "user_id string, v string")
    out = pivot_dynamic(df, "user_id", "v")
    assert len(set(c.lower() for c in out.columns)) == len(out.columns)
    row = out.collect()[0]
    assert row["total_amount"] == len(values)
    assert sum(row[c] for c in out.columns if c not in ("user_id", "total_amount")) == len(values)


def test_pivot_names_prefer_plain_lower_case():
    names = pivot_column_names(["Photo", "photo", None, ""], {"user_id"})
    assert names == ["Photo_2", "photo", "null", "empty"]


def test_enforce_schema_types_and_lengths(spark):
    from habitlake import schemas
    from habitlake.operators.prepare import enforce_schema
    # Rows made up for the test.
    rows = [("1", "Ann", "25", "f", "u1", "2024-01-01"), ("2", "x" * 21, "25.0", "m", "u2", "ND"),
            ("3", "O'Neil", "ND", "m", "u3", "ND"), ("4", "Bo", "abc", "m", "u4", "ND"), ("5", "Cy", " ", "m", "u", "ND")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in schemas.PERS_COLUMNS))
    out = enforce_schema(df, schemas.PERS_DATA, schemas.PERS_MAX_LENGTHS).collect()
    assert [(r.age, r.violations) for r in out] == [(25, []), (25, ["name"]), (None, ["age"]), (None, ["age"]),
                                                    (None, [])]


def test_change_events_between_two_snapshots(spark):
    from habitlake.operators.changes import change_events
    old = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "c")], "user_id string, name string")
    new = spark.createDataFrame([("1", "a"), ("2", "B"), ("4", "d")], "user_id string, name string")
    got = sorted((r.op, r.user_id, r.before and r.before.name, r.after and r.after.name)
                 for r in change_events(old, new, "user_id", ["user_id", "name"]).collect())
    assert got == [("c", "4", None, "d"), ("d", "3", "c", None), ("u", "2", "b", "B")]


def test_dynamic_pivot_of_many_values(spark):
    rows = [(f"u{i % 7}", f"v{i % 80:02d}") for i in range(560)] + [("u1", None)]
    got = pivot_dynamic(spark.createDataFrame(rows, "user_id string, v string"), "user_id", "v")
    assert got.columns == ["user_id", "null", *(f"v{i:02d}" for i in range(80)), "total_amount"]
    # 80 and 7 share no factor, so every user has every value once.
    assert sorted(map(tuple, got.collect())) == [
        (f"u{u}", int(u == 1), *[1] * 80, 80 + int(u == 1)) for u in range(7)]


def test_utc_boundaries_ignore_session_time_zone(spark):
    import datetime as dt

    from habitlake.functions.columns import utc_date, utc_hour_of_millis
    zone = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc), 1709335800123)],
                               "ts timestamp, ms bigint")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        row = df.select(utc_date("ts").alias("d"), F.unix_seconds(utc_hour_of_millis("ms")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.d == dt.date(2024, 3, 1)
    assert row.h == 1709334000


def test_change_events_without_a_key_compare_bags(spark):
    from habitlake.operators.changes import change_events
    old = spark.createDataFrame([("1", "a"), ("1", "a"), ("2", "b")], "user_id string, name string")
    new = spark.createDataFrame([("1", "a"), ("2", "B")], "user_id string, name string")
    got = sorted((r.op, r.before and tuple(r.before), r.after and tuple(r.after))
                 for r in change_events(old, new, None, ["user_id", "name"]).collect())
    assert got == [("c", None, ("2", "B")), ("d", ("1", "a"), None), ("d", ("2", "b"), None)]
