"""States rebuilt from change messages that are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import random

from habitlake import schemas
from habitlake.operators.sequence import in_stretches, number_rows, with_neighbour
from habitlake.plans import erasure, history
from pyspark.sql import functions as F
from tests.conftest import bag

SENT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def feed(spark, table: str, values: list, offsets: list[int] | None = None):
    rows = [(f"postgres.public.{table}", 0, n, v if v is None or isinstance(v, str) else json.dumps(v), SENT)
            for n, v in zip(offsets or range(len(values)), values, strict=True)]
    return spark.createDataFrame(rows, schemas.CHANGE_FEED)


def report(status: str) -> tuple:
    return ("7", "photo", "2024-01-01 10:00:00", status, None, "ND")


def change(op: str, ms, before: tuple = (), after: tuple = (), columns=tuple(schemas.REPORT_COLUMNS), **more) -> dict:
    images = {f"{side}.{c}": v for side, image in (("before", before), ("after", after)) for c, v in zip(columns, image)}
    return {"op": op, "source.ts_ms": ms, **images, **more}


def test_reports_are_a_bag(spark, tmp_path):
    new, good, bad = report("waiting"), report("approved"), report("rejected")
    values = [change("u", 30, new, good), change("c", 10, after=new), change("r", 5, after=new), change("c", 20, after=new, note=1),
              change("c", 10, after=new),  # the second message again: one change
              change("d", 40, bad), change("c", 50, after=bad),  # removed before it was added
              change("t", 10, after=new), change("c", 10, after=(1, *new[1:])), change("d", 10, (1, *new[1:])), None, '{"op": "c"', "[]",
              change("c", 60, after=new[:3])]
    feed(spark, "reports_data", values).write.parquet(f"{tmp_path}/change_feed.parquet")
    at = lambda ms: bag(history.restore_reports_table(spark, str(tmp_path), ms).collect())
    short = (*new[:3], None, None, None)
    assert at(None) == bag([new, new, good, short]) == at(60)
    assert at(20) == bag([new] * 3) and at(19) == bag([new] * 2) and at(4) == bag([])
    assert at(30) == bag([new, new, good]) == at(40) == at(50)


def test_many_equal_reports(spark):
    values = [change("c", i, after=report("waiting")) for i in range(25_000)]
    restored = history.restored_rows(feed(spark, "reports_data", values), schemas.REPORTS_DATA)
    assert restored.count() == 25_000 and restored.distinct().count() == 1


def test_periods_of_settings(spark):
    columns = tuple(schemas.HABIT_COLUMNS)
    habit = lambda user, choice: (user, "sport", choice, *["x"] * 6)
    step = lambda op, ms, lsn, user, choice=None: change(
        op, ms, habit(user, "old") if op == "d" else (), habit(user, choice) if op != "d" else (), columns, **{"source.lsn": lsn})
    values = [step("r", 100, 1, "a", "run"), step("u", 110, 2, "a", "run"), step("u", 120, 3, "a", "swim"), step("u", 120, 3, "a", "swim"),
              step("d", 130, 4, "a"), step("d", 131, 5, "a"), step("c", 140, 6, "a", "swim"),
              step("d", 90, 1, "b"), step("c", 95, 2, "b", None), step("u", 99, 3, "b", "run"), step("u", "105", 4, "b", "swim"), step("u", 107.5, 5, "b", "swim")]
    expected = [("a", "run", 100, 120), ("a", "swim", 120, 130), ("a", "swim", 140, None), ("b", None, 95, 99), ("b", "run", 99, None)]
    for seed in range(3):
        order = list(range(len(values)))
        random.Random(seed).shuffle(order)  # messages may arrive in any order
        changes = history.setting_changes(feed(spark, "habit_data", [values[i] for i in order], order))
        got = history.setting_periods(changes).select("user_id", "habit_choice", "valid_from_ms", "valid_to_ms")
        assert bag(got.collect()) == bag(expected)


def test_neighbours_and_numbers_of_a_hot_key(spark):
    values = [(f"k{i % 20}" if i % 3 else "hot", i, f"v{i}") for i in range(6000)]
    df = spark.createDataFrame(values, "key string, at long, value string")
    dealt = in_stretches(df, ["key"], ["at"], stretches=8)
    assert dealt.where("key = 'hot'").select("stretch").distinct().count() > 1
    both = with_neighbour(with_neighbour(dealt, ["key"], ["at"], F.col("value"), "before", -1), ["key"], ["at"], F.col("value"), "after", 1)
    got = {r.at: (r.before and r.before.value, r.after and r.after.value) for r in both.collect()}
    for key in {k for k, _, _ in values}:
        own = [None, *(v for k, _, v in values if k == key), None]
        assert [got[i] for k, i, _ in values if k == key] == list(zip(own, own[2:]))
    numbers = number_rows(df, ["key"], "at", slices=7).groupBy("key").agg(F.sort_array(F.collect_list("number")).alias("n"), F.count("*").alias("rows"))
    assert all(r.n == list(range(r.rows)) for r in numbers.collect())


def test_erased_users_stay_erased(spark, odd, tmp_path):
    first = erasure.erase_users(spark, odd, erasure.deleted_users(spark.read.parquet(f"{odd}/change_feed.parquet")), f"{tmp_path}/one")
    before = {r.table_name: tuple(r)[1:] for r in first.collect()}
    assert len(before) == 6 and all(erased for _, erased in before.values())
    users = spark.read.parquet(f"{tmp_path}/one/erased-users")
    again = {r.table_name: tuple(r)[1:] for r in erasure.erase_users(spark, f"{tmp_path}/one", users, f"{tmp_path}/two").collect()}
    assert again == {name: (kept, 0) for name, (kept, _) in before.items()}


def test_a_photo_of_a_kept_message_stays(spark, tmp_path):
    photo = lambda *ids: [(i, i, 1, 1, 1) for i in ids]
    messages = [(1, 1, 5, 5, SENT, None, None, photo("small", "own")), (2, 2, 5, 5, SENT, None, None, photo("shared")),
                (3, 3, 6, 6, SENT, None, None, photo("shared")), (4, 4, 6, None, SENT, None, None, None)]
    frames = {"photo_messages": messages, "photo_files": [(i, SENT, b"x") for i in ("small", "own", "shared", "stray")],
              "pers_data": [("5", "A", 1, "m", "a", "ND"), ("", "", 0, "", "", "")], "habit_data": [("05", *["x"] * 8)],
              "reports_data": [report("waiting")], "user_sheet": [("f", " 5 ", *[None] * (len(schemas.USER_SHEET_COLUMNS) - 2))]}
    for name, rows in frames.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    got = erasure.erase_users(spark, str(tmp_path), spark.createDataFrame([("5",)], "user_id string"), f"{tmp_path}/out")
    assert bag(got.collect()) == bag([("photo_messages", 2, 2), ("photo_files", 2, 2), ("pers_data", 1, 1), ("habit_data", 1, 0),
                                      ("reports_data", 1, 0), ("user_sheet", 0, 1)])
    assert {r.file_id for r in spark.read.parquet(f"{tmp_path}/out/photo_files.parquet").collect()} == {"shared", "stray"}
