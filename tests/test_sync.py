"""Exports applied one after another, on rows made up for the test."""

from __future__ import annotations

from habitlake import schemas
from habitlake.plans.reconciliation import differences, values_per_user
from habitlake.plans.sync import sync_exports, sync_exports_to_results
from habitlake.sources.tables import read_table
from tests.conftest import bag
from tests.test_bets import sheet, write

LONG = "x" * 21  # longer than a name may be


def person(export: str, user: str, name: str, age: str | None = "30") -> tuple:
    return sheet(source_file=export, user_id=user, name=name, age=age, habit_category="run")


def test_exports_one_after_another(spark, tmp_path):
    first = [person("1.xlsx", " a", "Ann"), person("1.xlsx", "b", "Bob", None), person("1.xlsx", "c", LONG), person("1.xlsx", "d", "Dan")]
    second = [person("2.xlsx", "a", "Zoe"), person("2.xlsx", "a", "Ann", "30.0"), person("2.xlsx", "a", "Abe", "old"),  # Ann as before, the others don't count
              person("2.xlsx", "b", LONG), person("2.xlsx", "c", "Cid")]
    frame = lambda rows: spark.createDataFrame(rows, schemas.USER_SHEET)
    folder = str(tmp_path / "tables")
    replica = lambda name: bag(r[:3] for r in read_table(spark, folder, name).collect())

    assert sync_exports(frame(first), folder) == ["1.xlsx"]
    added = [("a", "Ann", 30), ("b", "Bob", 0), ("d", "Dan", 30)]
    assert replica("pers_data") == bag(added)
    assert sync_exports(frame(first + second), folder) == ["2.xlsx"]
    assert replica("pers_data") == bag([*added, ("", "", 0), ("c", "Cid", 30)])
    assert replica("habit_data") == bag([*((u, "run", "ND") for u in "abcd"), ("", "", "")])
    # Nothing new: nothing changes.
    assert sync_exports(frame(first + second), folder) == []
    assert sum(replica("pers_data").values()) == 5
    rejected = spark.read.parquet(f"{folder}/rejected/pers_data")
    assert bag(rejected.select("version", "user_id", "violations").collect()) == bag([(1, "c", ["name"]), (2, "a", ["age"]), (2, "b", ["name"])])

    write(spark, tmp_path, "user_sheet", first + second)
    kept, fresh = (bag(sync_exports_to_results(spark, str(tmp_path), place).collect()) for place in (folder, None))
    assert kept == fresh and kept["habit_category_group_table", "run", 4] == 1


def test_no_exports_at_all(spark, tmp_path):
    write(spark, tmp_path, "user_sheet", [])
    assert sync_exports_to_results(spark, str(tmp_path)).collect() == []


def test_differences_between_export_and_database(spark):
    pers = lambda *rows: spark.createDataFrame([(*r, "m", "nick", "2024-01-01") for r in rows], schemas.PERS_DATA)
    habit = lambda *rows: spark.createDataFrame([(*r, *["x"] * 7) for r in rows], schemas.HABIT_DATA)
    export = values_per_user(pers((" a", "Ann", 30), ("a", "Bea", 30), ("b", "ND", None), ("new", "N", 1), (" ", "N", 1)), habit(("a", "run"), ("b", "")), "export")
    database = values_per_user(pers(("a", "Ann", 31), ("b", "", 0), ("old", "O", 1)), habit(("a", "run"), ("b", "ND")), "database")
    assert bag(differences(export, database).collect()) == bag([
        ("a", "age", "30", "31"), ("b", "age", None, "0"), ("new", "user_id", "new", None), ("old", "user_id", None, "old")])
