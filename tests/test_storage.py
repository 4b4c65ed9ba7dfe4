"""Written tables: clustered layout, staging CSV, workbooks and namespace refreshes."""

from __future__ import annotations

import io
import tempfile
import zipfile

from pyspark.sql import functions as F

from habitlake import schemas
from habitlake.operators.layout import read_clustered, write_clustered
from habitlake.plans import refresh
from habitlake.sources.catalog import create_table_as, refresh_namespace
from habitlake.sources.csv import read_csv, write_csv
from habitlake.sources.workbooks import read_workbooks
from tests.conftest import bag


def test_clustered_files_cover_disjoint_sorted_ranges(spark, sf001):
    reports = spark.read.parquet(f"{sf001}/reports_data.parquet")
    path = tempfile.mkdtemp(prefix="clustered-") + "/t"
    write_clustered(reports, path, "user_id", rows_per_file=500)
    back = read_clustered(spark, path)
    assert back.columns == schemas.REPORT_COLUMNS
    assert bag(back.collect()) == bag(reports.collect())
    files = [r[0] for r in back.select(F.input_file_name()).distinct().collect()]
    ranges = []
    for f in files:
        ids = [r[0] for r in spark.read.parquet(f).select("user_id").collect()]
        assert ids == sorted(ids), f
        ranges.append((ids[0], ids[-1]))
    ranges.sort()
    hot = {lo for lo, hi in ranges if lo == hi}
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 < lo2 or (hi1 == lo2 and lo2 in hot and (lo1 == hi1 or lo2 == hi2) and hi1 == lo2), (lo1, hi1, lo2, hi2)
    # The test account fills several files of its own.
    assert sum(1 for lo, hi in ranges if lo == hi == "99999999") >= 2


def test_csv_round_trip_keeps_awkward_text(spark):
    # Values made up for the test: quotes, commas, JSON list text, Cyrillic, emoji,
    # surrounding spaces and line breaks.
    rows = [("1", '["x", "y"]', "Привет, мир", " padded "), ("2", 'say "hi"', "line1\nline2", "🙂"),
            ("3", None, "", "a,b")]
    schema = "id string, a string, b string, c string"
    df = spark.createDataFrame(rows, schema)
    path = tempfile.mkdtemp(prefix="csv-") + "/t"
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    got = bag(back.collect())
    want = bag([("1", '["x", "y"]', "Привет, мир", " padded "), ("2", 'say "hi"', "line1\nline2", "🙂"),
                ("3", None, None, "a,b")])
    assert got == want or got == bag(rows)


def _xlsx(sheets: dict[str, list[list]]) -> bytes:
    """A minimal workbook with shared strings, built for the test."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    shared: list[str] = []
    parts = {}
    for n, (name, rows) in enumerate(sheets.items(), start=1):
        xml_rows = []
        for r, values in enumerate(rows, start=1):
            cells = []
            for c, v in enumerate(values):
                if v is None:
                    continue
                ref = f"{chr(65 + c)}{r}"
                if isinstance(v, (int, float)):
                    cells.append(f'<c r="{ref}"><v>{v}</v></c>')
                else:
                    shared.append(v)
                    cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
        parts[f"xl/worksheets/sheet{n}.xml"] = (f'<worksheet xmlns="{main}"><sheetData>{"".join(xml_rows)}'
                                                f"</sheetData></worksheet>")
    sheet_list = "".join(f'<sheet name="{name}" sheetId="{n}" r:id="rId{n}"/>'
                         for n, name in enumerate(sheets, start=1))
    parts["xl/workbook.xml"] = f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>{sheet_list}</sheets></workbook>'
    parts["xl/_rels/workbook.xml.rels"] = (f'<Relationships xmlns="{pkg}">' + "".join(
        f'<Relationship Id="rId{n}" Type="{rel}/worksheet" Target="worksheets/sheet{n}.xml"/>'
        for n in range(1, len(sheets) + 1)) + "</Relationships>")
    from xml.sax.saxutils import escape
    parts["xl/sharedStrings.xml"] = (f'<sst xmlns="{main}">' + "".join(
        f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared) + "</sst>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_workbooks_read_in_parallel(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    header = ["user_id", "name", "age"]
    # Rows made up for the test.
    with open(f"{folder}/export_a.xlsx", "wb") as fh:
        fh.write(_xlsx({"users": [header, ["1", " Ann ", 27], ["2", None, "abc"]], "chats": [["x"]]}))
    with open(f"{folder}/export_b.xlsx", "wb") as fh:
        fh.write(_xlsx({"users": [header, ["3", "Олег", None], ["3", "Олег", None]]}))
    with open(f"{folder}/other.xlsx", "wb") as fh:
        fh.write(_xlsx({"reports": [["user_id"], ["9"]]}))
    df = read_workbooks(spark, folder, "users", ["user_id", "name", "age", "sex"])
    assert df.columns == ["source_file", "user_id", "name", "age", "sex"]
    assert bag(df.collect()) == bag([
        ("export_a.xlsx", "1", " Ann ", "27", None), ("export_a.xlsx", "2", None, "abc", None),
        ("export_b.xlsx", "3", "Олег", None, None), ("export_b.xlsx", "3", "Олег", None, None)])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in plan


def test_refresh_keeps_other_namespaces_and_drops_stale_tables(spark, sf001):
    habit = refresh.refresh_habit_results(spark, sf001)
    pers = refresh.refresh_pers_results(spark, sf001)
    assert {r.table_name for r in habit.collect()} == set(refresh.habit_results(spark, sf001))
    assert {r.table_name for r in pers.collect()} == set(refresh.pers_results(spark, sf001))
    tables = {t.name for t in spark.catalog.listTables("habit_data_aggregate")}
    assert tables == set(refresh.habit_results(spark, sf001))
    create_table_as(spark.range(3).toDF("x"), "habit_data_aggregate", "stale_table")
    first = bag(refresh.refresh_habit_results(spark, sf001).collect())
    assert "stale_table" not in {t.name for t in spark.catalog.listTables("habit_data_aggregate")}
    assert {t.name for t in spark.catalog.listTables("pers_data_aggregate")} == set(refresh.pers_results(spark, sf001))
    assert bag(refresh.refresh_habit_results(spark, sf001).collect()) == first
    stored = spark.table("habit_data_aggregate.habit_category_group_table")
    assert bag(stored.collect()) == bag(refresh.habit_results(spark, sf001)["habit_category_group_table"].collect())
    assert dict(stored.dtypes) == {"habit_category": "string", "count": "bigint"}


def test_refresh_namespace_summary_counts_stored_rows(spark):
    location = tempfile.mkdtemp(prefix="namespace-") + "/scratch_results.db"
    out = refresh_namespace(spark, "scratch_results", {"a": spark.range(5), "b": spark.range(2)}, location)
    assert bag(out.collect()) == bag([("scratch_results", "a", 5), ("scratch_results", "b", 2)])


def test_load_is_all_or_nothing(spark):
    from habitlake.operators.prepare import load_all_or_nothing
    from habitlake.plans.staging import clean_pers
    columns = schemas.USER_SHEET_COLUMNS
    # Sheet rows made up for the test; the second has a name over 20 characters.
    good = [["e1.xlsx", "1", "Ann", "25", "f", "@ann", "2024-01-01 10:00:00"] + [None] * (len(columns) - 7)]
    bad = good + [["e1.xlsx", "2", "N" * 21, "30", "m", "@n", None] + [None] * (len(columns) - 7)]
    target = tempfile.mkdtemp(prefix="operational-") + "/pers_data"
    assert not load_all_or_nothing(clean_pers(spark.createDataFrame(bad, schemas.USER_SHEET)), target)
    import os
    assert not os.path.exists(target)
    assert load_all_or_nothing(clean_pers(spark.createDataFrame(good, schemas.USER_SHEET)), target)
    assert [tuple(r) for r in spark.read.parquet(target).collect()] == [("1", "Ann", 25, "f", "@ann", "2024-01-01")]


def test_photo_objects_take_the_largest_size(spark):
    import datetime as dt

    from habitlake.operators.objects import largest_photos, latest_objects, photo_objects, update_summary
    ts = dt.datetime(2024, 5, 1)
    small = ("small", "s0", 90, 90, 10)
    big = ("big", "s1", 800, 600, 4)
    # Bot updates made up for the test: no photo, an empty photo list, and one photo in two sizes.
    updates = spark.createDataFrame(
        [(1, 1, 7, 7, ts, "hi", None, None), (2, 2, 7, 7, ts, None, None, []),
         (3, 3, 7, 7, ts, None, "look", [small, big]), (3, 3, 7, 7, ts, None, "look", [small, big])],
        schemas.PHOTO_MESSAGES)
    files = spark.createDataFrame([("big", ts, b"abcd"), ("big", ts + dt.timedelta(hours=1), b"abcd"),
                                   ("small", ts, b"x")], schemas.PHOTO_FILES)
    photos = largest_photos(update_summary(updates).distinct())
    objects = photo_objects(photos, files).withColumn("write_seq", F.lit(0))
    stored = [tuple(r) for r in latest_objects(objects).collect()]
    assert stored == [("test", "big.jpg", 4, bytearray(b"abcd"))]


def test_create_and_scan_declared_tables(spark):
    from habitlake.sources.catalog import create_namespace, create_table, scan_table
    create_namespace(spark, "operational_scratch", tempfile.mkdtemp(prefix="ops-") + "/operational_scratch.db")
    create_table(spark, "operational_scratch", "pers_data", schemas.PERS_DATA)
    assert scan_table(spark, "operational_scratch", "pers_data").schema == schemas.PERS_DATA
    assert scan_table(spark, "operational_scratch", "pers_data").count() == 0
    create_table(spark, "operational_scratch", "pers_data", schemas.PERS_DATA, replace=True)
    assert scan_table(spark, "operational_scratch", "pers_data").count() == 0


def test_load_into_a_catalog_table(spark):
    from habitlake.operators.prepare import load_all_or_nothing
    from habitlake.plans.staging import clean_habit
    from habitlake.sources.catalog import create_namespace, create_table, scan_table
    create_namespace(spark, "operational_load", tempfile.mkdtemp(prefix="load-") + "/operational_load.db")
    create_table(spark, "operational_load", "habit_data", schemas.HABIT_DATA, replace=True)
    columns = schemas.USER_SHEET_COLUMNS
    # A sheet row made up for the test, with single-quoted list text.
    row = {c: None for c in columns} | {"source_file": "e.xlsx", "user_id": "7", "habit_notification_day": "['Mon']"}
    sheet = spark.createDataFrame([[row[c] for c in columns]], schemas.USER_SHEET)
    assert load_all_or_nothing(clean_habit(sheet), table="operational_load.habit_data")
    loaded = scan_table(spark, "operational_load", "habit_data").collect()
    assert [(r.user_id, r.habit_notification_day, r.habit_week) for r in loaded] == [("7", '["Mon"]', "ND")]


def test_refresh_summaries_match_sql(spark, sf001):
    from tests.conftest import assert_same_bag, duck_rows
    for job, sql in [(refresh.refresh_habit_results, refresh.HABIT_RESULT_TABLE_SIZES_SQL),
                     (refresh.refresh_pers_results, refresh.PERS_RESULT_TABLE_SIZES_SQL),
                     (refresh.refresh_report_results, refresh.REPORT_RESULT_TABLE_SIZES_SQL),
                     (refresh.refresh_sql_results, refresh.SQL_RESULT_TABLE_SIZES_SQL)]:
        assert_same_bag(job(spark, sf001), duck_rows(sf001, sql))


def test_writing_jobs_on_odd_rows(spark, odd):
    from habitlake.plans import reports
    from tests.conftest import assert_same_bag, duck_rows
    table = spark.read.parquet(f"{odd}/reports_data.parquet")
    assert bag(reports.cluster_replica_by_user(spark, odd, rows_per_file=2000).collect()) == bag(table.collect())
    assert bag(refresh.live_status_counts(spark, odd).collect()) == bag(reports.status_agg(spark, odd).collect())
    assert_same_bag(refresh.refresh_report_results(spark, odd), duck_rows(odd, refresh.REPORT_RESULT_TABLE_SIZES_SQL))
    assert_same_bag(refresh.refresh_pers_results(spark, odd), duck_rows(odd, refresh.PERS_RESULT_TABLE_SIZES_SQL))
