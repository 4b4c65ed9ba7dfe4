"""Helpers without a data set: JDBC schema options, working folders, clustered layout edge cases."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from habitlake import schemas
from habitlake.operators.layout import read_clustered, with_clusters, write_clustered
from habitlake.session import run_dir, shared_dir
from habitlake.sources.jdbc import column_types, custom_schema
from tests.conftest import bag


def test_jdbc_schema_options():
    assert custom_schema(schemas.PERS_DATA) == (
        "user_id STRING, name STRING, age BIGINT, sex STRING, username STRING, date_registration STRING")
    result = T.StructType([T.StructField("user_id", T.StringType(), False),
                           T.StructField("note", T.StringType(), True),
                           T.StructField("total", T.LongType(), True)])
    assert column_types(result) == "user_id TEXT, total BIGINT"


def test_run_folders_sit_below_the_shared_folder(spark):
    base = shared_dir(spark)
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first.startswith(base) and second.startswith(base) and first != second


def test_clusters_with_null_keys_and_two_hot_keys(spark):
    # Rows made up for the test: two hot keys among ordinary ones, and NULL keys.
    rows = ([("h1", i) for i in range(60)] + [("m", i) for i in range(3)] + [("h2", i) for i in range(45)]
            + [(None, i) for i in range(4)] + [(f"k{i:02d}", i) for i in range(30)])
    df = spark.createDataFrame(rows, "user_id string, n int")
    clustered, parts = with_clusters(df, "user_id", rows_per_file=20)
    hot = {r.user_id: r.cluster for r in clustered.where(F.col("user_id").isin("h1", "h2"))
           .select("user_id", "cluster").distinct().collect()}
    assert hot["h1"] % 2 == 1 and hot["h2"] % 2 == 1 and hot["h1"] != hot["h2"]
    assert parts >= 3 + 3
    path = tempfile.mkdtemp(prefix="clusters-") + "/t"
    write_clustered(df, path, "user_id", rows_per_file=20)
    back = read_clustered(spark, path)
    assert bag(back.collect()) == bag(df.collect())
    files = [r[0] for r in back.select(F.input_file_name()).distinct().collect()]
    h1_files = [f for f in files
                if {r[0] for r in spark.read.parquet(f).select("user_id").distinct().collect()} == {"h1"}]
    assert len(h1_files) >= 2


def test_command_line_runner_writes_a_job_result(spark, sf001):
    from habitlake.__main__ import main
    from habitlake.plans import reports
    out = tempfile.mkdtemp(prefix="cli-") + "/kinds"
    main(["reports.kind_status_matrix", "--tables", sf001, "--out", out])
    assert bag(spark.read.parquet(out).collect()) == bag(reports.kind_status_matrix(spark, sf001).collect())


def test_apply_defaults_sets_runtime_settings(spark):
    from habitlake.session import apply_defaults
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Moscow")
        apply_defaults(spark)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_ordered_preview_repeats(spark):
    from habitlake.operators.aggregate import preview
    df = spark.range(100).withColumn("k", F.col("id") % 7)
    first = [tuple(r) for r in preview(df, 10, order_by=["k", "id"]).collect()]
    assert first == [tuple(r) for r in preview(df, 10, order_by=["k", "id"]).collect()]
    assert len(first) == 10 and all(k == 0 for _, k in first)
