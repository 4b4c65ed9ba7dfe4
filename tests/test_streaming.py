"""Streaming jobs over several micro-batches: same result as the batch job, and a restart on
the same checkpoint adds nothing."""

from __future__ import annotations

import datetime as dt
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from habitlake import schemas
from habitlake.plans import habit, refresh, reports
from habitlake.sources.tables import read_stream
from habitlake.streaming.live import read_live_result, start_live_result
from habitlake.streaming.taken import joined_runs, offset_runs
from tests.conftest import bag


@pytest.fixture(scope="module")
def feed_files(spark, sf001):
    """The change feed split into four files in broker-time order, then a fifth file that
    replays the first file's messages, as a consumer restart would."""
    folder = tempfile.mkdtemp(prefix="feed-files-")
    table = spark.read.parquet(f"{sf001}/change_feed.parquet")
    bounds = table.select(F.percentile_approx(F.unix_micros("msg_timestamp"), [0.25, 0.5, 0.75]).alias("q")).first().q
    edges = [None] + list(bounds) + [None]
    ts = F.unix_micros("msg_timestamp")
    for lo, hi in zip(edges, edges[1:]):
        part = table.where((ts > lo if lo is not None else F.lit(True)) & (ts <= hi if hi is not None else F.lit(True)))
        part.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)
    first = table.where(ts <= bounds[0])
    first.coalesce(1).write.mode("append").parquet(folder)
    return folder


def _stream(spark, folder):
    return read_stream(spark, folder, schemas.CHANGE_FEED, max_files_per_trigger=1)


def test_runs_of_offsets(spark):
    """Made-up offsets with gaps and across a block border."""
    offsets = [*range(0, 5), *range(7, 9), *range(32_760, 32_775)]
    messages = spark.createDataFrame([("t", p, n) for p in (0, 1) for n in offsets], "topic string, kafka_partition int, kafka_offset bigint")
    runs = joined_runs(offset_runs(messages))
    assert bag(runs.collect()) == bag([("t", p, *r) for p in (0, 1) for r in ((0, 4), (7, 8), (32_760, 32_774))])
    more = spark.createDataFrame([("t", 0, 5, 6), ("t", 1, 3, 40_000)], runs.schema)
    assert bag(joined_runs(runs.unionByName(more)).collect()) == bag([("t", 0, 0, 8), ("t", 0, 32_760, 32_774), ("t", 1, 0, 40_000)])


def test_live_status_counts_over_batches(spark, sf001):
    folder = tempfile.mkdtemp(prefix="reports-files-") + "/files"
    table = spark.read.parquet(f"{sf001}/reports_data.parquet")
    table.repartition(5).write.parquet(folder)
    work = tempfile.mkdtemp(prefix="live-")
    stream = read_stream(spark, folder, schemas.REPORTS_DATA, max_files_per_trigger=2)
    from habitlake.operators.aggregate import pivot_fixed
    result = pivot_fixed(stream, "user_id", "status", reports.REVIEW_STATUSES)
    for _ in range(2):
        start_live_result(result, f"{work}/result", f"{work}/cp", interval=None).awaitTermination()
        got = bag(read_live_result(spark, f"{work}/result").collect())
        assert got == bag(reports.status_agg(spark, sf001).collect())


def test_live_kind_pivot_equals_batch_pivot(spark, sf001):
    a = refresh.live_report_kind_pivot(spark, sf001)
    b = reports.report_pari_report_pivot_table(spark, sf001)
    assert a.columns == b.columns
    assert bag(a.collect()) == bag(b.collect())


def test_processing_time_triggers(spark, sf001):
    """The continuous forms run on a processing-time trigger; a short interval stands in
    for the two-minute one."""
    folder = tempfile.mkdtemp(prefix="reports-live-") + "/files"
    spark.read.parquet(f"{sf001}/reports_data.parquet").repartition(3).write.parquet(folder)
    work = tempfile.mkdtemp(prefix="triggered-")
    stream = read_stream(spark, folder, schemas.REPORTS_DATA)
    from habitlake.operators.aggregate import pivot_fixed
    live = start_live_result(pivot_fixed(stream, "user_id", "status", reports.REVIEW_STATUSES),
                             f"{work}/result", f"{work}/cp", interval="1 second")
    rebuilds = []
    from habitlake.streaming.live import start_periodic_rebuild
    rebuild = start_periodic_rebuild(read_stream(spark, folder, schemas.REPORTS_DATA),
                                     lambda: rebuilds.append(1), f"{work}/cp-rebuild", interval="1 second")
    try:
        live.processAllAvailable()
        rebuild.processAllAvailable()
    finally:
        live.stop()
        rebuild.stop()
    assert bag(read_live_result(spark, f"{work}/result").collect()) == bag(reports.status_agg(spark, sf001).collect())
    assert len(rebuilds) == 1


@pytest.mark.parametrize(("start", "batch"), [
    (refresh.start_live_status_counts, reports.status_agg),
    (refresh.start_live_habit_category_counts, habit.habit_category_agg),
    (refresh.start_live_report_kind_pivot, reports.report_pari_report_pivot_table)])
def test_scheduled_live_results(spark, sf001, start, batch):
    work = tempfile.mkdtemp(prefix="scheduled-")
    query = start(spark, sf001, f"{work}/result", f"{work}/cp", interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert bag(read_live_result(spark, f"{work}/result").collect()) == bag(batch(spark, sf001).collect())


def test_sql_refresh_watches_every_replica(spark, sf001, monkeypatch):
    folder, runs = tempfile.mkdtemp(prefix="replicas-"), []
    add = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet").limit(3).coalesce(1).write.mode("append").parquet(
        f"{folder}/{name}.parquet")
    names = ["reports_data", "pers_data", "habit_data"]
    for name in names:
        add(name)
    monkeypatch.setattr(refresh, "refresh_sql_results", lambda spark, tables: runs.append(tables))
    for name in [None, *names]:
        if name:
            add(name)
        refresh.start_sql_refresh(spark, folder, f"{folder}/cp", interval=None).awaitTermination()
    assert len(runs) == 4


def test_photo_store_over_batches_with_repolled_updates(spark, sf001):
    from habitlake.plans import photos
    messages = spark.read.parquet(f"{sf001}/photo_messages.parquet")
    folder = tempfile.mkdtemp(prefix="updates-") + "/files"
    for part in range(3):
        messages.where(F.pmod(F.col("update_id"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)
    # Updates polled again in a later batch.
    messages.where(F.pmod(F.col("update_id"), F.lit(3)) == 0).limit(40).coalesce(1).write.mode("append").parquet(folder)
    work = tempfile.mkdtemp(prefix="objects-")
    files = spark.read.parquet(f"{sf001}/photo_files.parquet")
    for _ in range(2):
        photos.start_store_photos(read_stream(spark, folder, schemas.PHOTO_MESSAGES, max_files_per_trigger=1),
                                  files, f"{work}/objects", f"{work}/cp").awaitTermination()
        got = bag(photos.read_objects(spark, f"{work}/objects").collect())
        assert got == bag(photos.store_photos(spark, sf001).collect())
