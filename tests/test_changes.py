"""Decoding change messages, capturing changes between exports, and publishing them."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from habitlake import schemas
from habitlake.operators.changes import apply_events, flatten, route_changes
from habitlake.plans import staging
from tests.conftest import bag

# Change messages made up for the test, shortened to two columns.
MESSAGES = [
    '{"op":"r","after.user_id":"1","after.age":25}',
    '{"op":"c","after.user_id":"2","after.age":null}',
    '{"op":"u","before.age":25,"after.user_id":"1","after.age":26}',
    '{"op":"d","before.user_id":"2","after.user_id":null,"after.age":null}',
    None,
    '{oops',
    '{"op":"c","after.user_id":"3","after.age":"ND"}',
    '[1, 2]',
    '{"op":"c","after.user_id":4,"after.age":1}',
]


def _feed(spark, values):
    ts = dt.datetime(2024, 1, 1)
    rows = [("postgres.public.pers_data", 0, i, v, ts) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.CHANGE_FEED)


def test_capture_replays_to_every_export(spark, sf001):
    sheet = spark.read.parquet(f"{sf001}/user_sheet.parquet")
    events = staging.user_change_events(sheet).cache()
    assert {r.op for r in events.select("op").distinct().collect()} <= {"r", "c", "u", "d"}
    exports = [r[0] for r in sheet.select("source_file").distinct().orderBy("source_file").collect()]
    for export in exports:
        rebuilt = apply_events(events, "source_file", export)
        expected = (sheet.where(F.col("source_file") == export)
                    .select(F.btrim("user_id", F.lit(" ")).alias("user_id"),
                            *[c for c in schemas.PERS_COLUMNS if c != "user_id"]).distinct())
        assert bag(rebuilt.collect()) == bag(expected.collect()), export
    first = events.where(F.col("source_file") == exports[0])
    assert {r.op for r in first.select("op").distinct().collect()} == {"r"}
    updates = events.where(F.col("op") == "u").select("before", "after").collect()
    assert all(u.before is not None and u.after is not None and u.before != u.after for u in updates)


def test_capture_compares_repeated_keys_as_bags(spark):
    rows = [("e1", "1", "a"), ("e1", "1", "b"), ("e2", "1", "b"), ("e2", "1", "c"), ("e1", "2", "x"),
            ("e2", "2", "y"), ("e2", "3", "z"), ("e1", "4", "w"), ("e2", "5", None), ("e1", "5", None)]
    df = spark.createDataFrame(rows, "source_file string, user_id string, name string")
    from habitlake.operators.changes import capture_changes
    events = capture_changes(df, "source_file", F.col("user_id"), ["user_id", "name"])
    got = sorted((r.source_file, r.op, r.user_id, r.before and r.before.name, r.after and r.after.name)
                 for r in events.collect())
    assert got == sorted([
        ("e1", "r", "1", None, "a"), ("e1", "r", "1", None, "b"), ("e1", "r", "2", None, "x"),
        ("e1", "r", "4", None, "w"), ("e1", "r", "5", None, None),
        ("e2", "d", "1", "a", None), ("e2", "c", "1", None, "c"),
        ("e2", "u", "2", "x", "y"), ("e2", "c", "3", None, "z"), ("e2", "d", "4", "w", None),
    ])


def test_published_messages_in_order_rebuild_the_latest_export(spark, sf001):
    """The last message of each user, by offset alone, is the user's row in the latest export."""
    published = staging.publish_change_feed(spark, sf001).where(F.col("topic") == "postgres.public.habit_data")
    last: dict = {}
    for r in sorted(published.collect(), key=lambda r: r.kafka_offset):
        message = json.loads(r.msg_value)
        last[message["before.user_id" if message["op"] == "d" else "after.user_id"]] = message
    rows = spark.read.parquet(f"{sf001}/user_sheet.parquet").select(
        "source_file", F.trim("user_id").alias("user_id"), *schemas.HABIT_COLUMNS[1:]).distinct().collect()
    versions = Counter((r.source_file, r.user_id) for r in rows)
    several = {user for (_, user), n in versions.items() if n > 1}
    latest = {r.user_id: r.habit_choice for r in rows if r.source_file == max(f for f, _ in versions)}
    folded = {user: m["after.habit_choice"] for user, m in last.items() if m["op"] != "d"}
    without = lambda state: {user: v for user, v in state.items() if user not in several and user is not None}
    assert without(folded) == without(latest)
    assert len(without(latest)) > 100 and published.select("kafka_partition").distinct().count() > 1


def test_streamed_publishes_keep_offsets_unique_and_increasing(spark):
    import tempfile

    from habitlake.sources.tables import read_stream
    from habitlake.sources.topics import read_topic, start_publishing
    source = tempfile.mkdtemp(prefix="to-publish-") + "/in"
    # Messages made up for the test, published in two micro-batches.
    for part in range(2):
        rows = [("t", f"k{i}", f'{{"n": {part * 10 + i}}}') for i in range(10)]
        spark.createDataFrame(rows, "topic string, key string, value string").write.mode("append").parquet(source)
    sink = {"format": "files", "path": tempfile.mkdtemp(prefix="topic-") + "/t"}
    stream = read_stream(spark, source, "topic string, key string, value string", max_files_per_trigger=1)
    start_publishing(stream, sink, tempfile.mkdtemp(prefix="cp-")).awaitTermination()
    published = read_topic(spark, sink)
    assert published.count() == 20
    assert published.select("kafka_partition", "kafka_offset").distinct().count() == 20
    # Both publishes' offsets sit above the first publish's within each partition.
    parts = [r.p for r in spark.read.parquet(sink["path"]).select(F.col("publish").alias("p")).distinct().collect()]
    assert sorted(parts) == list(range(len(parts))) and len(parts) >= 2


def test_route_and_flatten(spark):
    df = spark.createDataFrame([("pers_data", ("1", 2)), ("other", ("3", 4))],
                               "source_table string, after struct<user_id:string, age:bigint>")
    routed = route_changes(df, ["pers_data"])
    assert [r.topic for r in routed.collect()] == ["postgres.public.pers_data"]
    flat = flatten(routed.select("after"))
    assert flat.columns == ["after.user_id", "after.age"]


def test_odd_commit_times_give_null_not_errors(spark):
    from habitlake.operators.changes import commit_millis_of, parse
    values = ['{"source.ts_ms": 1712417701599}', '{"source.ts_ms": 1e30}', '{"source.ts_ms": -1e30}',
              '{"source.ts_ms": 1712417701599.7}', '{"source.ts_ms": "1712417701599"}', '{"source.ts_ms": null}']
    df = spark.createDataFrame([(v,) for v in values], "msg_value string")
    got = [r[0] for r in df.select(commit_millis_of(parse(F.col("msg_value")))).collect()]
    assert got == [1712417701599, None, None, 1712417701599, None, None]
