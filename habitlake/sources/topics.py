"""Message topics: publish records as JSON and read them back, over Kafka or files.

The transport is a parameter. With ``{"format": "kafka", ...options}`` records go
to a Kafka cluster (this needs the Spark Kafka connector on the classpath). With
``{"format": "files", "path": ...}`` a folder stands in for the broker: messages
are stored as Parquet in the change feed's own columns (topic, partition, offset,
value, broker time), one sub-folder per publish, so the same readers work in
batch and as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from habitlake import schemas
from habitlake.streaming.sinks import committed_versions

# Offsets of one file publish: bit 47 and up number the publish, the rest is
# monotonically_increasing_id (Spark partition in bits 33..46, row within it below).
_PUBLISH_SHIFT = 47
_MAX_WRITE_PARTITIONS = 1 << (_PUBLISH_SHIFT - 33)


def _file_messages(df: DataFrame, publish_no: int, partitions: int) -> DataFrame:
    """Assign topic partitions by key hash and offsets that follow ``position`` within each of them."""
    if partitions > _MAX_WRITE_PARTITIONS:
        raise ValueError(f"at most {_MAX_WRITE_PARTITIONS} topic partitions per publish")
    keyed = df.select("topic", "key", "value", "position",
                      F.pmod(F.xxhash64(F.coalesce(F.col("key"), F.lit(""))), F.lit(partitions))
                      .cast("int").alias("kafka_partition"))
    # One Spark partition per (topic, partition) group keeps each group's offsets increasing.
    laid_out = keyed.repartition(partitions, "kafka_partition").sortWithinPartitions("topic", "position")
    return laid_out.select(
        "topic", "kafka_partition",
        (F.lit(publish_no).cast("bigint") * F.lit(1 << _PUBLISH_SHIFT) + F.monotonically_increasing_id())
        .alias("kafka_offset"),
        F.col("value").alias("msg_value"), F.current_timestamp().alias("msg_timestamp"))


def write_topic(df: DataFrame, sink: dict[str, str], partitions: int | None = None) -> None:
    """Publish rows with columns ``topic``, ``key`` and ``value`` (JSON text).

    With a column ``position``, the messages of a key are published in its order. Files get
    ``partitions`` topic partitions, by default as many as the session's shuffles.
    """
    ordered = "position" in df.columns
    df = df if ordered else df.withColumn("position", F.lit(0))
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    options = dict(sink)
    fmt = options.pop("format")
    if fmt == "kafka":
        # One task sends all messages of a key, so the broker receives them in order.
        sent = df.repartition("key").sortWithinPartitions("position") if ordered else df
        (sent.select("topic", F.col("key").cast("string"), F.col("value").cast("string"))
         .write.format("kafka").options(**options).save())
    elif fmt == "files":
        path = options["path"]
        done = committed_versions(df.sparkSession, path, "publish=")
        publish_no = done[-1] + 1 if done else 0
        _file_messages(df, publish_no, partitions).write.mode("overwrite").parquet(f"{path}/publish={publish_no}")
    else:
        raise ValueError(f"unknown topic sink format {fmt!r}")


def start_publishing(df: DataFrame, sink: dict[str, str], checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Publish a stream of ``topic``, ``key``, ``value`` rows continuously.

    To Kafka this is the connector's streaming sink; to files each micro-batch is one
    publish (a replayed batch republishes, as a producer retry would).
    """
    options = dict(sink)
    trigger = trigger or {"availableNow": True}
    if options.get("format") == "kafka":
        options.pop("format")
        writer = (df.select("topic", F.col("key").cast("string"), F.col("value").cast("string"))
                  .writeStream.format("kafka").options(**options))
    else:
        writer = df.writeStream.foreachBatch(lambda batch, batch_id: write_topic(batch, sink))
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_topic(spark: SparkSession, source: dict[str, str], topic: str | None = None,
               stream: bool = False) -> DataFrame:
    """Read published messages in the change feed's columns, as a batch or a stream."""
    options = dict(source)
    fmt = options.pop("format")
    if fmt == "kafka":
        if topic:
            options.setdefault("subscribe", topic)
        reader = spark.readStream if stream else spark.read
        raw = reader.format("kafka").options(**options).load()
        return raw.select(F.col("topic"), F.col("partition").alias("kafka_partition"),
                          F.col("offset").alias("kafka_offset"), F.col("value").cast("string").alias("msg_value"),
                          F.col("timestamp").alias("msg_timestamp"))
    if fmt == "files":
        reader = spark.readStream if stream else spark.read
        feed = reader.schema(schemas.CHANGE_FEED).parquet(options["path"]).select(*schemas.CHANGE_FEED.fieldNames())
        return feed.where(F.col("topic") == topic) if topic else feed
    raise ValueError(f"unknown topic source format {fmt!r}")
