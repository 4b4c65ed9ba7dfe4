"""Streams that take every message once, with a record of the offsets taken.

The record holds runs of consecutive offsets, so its size follows the gaps in a topic and
not its messages. It lies beside the result, not in a stream's checkpoint: a stream that
starts anew on an existing result goes on where the record ends.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from habitlake.operators.changes import KEY
from habitlake.streaming.sinks import newest_version

TAKEN = "_taken"  # the record, below a result; Spark skips '_' folders
PLACE = ["topic", "kafka_partition"]
BLOCK_BITS = 15  # offsets are compared in blocks of 32,768, so a busy partition is spread over tasks


def offset_runs(messages: DataFrame) -> DataFrame:
    """Runs of consecutive offsets, ``first`` to ``last``, of messages that differ in their key; none crosses a block."""
    block = F.shiftright("kafka_offset", BLOCK_BITS)
    place = F.row_number().over(Window.partitionBy(*PLACE, "block").orderBy("kafka_offset"))
    return (messages.select(*KEY, block.alias("block")).withColumn("run", F.col("kafka_offset") - place)
            .groupBy(*PLACE, "block", "run").agg(F.min("kafka_offset").alias("first"), F.max("kafka_offset").alias("last"))
            .select(*PLACE, "first", "last"))


def joined_runs(runs: DataFrame) -> DataFrame:
    """The same offsets in as few runs as possible."""
    order = Window.partitionBy(*PLACE).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("first") <= reached + 1, 0).otherwise(1)
    return (runs.withColumn("apart", apart).withColumn("run", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*PLACE, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run"))


def unseen_messages(batch: DataFrame, taken: DataFrame | None) -> DataFrame:
    """The messages of ``batch`` whose offsets are in no run of ``taken``, each once."""
    fresh = batch.dropDuplicates(KEY)
    if taken is None:
        return fresh
    block = lambda c: F.shiftright(c, BLOCK_BITS)
    # Only what the batch spans is cut into blocks.
    spans = batch.groupBy(*PLACE).agg(F.min("kafka_offset").alias("low"), F.max("kafka_offset").alias("high"))
    near = (taken.join(spans, PLACE).select(*PLACE, F.greatest("first", "low").alias("first"), F.least("last", "high").alias("last"))
            .where("first <= last").withColumn("block", F.explode(F.sequence(block("first"), block("last"))))
            .groupBy(*PLACE, "block").agg(F.collect_list(F.struct("first", "last")).alias("runs")))
    seen = F.exists("runs", lambda run: F.col("kafka_offset").between(run["first"], run["last"]))
    return (fresh.withColumn("block", block("kafka_offset")).join(near, [*PLACE, "block"], "left")
            .where(~F.coalesce(seen, F.lit(False))).select(*batch.columns))


def start_taking(messages: DataFrame, result_path: str, checkpoint: str, write: Callable[[DataFrame, int], None],
                 trigger: dict | None = None) -> StreamingQuery:
    """Give ``write`` the messages that no earlier batch of the result held, however late, and a number for the batch.

    ``write`` must replace what it wrote under the same number. The offsets are recorded after
    it: a batch that failed before is written again under its number, one that failed
    later finds all its messages taken. One stream at a time may write a result.
    """
    record = f"{result_path}/{TAKEN}"

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = newest_version(spark, record)
        taken = None if newest is None else spark.read.parquet(f"{record}/version={newest}")
        number = 0 if newest is None else newest + 1
        batch.persist()
        fresh = unseen_messages(batch, taken).persist()
        write(fresh, number)
        runs = offset_runs(fresh)
        joined_runs(runs if taken is None else taken.unionByName(runs)).write.mode("overwrite").parquet(f"{record}/version={number}")
        fresh.unpersist()
        batch.unpersist()

    writer = messages.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
