"""Results kept up to date from replicas read as streams.

Each job is a streaming aggregation whose complete result is stored as a new version on
every trigger (every two minutes by default). Readers take the newest version that was
written completely, so they never meet a missing or partial result. Aggregation state is one
row per group in the RocksDB state store; the checkpoint makes a restart resume
without counting any file twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from habitlake.streaming.sinks import committed_versions

REFRESH_INTERVAL = "2 minutes"


def start_live_result(result: DataFrame, result_path: str, checkpoint: str,
                      interval: str | None = REFRESH_INTERVAL,
                      finish: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Run a streaming aggregation and replace the result below ``result_path`` on every trigger.

    ``finish`` turns the complete aggregate into the stored shape (for example a
    pivot, which a stream cannot compute itself). ``interval=None`` processes what
    is available now and stops. ``read_live_result`` reads the result; versions it has
    left behind stay until the table's retention policy removes them.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        done = committed_versions(batch.sparkSession, result_path)
        version = done[-1] + 1 if done else 0
        (finish(batch) if finish else batch).write.mode("overwrite").parquet(f"{result_path}/version={version}")

    writer = result.writeStream.outputMode("complete").foreachBatch(sink).option("checkpointLocation", checkpoint)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start()


def read_live_result(spark: SparkSession, result_path: str) -> DataFrame:
    """The newest complete result below ``result_path``."""
    newest = committed_versions(spark, result_path)[-1]
    return spark.read.parquet(f"{result_path}/version={newest}")


def start_periodic_rebuild(changes: DataFrame, rebuild: Callable[[], object], checkpoint: str,
                           interval: str | None = REFRESH_INTERVAL) -> StreamingQuery:
    """Rebuild results from whole tables whenever new replica files arrived, at most once per interval.

    A processing-time trigger fires on schedule and never replays triggers missed
    while a rebuild ran long; an interval without new files runs nothing.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        rebuild()

    writer = changes.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start()
