"""Session set-up and the shared working folder for jobs that write.

Jobs that store tables, checkpoints or staging files put them below the folder
the cluster names in ``spark.checkpoint.dir``. Only a local session with no such
setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of this library runs with: adaptive execution
# (coalesces small shuffles, splits skewed join partitions at run time), UTC
# for all date and hour boundaries, and RocksDB for streaming state so that
# per-user and per-message state can outgrow executor memory.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let Spark delete the reliable checkpoints it wrote (graph rounds, pivot counts)
    # once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "habitlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Apply the SQL settings above to an existing session where they are runtime-settable."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql.") and not key.startswith("spark.sql.streaming.stateStore"):
            spark.conf.set(key, value)
    # Core settings such as the checkpoint cleaner only take effect when the session starts.
    # The state store provider can only change before the first streaming query.
    try:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                       DEFAULT_CONF["spark.sql.streaming.stateStore.providerClass"])
    except Exception:
        pass


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, or a private one on a local session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    local = tempfile.mkdtemp(prefix="habitlake-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/habitlake-runs/{job}-{uuid.uuid4().hex[:12]}"
