"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


# Settings for runs over very large tables.  Shuffle partitions start high and
# adaptive execution coalesces them to about the advisory size; skewed join
# partitions are split; the state of streaming aggregations lives in RocksDB.
LARGE_RUN_SETTINGS: dict[str, str] = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "128",  # long lists must not fill the memory
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "backoffice",
                  shuffle_partitions: int | None = None, large: bool = False) -> SparkSession:
    """Return a session tuned for these jobs.

    Adaptive execution stays on so that join strategies, skewed partitions and
    partition counts are revised from runtime statistics; timestamps are read
    without a zone, and the session zone is pinned to UTC so that no
    conversion can shift them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.parquet.inferTimestampNTZ.enabled", "true")
               # collect_set partial aggregates stay hash-based for many groups per task
               .config("spark.sql.objectHashAggregate.sortBased.fallbackThreshold", "100000"))
    if large:
        for key, value in LARGE_RUN_SETTINGS.items():
            builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for job outputs under the cluster's shared checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is visible to every executor,
    so written tables and checkpoints survive the loss of any one machine.  A
    local session without that setting gets a fresh temporary folder; a
    cluster session without it is an error, since a machine-local folder would
    not be shared.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="backoffice-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    path = base.rstrip("/")
    for part in parts:
        path = f"{path}/{part}"
    return path


def new_run_id() -> str:
    """A unique name for one run's output folders."""
    return uuid.uuid4().hex[:12]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``checkpoint()`` has a shared folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark, "checkpoints"))
    return spark.sparkContext.getCheckpointDir()


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python file APIs can use the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
