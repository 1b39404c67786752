"""Spark session and its shared folders."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(app_name: str = "ordermart", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  partition_bytes: str = "128MB") -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    Adaptive execution coalesces small shuffle partitions toward ``partition_bytes``,
    turns joins whose side proves small at run time into broadcast joins, and splits
    skewed join partitions (one seller may sell a tenth of all items). On a large
    cluster set ``shuffle_partitions`` generously (a few times the executor cores):
    adaptive execution merges the excess, while too few partitions would spill.
    Parquet splits are read at ``partition_bytes`` as well.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", partition_bytes)
        .config("spark.sql.files.maxPartitionBytes", partition_bytes)
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Streaming state (seen rows, join buffers, running counts) grows with the
        # feeds; RocksDB keeps it on local disk instead of executor memory.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and other data that one application needs.

    It is the session's checkpoint directory (``spark.checkpoint.dir``). Only a local
    session without one gets a fresh temporary folder; a cluster session without one
    is an error, since executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordermart-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder on shared storage for this job"
    )


def store_dir(spark: SparkSession) -> str:
    """The folder of what outlives an application: stored tables and stream progress.

    It is the session's warehouse folder (``spark.sql.warehouse.dir``), the same in every
    application and apart from the checkpoints, which may be cleaned up at any time.
    """
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
