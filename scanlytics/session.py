"""Spark session settings the jobs are tuned for, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on.  Adaptive execution re-plans joins from runtime
# sizes: a side is broadcast only when its measured size is under the
# threshold, otherwise the join stays a sort-merge join, and skewed
# partitions are split.
#
# Shuffle sizing: every shuffle starts from 16,384 partitions (about two per
# core on a 1,000-executor cluster) and adaptive execution coalesces small
# ones toward 256 MB, so small shuffles shrink to a handful of tasks while
# large ones keep their parallelism; skewed join partitions are split.
# Raise the starting count for shuffles far above a few terabytes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "16384",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "scanlytics", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It comes from ``spark.checkpoint.dir`` (or a checkpoint folder already set
    on the context).  Only a local-mode session, where every task runs on
    this machine, may fall back to a fresh temporary folder; a cluster
    session without the setting is an error.
    """
    sc = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        value = tempfile.mkdtemp(prefix="scanlytics-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", value)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's stored tables under the shared checkpoint folder.

    Jobs given only a warehouse folder start from an empty table each run, so
    a table filled from another warehouse (or by other code) is never merged
    into; callers that keep a table across runs pass its path.
    """
    return f"{checkpoint_dir(spark)}/scanlytics/{name}/{uuid.uuid4().hex}"
