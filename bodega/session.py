"""Session settings and shared-storage locations.

The settings favour large inputs: adaptive execution re-plans joins and
coalesces small shuffle partitions at run time, and its skew-join handling
splits a hot key's partition (one distribution center may carry a third of
all purchase rows) instead of sending it to a single task.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "bodega",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and streaming state.

    Uses the cluster's ``spark.checkpoint.dir``.  Only when the session names
    none (a local run) is a folder under the warehouse directory used, and the
    session is pointed at it so ``DataFrame.checkpoint`` works too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")
    return spark.sparkContext.getCheckpointDir()


def stream_location(spark: SparkSession, job: str, source: str) -> str:
    """Durable folder for one streaming job over one source.

    Keyed by the source path so that two sources never share progress or
    sink files, while a rerun over the same source resumes where it stopped.
    """
    place = source if "://" in source else os.path.abspath(source.removeprefix("file:"))
    digest = hashlib.sha1(place.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/streams/{job}-{digest}"
