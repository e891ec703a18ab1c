"""Spark session settings shared by every job.

The jobs rely on adaptive query execution: it coalesces small shuffle
partitions, splits skewed join partitions and turns a sort-merge join into a
broadcast join only when the measured size of a side is below the broadcast
threshold.  Nothing in the library hard-codes a broadcast of a side whose size
grows with the data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # streaming dedup state is keyed by event id; RocksDB keeps it on local disk
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "quarry",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their lineage cuts, streaming checkpoints and intermediate
    tables there, so they survive the loss of an executor.  The setting must
    name storage that every executor can reach; it is never replaced by a
    machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
