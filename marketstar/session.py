"""Session settings the jobs rely on.

Lineage is cut with ``DataFrame.checkpoint()``, which writes to the shared
folder the cluster names in ``spark.checkpoint.dir``.  The jobs read that
setting from the session and only fill it in when it is unset (local runs and
tests), under the session's warehouse folder.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings recommended for the jobs: adaptive execution re-plans joins at run
# time (broadcast only when the measured side is small), splits skewed join
# partitions and coalesces small shuffle partitions; streaming state (the
# order ids already counted) lives in RocksDB on each executor's disk rather
# than in its heap, since it grows with the number of orders.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Shuffle partitions are sized by adaptive execution toward 256 MB each,
    # and scans read splits of the same size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one under the warehouse folder if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or os.path.join(
        spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse"), "_checkpoints"
    )
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def default_store(spark: SparkSession) -> str:
    """Warehouse location: ``spark.marketstar.store`` if set, else a folder
    inside the session's SQL warehouse folder."""
    configured = spark.conf.get("spark.marketstar.store", None)
    if configured:
        return configured
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse"), "marketstar")


def build_session(master: str | None = None, app_name: str = "marketstar", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
