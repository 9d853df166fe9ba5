"""Session settings the library relies on, and where it keeps durable state.

The library never invents a storage location. Lineage is cut with
``DataFrame.checkpoint`` into the folder the cluster names in
``spark.checkpoint.dir``; warehouse tables and stream state live under the
session's warehouse directory (or ``spark.strata.warehouse`` when set). Both are
shared storage on a cluster, so a lost executor never loses committed work.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.strata.warehouse"
BROADCAST_ROWS_CONF = "spark.strata.broadcastMaxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000
TASK_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
#: Shuffled data per task, compressed. Keys in order compress so well that a task may need over 100 times as much memory.
TASK_SIZE = "2m"

# Settings a caller should have for the warehouse jobs: adaptive execution
# (runtime join selection, partition coalescing, skew-join splitting), UTC, and
# RocksDB for streaming state, which keeps large per-customer state off the heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "strata",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (for local runs and examples)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def limit_task_size(spark: SparkSession) -> SparkSession:
    """``spark``, set to give a task no more than about TASK_SIZE of a shuffle unless it has a size of its own.

    Adaptive execution otherwise merges partitions up to 64 MB of compressed data, which can be gigabytes in a
    task's memory.
    """
    if spark.conf.get(TASK_SIZE_CONF, None) is None:
        spark.conf.set(TASK_SIZE_CONF, TASK_SIZE)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session.

    It is the one that ``spark.checkpoint.dir`` names; where that is unset, a folder under the warehouse.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None)
                            or os.path.join(warehouse_root(spark), "_checkpoints"))
    return sc.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the warehouse layers and stream state."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "strata")


def broadcast_row_limit(spark: SparkSession) -> int:
    """Largest row count a lookup side may have to be broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def source_tag(source: str) -> str:
    """A short stable tag for a source location, used to keep per-source state apart."""
    location = source if "://" in source or source.startswith("file:") else os.path.abspath(source)
    return hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]
