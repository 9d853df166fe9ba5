"""Where streams keep their sink and checkpoint, and how batch-keyed sinks are read.

A stream's folders are named after the job and a tag of its source location, so
restarting the same job on the same source resumes it, while another source
gets its own state. Both folders live under the warehouse root, on shared
storage, so a restart on any machine finds them.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import source_tag, warehouse_root


@dataclass(frozen=True)
class StreamPaths:
    data: str
    checkpoint: str


def stream_paths(spark: SparkSession, name: str, source: str, root: str | None = None) -> StreamPaths:
    base = os.path.join(root or warehouse_root(spark), "streams", f"{name}-{source_tag(source)}")
    return StreamPaths(os.path.join(base, "data"), os.path.join(base, "checkpoint"))


def _finished(data: str) -> str:
    return f"{data.rstrip('/')}_finished"


def write_batch(batch: DataFrame, data: str, batch_id: int) -> None:
    """Write one attempt at micro-batch ``batch_id`` to a folder of its own, then record that it is complete.

    A micro-batch replayed after a restart writes a new attempt; attempts of one
    batch hold the same rows. Readers use recorded attempts only, so what a
    stopped attempt left behind is never read.
    """
    # A leading letter keeps partition discovery from reading the id as a number.
    attempt = f"a{uuid.uuid4().hex}"
    batch.write.mode("errorifexists").parquet(os.path.join(data, f"batch_id={batch_id}", f"attempt={attempt}"))
    (batch.sparkSession.createDataFrame([(batch_id, attempt)], "batch_id bigint, attempt string")
     .coalesce(1).write.mode("append").parquet(_finished(data)))


def finished_attempts(spark: SparkSession, data: str) -> DataFrame:
    """One complete attempt per micro-batch: batch_id, attempt."""
    return spark.read.parquet(_finished(data)).groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def latest_batch(spark: SparkSession, data: str) -> DataFrame:
    """Rows of a complete attempt of the highest batch of a snapshot sink; reads that batch's folder only."""
    top = finished_attempts(spark, data).orderBy(F.desc("batch_id")).first()
    rows = spark.read.parquet(os.path.join(data, f"batch_id={top['batch_id']}", f"attempt={top['attempt']}"))
    return rows.withColumn("batch_id", F.lit(top["batch_id"]))


def start_with_state_partitions(spark: SparkSession, writer, partitions: int | None):
    """Start a streaming query whose state gets ``partitions`` partitions on its first run.

    The count of state partitions is fixed in the checkpoint when a stateful
    query first starts; later restarts keep it. ``None`` uses the session's
    ``spark.sql.shuffle.partitions``. The session setting is restored at once:
    the query takes its own copy of the settings when it starts.
    """
    if partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    saved = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, saved)
