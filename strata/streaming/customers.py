"""Streaming upsert of the newest version of every customer.

The CRM customer feed is read as a stream and reduced, per ``cst_id``, to its
preferred version with a streaming ``min_by`` aggregate: the aggregation state
holds one row per customer, so an older version arriving later can never
replace a newer one. In update mode each micro-batch emits only the customers
whose survivor changed; they are cleansed and written to a folder named after
the batch id (a replayed batch writes another attempt with the same rows).
Reading the sink takes, per customer, the row of the highest batch id, again
with an aggregate, so the result is the upserted table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dedup import keep_first
from strata.plans.silver import cleanse_customers, latest_customers
from strata.schemas import BRONZE
from strata.sources.feeds import feed_glob
from strata.streaming.state import (
    StreamPaths,
    finished_attempts,
    start_with_state_partitions,
    stream_paths,
    write_batch,
)


def read_customer_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(BRONZE["crm_cust_info"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_glob(source_dir, "crm_cust_info"))


def latest_versions(customers: DataFrame) -> DataFrame:
    """Preferred raw version per non-NULL id; valid on batch and streaming input."""
    return latest_customers(customers)


def read_upserted(spark: SparkSession, data: str) -> DataFrame:
    """The upserted table: per customer, the row written by the highest batch."""
    log = spark.read.parquet(data).join(F.broadcast(finished_attempts(spark, data)), ["batch_id", "attempt"], "left_semi")
    newest = keep_first(log, ["cst_id"], [-F.col("batch_id"), F.col("attempt")])
    return newest.drop("batch_id", "attempt")


def stream_latest_customers(spark: SparkSession, source_dir: str,
                            paths: StreamPaths | None = None,
                            state_partitions: int | None = None) -> DataFrame:
    """Run the upsert stream over all available input, then return the upserted table.

    The state holds one row per customer, so it grows with the customer
    master; ``state_partitions`` (fixed at the first run) defaults to the
    session's shuffle partitions.
    """
    paths = paths or stream_paths(spark, "customers_latest", source_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(cleanse_customers(batch), paths.data, batch_id)

    writer = (latest_versions(read_customer_stream(spark, source_dir))
              .writeStream.outputMode("update")
              .foreachBatch(upsert)
              .option("checkpointLocation", paths.checkpoint)
              .trigger(availableNow=True))
    query = start_with_state_partitions(spark, writer, state_partitions)
    query.awaitTermination()
    return read_upserted(spark, paths.data)


# Reference SQL (DuckDB): the upserted sink equals silver customers without the load stamp.
def _stream_sql() -> str:
    from strata.plans.silver import SILVER_CTES
    from strata.plans.sqltext import with_ctes
    return with_ctes({"silver_customers": SILVER_CTES["silver_customers"]}, """
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
FROM silver_customers""")


CUSTOMER_LATEST_STREAM_SQL = _stream_sql()
