"""Streaming versions of the sales load.

``stream_cleansed_sales`` applies the silver sales cleansing to the feed read as
a stream and appends to a Parquet file sink. The file sink commits each
micro-batch in its own log next to the data, and the query's checkpoint
records which input files were consumed, so a stop at any point followed by a
restart neither loses nor repeats a line.

``stream_monthly_revenue`` keeps running revenue and line counts per order month
in the aggregation state (no watermark, so a late line still counts in its own
month). Each micro-batch writes the complete, small per-month table to a folder
named after its batch id; a replayed batch writes another attempt with the
same rows, and the sink's current contents are one attempt of the highest
batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.silver import cleanse_sales
from strata.schemas import BRONZE
from strata.sources.feeds import feed_glob
from strata.streaming.state import (
    StreamPaths,
    latest_batch,
    start_with_state_partitions,
    stream_paths,
    write_batch,
)


def read_sales_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The sales feed as a streaming DataFrame; a micro-batch takes all new files unless ``files_per_batch`` limits it."""
    reader = spark.readStream.schema(BRONZE["crm_sales_details"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_glob(source_dir, "crm_sales_details"))


def stream_cleansed_sales(spark: SparkSession, source_dir: str,
                          paths: StreamPaths | None = None) -> DataFrame:
    """Run the cleansing stream over all available input, then return the sink's rows."""
    paths = paths or stream_paths(spark, "sales_cleansed", source_dir)
    query = (cleanse_sales(read_sales_stream(spark, source_dir))
             .writeStream.format("parquet")
             .option("path", paths.data)
             .option("checkpointLocation", paths.checkpoint)
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return spark.read.parquet(paths.data)


def monthly_totals(cleansed: DataFrame) -> DataFrame:
    """Revenue (64-bit) and line count per order month; NULL dates form the NULL month."""
    return (cleansed.groupBy(F.date_format("sls_order_dt", "yyyy-MM").alias("month"))
            .agg(F.sum(F.col("sls_sales").cast("long")).alias("revenue"),
                 F.count(F.lit(1)).alias("lines")))


# State partitions of the monthly totals: the state holds one row per month, so
# a few partitions suffice at any input size (partial aggregates feed them).
MONTHLY_STATE_PARTITIONS = 16


def stream_monthly_revenue(spark: SparkSession, source_dir: str,
                           paths: StreamPaths | None = None,
                           state_partitions: int | None = MONTHLY_STATE_PARTITIONS) -> DataFrame:
    """Run the running-totals stream over all available input, then return the current totals."""
    paths = paths or stream_paths(spark, "monthly_revenue", source_dir)

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, paths.data, batch_id)

    writer = (monthly_totals(cleanse_sales(read_sales_stream(spark, source_dir)))
              .writeStream.outputMode("complete")
              .foreachBatch(write_snapshot)
              .option("checkpointLocation", paths.checkpoint)
              .trigger(availableNow=True))
    query = start_with_state_partitions(spark, writer, state_partitions)
    query.awaitTermination()
    return latest_batch(spark, paths.data).select("month", "revenue", "lines")


# Reference SQL (DuckDB): the sink equals silver sales without the load stamp.
def _stream_sql() -> tuple[str, str]:
    from strata.plans.silver import SILVER_CTES
    from strata.plans.sqltext import with_ctes
    cols = ("sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, "
            "sls_sales, sls_quantity, sls_price")
    cleanse = with_ctes({"silver_sales": SILVER_CTES["silver_sales"]},
                        f"SELECT {cols} FROM silver_sales")
    monthly = with_ctes({"silver_sales": SILVER_CTES["silver_sales"]}, """
SELECT strftime(sls_order_dt, '%Y-%m') AS month, CAST(sum(sls_sales) AS BIGINT) AS revenue,
       count(*) AS lines
FROM silver_sales GROUP BY 1""")
    return cleanse, monthly


SALES_STREAM_CLEANSE_SQL, MONTHLY_REVENUE_STREAM_SQL = _stream_sql()
