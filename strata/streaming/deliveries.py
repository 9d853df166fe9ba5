"""Later sales deliveries, loaded as a stream without loading re-sent lines twice.

The stream drops lines that the loaded feed already has (a stream-static join) and appends the rest to a
file sink, which commits each micro-batch once. Whether a line was already sent by a lower batch can't be
decided then, as that batch may still arrive. So the sink keeps the lines as delivered, and each run
ends by settling them: of equal lines, those of the lowest batch count. Only deliveries are compared
in that step, never the feed, and the settled table is replaced in one step. A run that stops
anywhere is completed by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.silver import cleanse_sales
from strata.plans.deliveries import same_row
from strata.schemas import BRONZE
from strata.sources.feeds import feed_glob, read_feed
from strata.sources.warehouse import Warehouse
from strata.streaming.state import StreamPaths, stream_paths

FEED = "crm_sales_details"
COLUMNS = BRONZE[FEED].fieldNames()
#: Silver table with the settled lines.
TABLE = "crm_sales_deliveries"


def read_delivery_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The sales deliveries as a streaming DataFrame."""
    reader = spark.readStream.schema("delivery_id long, batch_no long, " + ", ".join(f"{c} string" for c in COLUMNS))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_glob(source_dir, f"{FEED}_batches"))


def settled(sent: DataFrame) -> DataFrame:
    """The delivered lines whose content no lower batch has; repeats within a batch all stay."""
    first = sent.groupBy(*COLUMNS).agg(F.min("batch_no").alias("first_batch"))
    return sent.join(first, same_row(sent, first, COLUMNS) & (sent["batch_no"] == first["first_batch"]), "left_semi")


def stream_sales_deliveries(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                            paths: StreamPaths | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Take in all deliveries that have arrived, then return the settled and cleansed lines."""
    wh = warehouse or Warehouse(spark)
    paths = paths or stream_paths(spark, "sales_deliveries", source_dir, wh.root)
    sent, loaded = read_delivery_stream(spark, source_dir, files_per_batch), read_feed(spark, source_dir, FEED)
    query = (sent.join(loaded, same_row(sent, loaded, COLUMNS), "left_anti")
             .writeStream.format("parquet").option("path", paths.data).option("checkpointLocation", paths.checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    rows = cleanse_sales(settled(spark.read.parquet(paths.data)), keep=("delivery_id", "batch_no"))
    wh.replace("silver", TABLE, rows.select("delivery_id", "batch_no", *COLUMNS))
    return wh.table("silver", TABLE)


# Reference SQL (DuckDB) -------------------------------------------------------

def _delivery_sql() -> str:
    from strata.plans.silver import SILVER_CTES
    from strata.plans.sqltext import with_ctes
    columns = ", ".join(COLUMNS)
    fresh = f"""
  SELECT * FROM (
    SELECT *, min(batch_no) OVER (PARTITION BY {columns}) AS first_batch
    FROM (SELECT delivery_id, batch_no, {columns} FROM {FEED}_batches
          UNION ALL SELECT NULL, -1, {columns} FROM {FEED}))
  WHERE batch_no = first_batch AND delivery_id IS NOT NULL"""
    cleansed = SILVER_CTES["silver_sales"].replace(f"FROM {FEED}", "FROM fresh").replace(
        "SELECT sls_ord_num", "SELECT delivery_id, batch_no, sls_ord_num", 1)
    return with_ctes({"fresh": fresh, "cleansed": cleansed}, "SELECT * EXCLUDE (dwh_create_date) FROM cleansed")


SALES_DELIVERY_STREAM_SQL = _delivery_sql()
