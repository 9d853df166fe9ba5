"""Contiguous shards of nearly equal byte size.

Documents keep their order. Each document's place on the global byte axis is the total of the
partitions before it plus the running sum inside its own partition; cutting the axis at equal targets
gives the shards. Only one total per partition ever meets in one place.

Odd input: a null text has no bytes, so its row weighs 1; rows that are equal in id and text are
interchangeable and may swap slots; null ids come first; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import fixed


def _offsets(totals: DataFrame) -> DataFrame:
    """Rows and bytes before each partition; ``totals`` has one row per partition."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        F.col("part").alias("__part"),
        F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("part_bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.sum("part_bytes").over(Window.partitionBy()).alias("all_bytes"))


def assign_shards(docs: DataFrame, shards: int = 16, order: Column | None = None) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard (0 to ``shards`` - 1) and slot in the shard.

    ``order`` defaults to doc_id. The shard of a document is where its middle byte falls, so no shard
    strays from the target by more than half a document at either end.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    sizes = docs.select((F.col("doc_id") if order is None else order).alias("place"), "doc_id",
                        (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    keys = ["place", "doc_id", "text_crc32", "size"]
    # The checkpoint fixes which rows each partition holds; from here on rows are about 30 bytes wide.
    ranged = fixed(sizes.repartitionByRange(*keys).select("*", F.spark_partition_id().alias("part")))
    totals = ranged.groupBy("part").agg(F.count("*").alias("part_rows"), F.sum("size").alias("part_bytes"))
    inside = Window.partitionBy("part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = ranged.select("*", F.count("*").over(inside).alias("nth"), F.sum("size").over(inside).alias("upto"))
    middle = 2 * (F.col("bytes_before") + F.col("upto")) - F.col("size")
    placed = (running.join(F.broadcast(_offsets(totals)), F.col("part") == F.col("__part"))
              .select("doc_id", "size", "text_crc32", (F.col("rows_before") + F.col("nth") - 1).alias("row"),
                      F.floor(middle * shards / (2 * F.col("all_bytes"))).cast("int").alias("shard")))
    starts = placed.groupBy(F.col("shard").alias("__shard")).agg(F.min("row").alias("start"))
    return (placed.join(F.broadcast(starts), F.col("shard") == F.col("__shard"))  # one row per shard
            .select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("start")).alias("slot")))
