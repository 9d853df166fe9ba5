"""Later deliveries of the CRM feeds: which rows are new, re-sent or older than what is loaded.

A delivery table has the feed's columns, a unique ``delivery_id`` and the ``batch_no`` it came with.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.parsing import parse_compact_date, parse_iso_date
from strata.plans.sqltext import sql_compact_date, sql_iso_date
from strata.schemas import BRONZE

# Per feed with a record date: its key column, its date column and how the date is read.
RECORD_DATES = {
    "crm_cust_info": ("cst_id", "cst_create_date", parse_iso_date),
    "crm_prd_info": ("prd_key", "prd_start_dt", parse_iso_date),
    "crm_sales_details": ("sls_ord_num", "sls_order_dt", parse_compact_date),
}


def same_row(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """All ``columns`` equal, NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def new_rows(feed: DataFrame, deliveries: DataFrame, columns: list[str]) -> DataFrame:
    """Delivered rows whose content is neither in ``feed`` nor in a lower batch; repeats in a batch stay.

    This gives what applying the batches one by one in ascending order would add, in one pass.
    """
    first = deliveries.groupBy(*columns).agg(F.min("batch_no").alias("first_batch"))
    fresh = first.join(feed, same_row(first, feed, columns), "left_anti")
    joined = deliveries.join(fresh, same_row(deliveries, fresh, columns)
                             & (deliveries["batch_no"] == fresh["first_batch"]), "left_semi")
    return joined.select(*columns)


def stale_rows(name: str, feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered rows of feed ``name`` dated before the newest version of their key loaded earlier.

    The newest date is kept per key and batch, so a running maximum sees one row per batch of a key,
    however many rows the key has. Contents are compared for stale rows only.
    """
    key, date, read_date = RECORD_DATES[name]
    columns = BRONZE[name].fieldNames()
    # The feed itself counts as loaded before any batch.
    rows = deliveries.select("delivery_id", "batch_no", *columns).unionByName(
        feed.select(F.lit(None).cast("long").alias("delivery_id"),
                    F.lit(None).cast("long").alias("batch_no"), *columns))
    dated = rows.withColumn("record_date", read_date(date)).filter(
        F.col(key).isNotNull() & F.col("record_date").isNotNull())
    earlier = Window.partitionBy("k").orderBy(F.col("b").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    newest = (dated.groupBy(F.col(key).alias("k"), F.col("batch_no").alias("b"))
              .agg(F.max("record_date").alias("newest"))
              .withColumn("newest_loaded", F.max("newest").over(earlier))
              .filter(F.col("b").isNotNull() & F.col("newest_loaded").isNotNull()).drop("newest"))
    delivered = dated.filter(F.col("batch_no").isNotNull())
    stale = (delivered.join(newest, (delivered[key] == newest["k"]) & (delivered["batch_no"] == newest["b"]))
             .filter(F.col("record_date") < F.col("newest_loaded")).drop("k", "b"))
    # Only contents that were delivered are asked for, so the rest of the feed goes no further.
    first = (rows.groupBy(*columns).agg(F.min(F.coalesce("batch_no", F.lit(-2**63))).alias("first_batch"),
                                        F.max(F.col("batch_no").isNotNull()).alias("delivered"))
             .where("delivered"))
    return stale.join(first, same_row(stale, first, columns), "left").select(
        F.lit(name).alias("feed"), "delivery_id", "batch_no", stale[key].cast("string").alias("record_key"),
        "record_date", "newest_loaded", (F.col("first_batch") < F.col("batch_no")).alias("resent"))


def stale_deliveries(feeds: dict[str, DataFrame], deliveries: dict[str, DataFrame]) -> DataFrame:
    """``stale_rows`` of every feed that has a record date."""
    return reduce(DataFrame.unionByName, [stale_rows(n, feeds[n], deliveries[n]) for n in RECORD_DATES])


# Reference SQL (DuckDB) -------------------------------------------------------

def _stale_sql(name: str, key: str, column: str, sql_date) -> str:
    same = " AND ".join(f"l.{c} IS NOT DISTINCT FROM d.{c}" for c in BRONZE[name].fieldNames())
    return f"""
SELECT '{name}' AS feed, d.delivery_id, d.batch_no, CAST(d.{key} AS VARCHAR) AS record_key,
       {sql_date(f"d.{column}")} AS record_date, max({sql_date(f"l.{column}")}) AS newest_loaded,
       bool_or({same}) AS resent
FROM {name}_batches d
JOIN (SELECT *, NULL AS batch_no FROM {name}
      UNION ALL BY NAME SELECT * EXCLUDE (delivery_id) FROM {name}_batches) l
  ON l.{key} = d.{key} AND (l.batch_no IS NULL OR l.batch_no < d.batch_no)
GROUP BY d.delivery_id, d.batch_no, d.{key}, d.{column}
HAVING {sql_date(f"d.{column}")} < max({sql_date(f"l.{column}")})"""


STALE_FEED_CHECK_SQL = "\nUNION ALL\n".join([
    _stale_sql("crm_cust_info", "cst_id", "cst_create_date", sql_iso_date),
    _stale_sql("crm_prd_info", "prd_key", "prd_start_dt", sql_iso_date),
    _stale_sql("crm_sales_details", "sls_ord_num", "sls_order_dt", sql_compact_date),
])
