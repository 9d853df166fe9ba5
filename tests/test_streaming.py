"""Streams give the batch result and survive a restart without losing or repeating rows."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from strata.plans.silver import cleanse_customers, cleanse_sales, latest_customers
from strata.sources.feeds import read_feed
from strata.streaming.customers import stream_latest_customers
from strata.streaming.sales import monthly_totals, read_sales_stream, stream_cleansed_sales, stream_monthly_revenue
from strata.streaming.state import latest_batch, stream_paths, write_batch


def split_feed(spark, source, target, name, parts):
    """Write a feed as ``parts`` files, returned in the order they should arrive."""
    df = read_feed(spark, source, name)
    pieces = df.randomSplit([1.0] * parts, seed=11)
    folder = os.path.join(target, f"{name}.parquet")
    written = []
    for i, piece in enumerate(pieces):
        path = os.path.join(target, "staging", name, str(i))
        piece.coalesce(1).write.parquet(path)
        written.append(path)
    return folder, written


def arrive(spark, staging_path, folder, i):
    spark.read.parquet(staging_path).coalesce(1).write.mode("append").parquet(folder)


def test_sales_stream_restart_matches_batch(spark, tmp_path):
    source = data_dir("odd")
    target = str(tmp_path / "src")
    folder, pieces = split_feed(spark, source, target, "crm_sales_details", 4)
    paths = stream_paths(spark, "sales_test", target, str(tmp_path / "wh"))
    for i in (0, 1):
        arrive(spark, pieces[i], folder, i)
    stream_cleansed_sales(spark, target, paths)
    for i in (2, 3):
        arrive(spark, pieces[i], folder, i)
    stream_cleansed_sales(spark, target, paths)
    again = stream_cleansed_sales(spark, target, paths)
    want = cleanse_sales(read_feed(spark, source, "crm_sales_details"))
    assert Counter(rows_of(again)) == Counter(rows_of(want))


def test_monthly_revenue_stream_counts_late_rows_once(spark, tmp_path):
    source = data_dir("odd")
    target = str(tmp_path / "src")
    folder, pieces = split_feed(spark, source, target, "crm_sales_details", 3)
    paths = stream_paths(spark, "monthly_test", target, str(tmp_path / "wh"))
    arrive(spark, pieces[0], folder, 0)
    stream_monthly_revenue(spark, target, paths)
    arrive(spark, pieces[1], folder, 1)
    arrive(spark, pieces[2], folder, 2)
    got = stream_monthly_revenue(spark, target, paths)
    want = monthly_totals(cleanse_sales(read_feed(spark, source, "crm_sales_details")))
    assert Counter(rows_of(got)) == Counter(rows_of(want))


def test_customer_stream_upserts_newest_version(spark, tmp_path):
    source = data_dir("odd")
    target = str(tmp_path / "src")
    folder, pieces = split_feed(spark, source, target, "crm_cust_info", 3)
    paths = stream_paths(spark, "customers_test", target, str(tmp_path / "wh"))
    for i in (2, 0):
        arrive(spark, pieces[i], folder, i)
        stream_latest_customers(spark, target, paths)
    arrive(spark, pieces[1], folder, 1)
    got = stream_latest_customers(spark, target, paths)
    want = cleanse_customers(latest_customers(read_feed(spark, source, "crm_cust_info")))
    assert Counter(rows_of(got)) == Counter(rows_of(want))


def test_unfinished_attempts_are_not_read(spark, tmp_path):
    data = str(tmp_path / "data")
    write_batch(spark.range(3), data, 0)
    # What a stopped attempt leaves behind, with the highest possible name.
    spark.range(1).write.parquet(f"{data}/batch_id=0/attempt=azzz")
    assert latest_batch(spark, data).count() == 3
    write_batch(spark.range(4), data, 1)
    assert latest_batch(spark, data).count() == 4


def test_small_files_share_a_micro_batch(spark, tmp_path):
    from strata.schemas import BRONZE
    source = tmp_path / "feeds"
    spark.createDataFrame([], BRONZE["crm_sales_details"]).repartition(1).write.parquet(str(source / "crm_sales_details.parquet"))
    for i in range(12):
        (spark.range(2).select(*[F.lit(str(i)).alias(f.name) for f in BRONZE["crm_sales_details"].fields])
         .coalesce(1).write.mode("append").parquet(str(source / "crm_sales_details.parquet")))
    batches = []
    query = (read_sales_stream(spark, str(source)).writeStream.foreachBatch(lambda df, n: batches.append(df.count()))
             .option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert batches == [24]
