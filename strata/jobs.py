"""Runnable jobs: each takes a session and the folder holding the six feeds.

A job reads the feeds it needs (``<source_dir>/<feed>.parquet``), composes the
plan builders of ``strata.plans`` and returns a DataFrame. Jobs that load the
warehouse or run streams also write their tables under the session's warehouse
root before returning their report. Jobs over the star schema build it from the
feeds, so every result reflects exactly the given input. Jobs over the feeds set
the session's size of shuffled tasks, unless the caller has (``limit_task_size``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strata.operators.conform import conform_report
from strata.operators.cleanse import current_rows
from strata.plans import (checks, customer_history as history, customers_and_baskets, deliveries, gold_changes, loads,
                          orphan_matches, reports, segments, silver, stored_silver)
from strata.plans import gold
from strata.plans.gold import Star, build_star, query_star
from strata.plans.silver import DEFAULT_AS_OF
from strata.sources import feeds
from strata.session import limit_task_size, warehouse_root
from strata.sources.warehouse import Warehouse, new_run_id


def _feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return feeds.read_feed(limit_task_size(spark), source_dir, name)


def _feeds(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return feeds.read_feeds(limit_task_size(spark), source_dir)


def _deliveries(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The later deliveries of the feeds that have them, ``<feed>_batches.parquet`` each."""
    return {name: spark.read.parquet(os.path.join(source_dir, f"{name}_batches.parquet"))
            for name in deliveries.RECORD_DATES}


def star_from_feeds(spark: SparkSession, source_dir: str) -> Star:
    """The star schema built in memory (dimensions checkpointed) from the raw feeds."""
    return build_star(silver.build_silver(_feeds(spark, source_dir), DEFAULT_AS_OF,
                                          materialize=False))


def _report_star(spark: SparkSession, source_dir: str) -> Star:
    """The star schema for a report over the raw feeds, which shows no surrogate keys."""
    return query_star(silver.build_silver(_feeds(spark, source_dir), DEFAULT_AS_OF, materialize=False))


# Raw checks ----------------------------------------------------------------

def customer_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.customer_key_check(_feed(spark, source_dir, "crm_cust_info"))


def customer_superseded_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.customer_superseded_rows(_feed(spark, source_dir, "crm_cust_info"))


def customer_name_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.customer_name_whitespace(_feed(spark, source_dir, "crm_cust_info"))


def customer_gender_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.customer_gender_domain(_feed(spark, source_dir, "crm_cust_info"))


def customer_marital_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.customer_marital_domain(_feed(spark, source_dir, "crm_cust_info"))


def customer_dedup_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.customer_dedup_preview(_feed(spark, source_dir, "crm_cust_info"))


def product_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.product_key_check(_feed(spark, source_dir, "crm_prd_info"))


def product_name_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.product_name_whitespace(_feed(spark, source_dir, "crm_prd_info"))


def product_cost_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.product_cost_check(_feed(spark, source_dir, "crm_prd_info"))


def product_line_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.product_line_domain(_feed(spark, source_dir, "crm_prd_info"))


def product_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.product_date_order(_feed(spark, source_dir, "crm_prd_info"))


def product_version_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.product_version_overlaps(
        silver.silver_products(_feed(spark, source_dir, "crm_prd_info")))


def sales_compact_date_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.sales_compact_date_check(_feed(spark, source_dir, "crm_sales_details"))


def sales_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.sales_date_order(_feed(spark, source_dir, "crm_sales_details"))


def sales_amount_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.sales_amount_consistency(_feed(spark, source_dir, "crm_sales_details"))


def sales_repair_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.sales_repair_preview(_feed(spark, source_dir, "crm_sales_details"))


def sales_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform_report(_feed(spark, source_dir, "crm_sales_details"),
                          checks.SALES_CONFORM_KINDS)


def demographics_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.demographics_orphans(
        _feed(spark, source_dir, "erp_cust_az12"),
        silver.silver_customers(_feed(spark, source_dir, "crm_cust_info")))


def demographics_birthdate_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.demographics_birthdate_range(_feed(spark, source_dir, "erp_cust_az12"))


def demographics_gender_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.demographics_gender_domain(_feed(spark, source_dir, "erp_cust_az12"))


def location_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.location_orphans(
        _feed(spark, source_dir, "erp_loc_a101"),
        silver.silver_customers(_feed(spark, source_dir, "crm_cust_info")))


def location_country_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.location_country_preview(_feed(spark, source_dir, "erp_loc_a101"))


def erp_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.erp_key_duplicates(_feed(spark, source_dir, "erp_cust_az12"),
                                     _feed(spark, source_dir, "erp_loc_a101"))


def category_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.category_whitespace(_feed(spark, source_dir, "erp_px_cat_g1v2"))


def category_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.category_domains(_feed(spark, source_dir, "erp_px_cat_g1v2"))


# Silver tables -------------------------------------------------------------

def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_customers(_feed(spark, source_dir, "crm_cust_info"))


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_products(_feed(spark, source_dir, "crm_prd_info"))


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_sales(_feed(spark, source_dir, "crm_sales_details"), spread_input=False)


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_demographics(_feed(spark, source_dir, "erp_cust_az12"))


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_locations(_feed(spark, source_dir, "erp_loc_a101"))


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_categories(_feed(spark, source_dir, "erp_px_cat_g1v2"))


# Gold objects and checks ---------------------------------------------------

def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.dim_customers(
        silver.silver_customers(_feed(spark, source_dir, "crm_cust_info")),
        silver.silver_demographics(_feed(spark, source_dir, "erp_cust_az12")),
        silver.silver_locations(_feed(spark, source_dir, "erp_loc_a101"))).df


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.dim_products(
        silver.silver_products(_feed(spark, source_dir, "crm_prd_info")),
        silver.silver_categories(_feed(spark, source_dir, "erp_px_cat_g1v2"))).df


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_from_feeds(spark, source_dir).fact_sales


def gold_customer_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.gold_customer_key_unique(dim_customers(spark, source_dir))


def gold_product_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.gold_product_key_unique(dim_products(spark, source_dir))


def dim_customer_id_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.dim_customer_id_duplicates(dim_customers(spark, source_dir))


def dim_product_number_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.dim_product_number_duplicates(dim_products(spark, source_dir))


def fact_grain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.fact_grain_check(star_from_feeds(spark, source_dir).fact_sales)


def fact_referential_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.fact_referential_integrity(star_from_feeds(spark, source_dir))


def namesake_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.namesake_customers(dim_customers(spark, source_dir))


# Reports -------------------------------------------------------------------

def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_category(_report_star(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_customers(_report_star(spark, source_dir))


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_sales(_report_star(spark, source_dir).fact_sales)


def revenue_by_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_dimensions(_report_star(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_segments(_report_star(spark, source_dir))


def sales_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_performance(_report_star(spark, source_dir).fact_sales)


def customer_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.customer_clusters(star_from_feeds(spark, source_dir))


def customer_cluster_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.cluster_profiles(star_from_feeds(spark, source_dir))


def approx_monthly_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_monthly_customers(
        silver.cleanse_sales(_feed(spark, source_dir, "crm_sales_details")))


def approx_sales_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_sales_amount_quantiles(
        silver.cleanse_sales(_feed(spark, source_dir, "crm_sales_details")))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_top_products(_feed(spark, source_dir, "crm_sales_details"))


def report_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer report, published as gold table ``report_customers``."""
    wh = Warehouse(spark)
    wh.replace("gold", "report_customers", customers_and_baskets.report_customers(star_from_feeds(spark, source_dir)))
    return wh.table("gold", "report_customers")


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers_and_baskets.customer_retention(
        silver.cleanse_sales(_feed(spark, source_dir, "crm_sales_details")),
        _feed(spark, source_dir, "crm_cust_info"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers_and_baskets.products_bought_together(
        silver.cleanse_sales(_feed(spark, source_dir, "crm_sales_details")),
        current_rows(silver.silver_products(_feed(spark, source_dir, "crm_prd_info")), "prd_end_dt"))


def revenue_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_subtotals(_report_star(spark, source_dir))


def next_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers_and_baskets.next_purchases(
        silver.cleanse_sales(_feed(spark, source_dir, "crm_sales_details")),
        current_rows(silver.silver_products(_feed(spark, source_dir, "crm_prd_info")), "prd_end_dt"),
        _feed(spark, source_dir, "crm_cust_info"))


def active_customers_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answers from gold table ``customer_months``, which holds one sketch per month."""
    wh = Warehouse(spark)
    wh.replace("gold", "customer_months", reports.monthly_customer_sketches(
        silver.cleanse_sales(_feed(spark, source_dir, "crm_sales_details"))))
    return reports.active_customers_by_period(wh.table("gold", "customer_months"))


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profiles and their periods, from the customer master and all its later deliveries."""
    sent = _deliveries(spark, source_dir)["crm_cust_info"].drop("delivery_id", "batch_no")
    return history.customer_history(_feed(spark, source_dir, "crm_cust_info").unionByName(sent))


def orphan_key_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_matches.orphan_key_matches(silver.build_silver(_feeds(spark, source_dir), materialize=False))


def refresh_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold_changes.refresh_changes(_feeds(spark, source_dir), _deliveries(spark, source_dir))


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold_changes.revenue_reconciliation(_feeds(spark, source_dir))


# Loads and audits ----------------------------------------------------------

def bronze_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return loads.bronze_load(spark, source_dir, Warehouse(spark))


def silver_load(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark)
    loads.bronze_load(spark, source_dir, wh).collect()
    return loads.silver_load(spark, wh)


def gold_build(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark)
    loads.bronze_load(spark, source_dir, wh).collect()
    loads.silver_load(spark, wh).collect()
    return loads.gold_report(spark, loads.gold_build(spark, wh))


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return loads.warehouse_refresh(spark, source_dir, Warehouse(spark), DEFAULT_AS_OF)


def incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole warehouse from the feeds, then brought up to date from the later CRM deliveries."""
    wh = Warehouse(spark)
    loads.warehouse_refresh(spark, source_dir, wh, DEFAULT_AS_OF)
    return loads.incremental_refresh(spark, _deliveries(spark, source_dir), wh, DEFAULT_AS_OF)


def warehouse_cleanup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three refreshes of a warehouse of its own, then without the versions they superseded."""
    wh = Warehouse(spark, os.path.join(warehouse_root(spark), f"refreshed-{new_run_id()}"))
    return loads.refresh_and_clean(spark, source_dir, wh, DEFAULT_AS_OF, times=3)


def csv_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole warehouse from the delivered CSV files under ``source_dir``, stamped with the current time."""
    return loads.warehouse_refresh(spark, source_dir, Warehouse(spark), feed_format="csv")


def silver_strict_load(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark)
    loads.bronze_load(spark, source_dir, wh).collect()
    return loads.silver_strict_load(spark, wh, DEFAULT_AS_OF)


def silver_verify(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark)
    loads.bronze_load(spark, source_dir, wh).collect()
    loads.silver_load(spark, wh).collect()
    return stored_silver.verify_silver(loads.silver_tables(wh))


def stale_feed_check(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = {name: _feed(spark, source_dir, name) for name in deliveries.RECORD_DATES}
    return deliveries.stale_deliveries(feeds, _deliveries(spark, source_dir))


def silver_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return loads.silver_audit(_feeds(spark, source_dir))


def gold_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark)
    loads.bronze_load(spark, source_dir, wh).collect()
    loads.silver_load(spark, wh).collect()
    return loads.gold_audit(loads.gold_build(spark, wh).star)


def customer_feed_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = spark.read.parquet(os.path.join(source_dir, "cust_info_lines.parquet"))
    return loads.ingest_customer_lines(spark, lines, Warehouse(spark)).parsed


def customer_feed_file_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = spark.read.parquet(os.path.join(source_dir, "cust_info_lines.parquet"))
    return loads.ingest_customer_lines(spark, lines, Warehouse(spark)).per_file


def sales_by_product_version(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_product_version(
        silver.cleanse_sales(_feed(spark, source_dir, "crm_sales_details")),
        silver.silver_products(_feed(spark, source_dir, "crm_prd_info")))


# Streams -------------------------------------------------------------------

def sales_stream_cleanse(spark: SparkSession, source_dir: str) -> DataFrame:
    from strata.streaming.sales import stream_cleansed_sales
    return stream_cleansed_sales(spark, source_dir)


def monthly_revenue_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    from strata.streaming.sales import stream_monthly_revenue
    return stream_monthly_revenue(spark, source_dir)


def customer_latest_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    from strata.streaming.customers import stream_latest_customers
    return stream_latest_customers(spark, source_dir)


def sales_delivery_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    from strata.streaming.deliveries import stream_sales_deliveries
    return stream_sales_deliveries(spark, source_dir)
