"""Approximate analytics stay within their error bounds; segmentation is a real clustering."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck_for
from strata import jobs
from strata.plans.silver import SILVER_SALES_SQL


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_monthly_customers_within_five_percent(spark, dataset):
    folder = data_dir(dataset)
    got = {r.month: r.customers for r in jobs.approx_monthly_customers(spark, folder).collect()}
    exact = dict(duck_for(folder).execute(f"""
        SELECT strftime(sls_order_dt, '%Y-%m'), count(DISTINCT sls_cust_id)
        FROM ({SILVER_SALES_SQL}) s
        WHERE sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_quantiles_within_one_percent_of_rank(spark, dataset):
    folder = data_dir(dataset)
    got = {r.q: r.amount for r in jobs.approx_sales_amount_quantiles(spark, folder).collect()}
    values = sorted(v for (v,) in duck_for(folder).execute(
        f"SELECT sls_sales FROM ({SILVER_SALES_SQL}) s WHERE sls_sales IS NOT NULL").fetchall())
    n = len(values)
    assert set(got) == {0.5, 0.9, 0.99}
    for q, amount in got.items():
        ranks = [i + 1 for i, v in enumerate(values) if v == amount]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_top_products_meets_tolerance(spark, dataset):
    folder = data_dir(dataset)
    got = {r.sls_prd_key: r.line_count for r in jobs.approx_top_products(spark, folder).collect()}
    counts = dict(duck_for(folder).execute(
        "SELECT sls_prd_key, count(*) FROM crm_sales_details WHERE sls_prd_key IS NOT NULL "
        "GROUP BY 1").fetchall())
    total = sum(counts.values())
    ranked = sorted(counts.values(), reverse=True)
    twentieth = ranked[min(19, len(ranked) - 1)]
    assert len(got) == min(20, len(counts))
    for key, c in got.items():
        assert abs(c - counts[key]) <= 0.001 * total
        assert counts[key] >= twentieth - 0.002 * total
    for key, c in counts.items():
        if c > twentieth + 0.002 * total:
            assert key in got


def test_customer_clusters_cover_every_dimension_row(spark):
    folder = data_dir("sf0.001")
    out = jobs.customer_clusters(spark, folder)
    dims = jobs.dim_customers(spark, folder)
    assert out.count() == dims.count()
    assert out.select("customer_key").distinct().count() == dims.count()
    bad = out.filter((F.col("cluster") < 0) | (F.col("cluster") >= 5) | F.col("cluster").isNull())
    assert bad.count() == 0


def test_cluster_profiles_add_up_to_the_dimension(spark):
    folder = data_dir("sf0.001")
    profiles = jobs.customer_cluster_profiles(spark, folder).collect()
    dims = jobs.dim_customers(spark, folder).count()
    assert sum(r.customers for r in profiles) == dims
    assert len({r.cluster for r in profiles}) == len(profiles)
    assert all(-1.0 <= r.silhouette <= 1.0 for r in profiles)
