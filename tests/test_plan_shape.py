"""Physical plans stay JVM-side and never funnel a table through one partition."""

from __future__ import annotations

import pytest

from conftest import data_dir
from strata import jobs


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def full_table_single_partition(plan: str) -> list[str]:
    """Single-partition exchanges whose input is not a partial aggregate (one row per task)."""
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if not ("HashAggregate" in child and "partial_" in child):
                bad.append(line.strip())
    return bad


@pytest.mark.parametrize("name", [
    "silver_customers", "silver_products", "silver_sales", "dim_customers", "dim_products",
    "fact_sales", "revenue_by_category", "top_customers", "customer_superseded_rows",
    "sales_conform", "customer_feed_ingest", "customer_segments", "revenue_by_dimensions",
    "sales_by_product_version", "fact_referential_integrity", "demographics_orphans",
    "approx_top_products", "approx_monthly_customers",
])
def test_no_python_evaluation_and_no_single_partition(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = physical_plan(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                 "MapInPandas"):
        assert node not in plan
    assert not full_table_single_partition(plan)


def test_raw_checks_prune_columns_at_the_scan(spark):
    df = jobs.product_cost_check(spark, data_dir("sf0.001"))
    plan = physical_plan(df)
    assert "ReadSchema: struct<prd_id:bigint,prd_cost:string>" in plan


@pytest.mark.parametrize("name", ["fact_sales", "fact_referential_integrity"])
def test_shuffled_lookups_scan_sales_once(spark, name):
    settings = ("spark.strata.broadcastMaxRows", "spark.sql.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        spark.conf.set(settings[0], "0")
        spark.conf.set(settings[1], "-1")
        plan = physical_plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert plan.count("crm_sales_details.parquet") == 1
    # The second join column that spreads NULL keys must survive optimisation.
    joins = [line for line in plan.splitlines() if "SortMergeJoin [sls_" in line]
    assert joins and all("xxhash64" in line.split("], [")[0] for line in joins)


def test_next_purchases_reads_no_sales_line_after_orders_are_in_sequence(spark):
    """Joining the lines back by customer or product would gather those of the largest account or best seller."""
    assert "crm_sales_details.parquet" not in physical_plan(jobs.next_purchases(spark, data_dir("sf0.001")))
