"""Buyers in any range of months, from stored monthly sketches."""

from __future__ import annotations

from collections import defaultdict

import pytest

from conftest import data_dir
from strata import jobs
from strata.plans.silver import cleanse_sales


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_every_range_is_within_five_percent(spark, dataset):
    folder = data_dir(dataset)
    answers = jobs.active_customers_by_period(spark, folder)
    assert "crm_sales_details" not in "".join(answers.inputFiles())
    buyers = defaultdict(set)
    sales = cleanse_sales(spark.read.parquet(f"{folder}/crm_sales_details.parquet"))
    for customer, day in sales.select("sls_cust_id", "sls_order_dt").dropna().distinct().collect():
        buyers[day.replace(day=1)].add(customer)
    months = sorted(buyers)
    rows = {(r.from_month, r.to_month): r.customers for r in answers.collect()}
    assert len(rows) == len(months) * (len(months) + 1) // 2
    for i, first in enumerate(months):
        seen = set()
        for last in months[i:]:
            seen |= buyers[last]
            assert abs(rows[first, last] - len(seen)) <= 0.05 * len(seen)
