"""Jobs over the feeds keep the memory of a task small at any size of the feeds."""

from __future__ import annotations

import pytest

from strata import jobs
from strata.schemas import BRONZE
from strata.session import TASK_SIZE, TASK_SIZE_CONF


@pytest.fixture
def folder(spark, tmp_path):
    rows = {**{name: [] for name in BRONZE},
            "crm_cust_info": [(1, "AW00000001", "A", "B", "S", "M", "2020-01-01")],
            "crm_sales_details": [("SO1", "P", "1", "20200105", "20200106", "20200107", "5", "1", "5"),
                                  ("SO2", "P", "1", "20200305", "20200306", "20200307", "5", "1", "5")]}
    for name, values in rows.items():
        spark.createDataFrame(values, BRONZE[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    before = spark.conf.get(TASK_SIZE_CONF, None)
    spark.conf.unset(TASK_SIZE_CONF)
    yield str(tmp_path)
    spark.conf.unset(TASK_SIZE_CONF)
    if before is not None:
        spark.conf.set(TASK_SIZE_CONF, before)


@pytest.mark.parametrize("chosen, used", [(None, TASK_SIZE), ("16m", "16m")])
def test_shuffled_tasks_are_small_unless_the_caller_chose_a_size(spark, folder, chosen, used):
    if chosen:
        spark.conf.set(TASK_SIZE_CONF, chosen)
    found = jobs.customer_retention(spark, folder).select("months_since", "customers").collect()
    assert sorted(map(tuple, found)) == [(0, 1), (2, 1)]
    assert spark.conf.get(TASK_SIZE_CONF) == used


@pytest.mark.parametrize("name", ["fact_grain_check", "sales_performance", "customer_segments"])
def test_queries_over_the_star_schema_have_small_tasks_too(spark, folder, name):
    getattr(jobs, name)(spark, folder)
    assert spark.conf.get(TASK_SIZE_CONF) == TASK_SIZE
