"""Checks over large tables move only the rows that can matter, on tables made up for the test."""

from __future__ import annotations

import datetime as dt

from strata.operators.quality import missing_references
from strata.plans.deliveries import stale_rows


def test_only_delivered_contents_are_looked_up(spark):
    columns = "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date string"
    row = lambda id, name, day: (id, f"K{id}", name, None, "S", "F", f"2020-01-0{day}")
    feed = spark.createDataFrame([row(1, "Ann", 1), row(1, "Ann", 5), row(2, "Bo", 5), row(3, "Cy", 9)], columns)
    sent = spark.createDataFrame([(1, 1, *row(1, "Ann", 1)), (2, 1, *row(2, "Bob", 4)), (3, 2, *row(2, "Bob", 4)), (4, 2, *row(1, "Ann", 6))],
                                 f"delivery_id long, batch_no long, {columns}")
    stale = stale_rows("crm_cust_info", feed, sent)
    fifth = dt.date(2020, 1, 5)
    assert {(r.delivery_id, r.newest_loaded, r.resent) for r in stale.collect()} == {
        (1, fifth, True), (2, fifth, False), (3, fifth, True)}
    filters = [line for line in stale._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert any("delivered" in line for line in filters)


def test_references_to_a_large_dimension(spark):
    fact = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (7, "d"), (7, "d")], "k long, v string")
    dimension = lambda keys: spark.createDataFrame([(k,) for k in keys], "id long")
    missing = lambda keys: missing_references(fact, [("k", dimension(keys), "id", None)])
    assert sorted(missing([1, 1, 2, None]).collect(), key=str) == [(7, "d"), (7, "d"), (None, "c")]
    whole = missing([1, 2, 7])
    assert whole.collect() == [(None, "c")]
    assert "Join" not in whole._jdf.queryExecution().optimizedPlan().toString()  # no key is absent, so no fact row moves
