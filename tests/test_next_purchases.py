"""Hand-worked sequences of orders, and what a delivery changes in the star schema."""

from __future__ import annotations

import datetime as dt
from strata.plans.gold_changes import changed_keys, moved_keys, touched_sales


def test_changed_keys_compare_rows_as_often_as_they_occur(spark):
    table = lambda rows: spark.createDataFrame(rows, "k string, v int, copies long")
    before = table([("same", 1, 2), ("same", None, 1), ("more", 1, 1), ("other", 1, 1), (None, 1, 1)])
    after = table([("same", None, 1), ("same", 1, 1), ("same", 1, 1), ("more", 1, 2), ("other", None, 1), ("new", 1, 1), (None, 2, 1)])
    assert {tuple(r) for r in changed_keys(before, after, "k", "copies").collect()} == {
        ("more", 1, 2), ("other", 1, 1), ("new", 0, 1), (None, 1, 1)}


def test_only_orders_that_a_refresh_can_change_are_compared(spark):
    line = lambda order, product="A", customer="1": (order, product, customer, *["20200101"] * 3, "5", "1", None)
    names = "sls_ord_num sls_prd_key sls_cust_id sls_order_dt sls_ship_dt sls_due_dt sls_sales sls_quantity sls_price".split()
    schema = ", ".join(f"{c} string" for c in names)
    sales = spark.createDataFrame([line("untouched"), line("customer", customer="2"), line("customer"), line("product", "B"),
                                   line("grown"), line("grown"), line("no customer", customer=None)], schema)
    sent = spark.createDataFrame([(*line("grown"), 1), (*line("grown", "C"), 2), (*line("grown", "C"), 2), (*line("grown", "C"), 3),
                                  (*line("new"), 4)], f"{schema}, batch_no long")
    keys = lambda values: spark.createDataFrame([(v,) for v in values], "k long")
    products = moved_keys(*[spark.createDataFrame([(v,) for v in values], "k string") for values in ("AB", "ABB")], "k")
    customers = moved_keys(keys([1, 3, None]), keys([1, 2, 3]), "k")
    rows = touched_sales(sales, sent, products, customers).collect()
    # A line sent again counts as before; of a new one, the lowest batch counts.
    assert sorted((r.sls_ord_num, r.sls_prd_key, r.sls_cust_id, r.before, r.after) for r in rows) == [
        ("customer", "A", "1", 1, 1), ("customer", "A", "2", 1, 1), ("grown", "A", "1", 2, 2), ("grown", "C", "1", 0, 2),
        ("new", "A", "1", 0, 1), ("product", "B", "1", 1, 1)]
