"""Order-dependent and keyed operators, checked against brute-force answers.

Inputs are small rows built here, with NULL keys, exact copies and one hot key
holding most rows, and every operator is run under several partitionings.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from strata.operators.dedup import keep_first, newest_first, smallest_first
from strata.operators.joins import lookup
from strata.operators.ordering import asc, dense_index, desc, next_in_order, rank_within
from strata.operators.quality import duplicate_keys, missing_references, orphans


def make_rows(n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 else rnd.choice(["a", "b", "c", None])
        rows.append((key, rnd.choice([None, 1, 2, 3, 4, 5]), rnd.choice(["x", "y", None]), i % 7))
    rows += rows[:20]  # exact copies
    return rows


SCHEMA = "k string, v int, t string, w int"


def sort_key(row):
    return tuple((x is None, x) if not isinstance(x, str) else (False, x) for x in row)


def py_order(row):
    # k asc nulls first, v desc nulls last, t asc nulls first, w asc
    k, v, t, w = row
    return (k is not None, k or "", v is None, -(v or 0), t is not None, t or "", w)


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_dense_index_is_exactly_one_to_n_in_order(spark, parts):
    rows = make_rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    order = [asc("k"), desc("v"), asc("t"), asc("w")]
    indexed = dense_index(df, order, "idx", num_partitions=parts)
    got = indexed.df.orderBy("idx").collect()
    assert indexed.rows == len(rows)
    assert [r.idx for r in got] == list(range(1, len(rows) + 1))
    assert [py_order(tuple(r)[:4]) for r in got] == sorted(py_order(r) for r in rows)


def test_rank_within_matches_brute_force(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    ranked = rank_within(df, ["k"], [desc("v"), asc("t"), asc("w")], "rank", num_partitions=4)
    got = sorted((tuple(r)[:4] + (r["rank"],) for r in ranked.collect()), key=sort_key)
    want = []
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    for g in groups.values():
        for i, r in enumerate(sorted(g, key=py_order), start=1):
            want.append(r + (i,))
    assert got == sorted(want, key=sort_key)


def test_next_in_order_is_a_lead_within_key(spark):
    rows = [("p", 1, 10), ("p", 2, 20), ("p", 3, None), ("q", 1, 5), ("q", 1, 5), (None, 9, 1),
            (None, 8, 2)]
    df = spark.createDataFrame(rows, "k string, id int, s int")
    out = next_in_order(df, ["k"], [asc("s"), asc("id")], {"s": "next_s"}, num_partitions=3)
    got = sorted((tuple(r) for r in out.collect()), key=sort_key)
    want = [("p", 3, None, 10), ("p", 1, 10, 20), ("p", 2, 20, None), ("q", 1, 5, 5),
            ("q", 1, 5, None), (None, 9, 1, 2), (None, 8, 2, None)]
    assert got == sorted(want, key=sort_key)


def test_keep_first_picks_newest_then_smallest(spark):
    rows = [(1, "2024-01-01", "b"), (1, "2024-03-01", "z"), (1, None, "a"), (1, "2024-03-01", "c"),
            (2, None, "q"), (2, None, None), (None, "2024-01-01", "n")]
    df = spark.createDataFrame(rows, "id int, d string, name string")
    rank = newest_first(F.to_date("d")) + smallest_first(["name"])
    got = sorted(tuple(r) for r in keep_first(df, ["id"], rank).collect() if r.id is not None)
    assert got == [(1, "2024-03-01", "c"), (2, None, None)]


def test_keep_first_with_a_hot_key(spark):
    rows = [(7, f"2024-01-{1 + i % 28:02d}", f"n{i:05d}") for i in range(5000)] + [(8, None, "x")]
    df = spark.createDataFrame(rows, "id int, d string, name string").repartition(8)
    rank = newest_first(F.to_date("d")) + smallest_first(["name"])
    got = sorted(tuple(r) for r in keep_first(df, ["id"], rank).collect())
    best = min((r for r in rows if r[0] == 7), key=lambda r: (-int(r[1][-2:]), r[2]))
    assert got == [best, (8, None, "x")]


@pytest.mark.parametrize("side_rows", [None, 3])
def test_lookup_keeps_every_base_row(spark, side_rows):
    base = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (9, "d"), (1, "e")], "k int, v string")
    side = spark.createDataFrame([(1, 10), (2, 20), (2, 21), (None, 99)], "id int, key long")
    out = lookup(base, side, "k", "id", ["key"], side_rows=side_rows)
    got = sorted((tuple(r) for r in out.collect()), key=sort_key)
    want = [(1, "a", 10), (1, "e", 10), (2, "b", 20), (2, "b", 21), (9, "d", None), (None, "c", None)]
    assert got == sorted(want, key=sort_key)


def test_duplicate_keys_reports_single_null_group(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (None,), (2,)], "id int")
    got = sorted((tuple(r) for r in duplicate_keys(df, ["id"]).collect()), key=sort_key)
    assert got == sorted([(1, 3), (None, 1)], key=sort_key)


def test_orphans_ignore_null_parent_keys(spark):
    child = spark.createDataFrame([("A",), ("B",), (None,)], "c string")
    parent = spark.createDataFrame([("A",), (None,)], "p string")
    got = [r.c for r in orphans(child, F.col("c"), parent, "p").collect()]
    assert got == ["B"]


def test_missing_references(spark):
    fact = spark.createDataFrame([(1, 1), (2, None), (3, 1), (None, 2), (1, 1)], "p long, c long")
    dim_p = spark.createDataFrame([(1,), (2,), (2,)], "p long")
    dim_c = spark.createDataFrame([(1,), (2,)], "c long")
    got = sorted((tuple(r) for r in missing_references(
        fact, [("p", dim_p, "p", 3), ("c", dim_c, "c", None)]).collect()), key=sort_key)
    assert got == sorted([(2, None), (3, 1), (None, 2)], key=sort_key)


def test_split_composite_key_and_defaults(spark):
    from strata.operators.cleanse import fill_defaults, split_composite_key
    from strata.plans.silver import PRODUCT_KEY_PARTS
    df = spark.createDataFrame([("CO-RF-FR-R92B", None), ("AB", -5)], "prd_key string, cost int")
    out = fill_defaults(split_composite_key(df, "prd_key", PRODUCT_KEY_PARTS), {"cost": 0})
    assert [tuple(r) for r in out.select("cat_id", "prd_key", "cost").collect()] == [
        ("CO_RF", "FR-R92B", 0), ("AB", "", -5)]


def test_derive_end_dates(spark):
    import datetime as dt

    from strata.operators.history import derive_end_dates
    d = dt.date
    rows = [("K", 1, d(2011, 7, 1), d(2000, 1, 1)), ("K", 2, d(2012, 7, 1), None),
            ("K", 3, d(2013, 7, 1), None), ("L", 4, d(2013, 1, 1), None), ("L", 5, d(2013, 1, 1), None)]
    df = spark.createDataFrame(rows, "k string, id int, start date, end date")
    out = {r.id: r.end for r in derive_end_dates(df, ["k"], "start", ["id"], "end").collect()}
    assert out == {1: d(2012, 6, 30), 2: d(2013, 6, 30), 3: None, 4: d(2012, 12, 31), 5: None}


def test_conform_schema_lenient_and_strict(spark):
    from pyspark.sql import types as T

    from strata.operators.cleanse import conform_schema
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("d", T.DateType()),
                           T.StructField("s", T.StringType())])
    df = spark.createDataFrame([(" 7 ", "2020-01-02", "ok"), ("x", "2020/01/02", "y" * 60)],
                               "n string, d string, s string")
    rows = [tuple(r) for r in conform_schema(df, schema).collect()]
    assert rows[0][:2] == (7, __import__("datetime").date(2020, 1, 2))
    assert rows[1][:2] == (None, None)
    with pytest.raises(Exception):
        conform_schema(df, schema, strict=True).collect()


def test_preview_changes_shows_old_beside_new(spark):
    from strata.functions import normalize_country
    from strata.operators.cleanse import preview_changes
    df = spark.createDataFrame([(" de",), ("UK",), (None,)], "cntry string")
    got = [tuple(r) for r in preview_changes(df, {"cntry": normalize_country("cntry")}).collect()]
    assert got == [(" de", "Germany"), ("UK", "UK"), (None, "n/a")]


def test_dense_index_spreads_a_group_of_copies(spark):
    rows = [("same", 1)] * 3000 + [(f"k{i:04d}", i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, v int")
    indexed = dense_index(df, [asc("k"), asc("v")], "idx", num_partitions=8)
    sizes = [r["count"] for r in indexed.df.groupBy(F.spark_partition_id()).count().collect()]
    assert sorted(r.idx for r in indexed.df.collect()) == list(range(1, len(rows) + 1))
    assert max(sizes) < 3000


def test_dense_index_with_coalesced_ranges(spark):
    saved = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "200")
        rows = make_rows(900, seed=9)
        df = spark.createDataFrame(rows, SCHEMA).repartition(7)
        indexed = dense_index(df, [asc("k"), desc("v"), asc("t"), asc("w")], "idx")
        got = indexed.df.orderBy("idx").collect()
        parts = indexed.df.select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", saved)
    assert [r.idx for r in got] == list(range(1, len(rows) + 1))
    assert [py_order(tuple(r)[:4]) for r in got] == sorted(py_order(r) for r in rows)
    assert parts < 200
