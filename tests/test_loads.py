"""Warehouse refreshes: declared schemas, idempotence, failure safety, feed ingest."""

from __future__ import annotations

import os

import pytest
from strata.plans import loads


def table_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_spread_only_touches_under_split_scans(spark):
    from collections import Counter

    from conftest import rows_of
    from strata.sources.feeds import spread
    one = spark.createDataFrame([(i, f"v{i % 5}") for i in range(500)], "id int, v string").coalesce(1)
    spread_out = spread(one, min_partitions=4)
    assert spread_out.rdd.getNumPartitions() == 4
    assert Counter(rows_of(spread_out)) == Counter(rows_of(one))
    many = one.repartition(6)
    assert spread(many, min_partitions=4) is many
    by_key = spread(one, min_partitions=4, by=["v"])
    assert Counter(rows_of(by_key)) == Counter(rows_of(one))
