"""Near keys against the edit distance of every pair."""

from __future__ import annotations

import random

import pytest

from conftest import data_dir
from strata import jobs
from strata.operators.matching import nearest_keys
from strata.plans import silver
from strata.plans.orphan_matches import REFERENCES
from strata.sources.feeds import read_feeds


def distance(a: str, b: str) -> int:
    """0, 1, or 2 for anything further, by the first and last characters that differ."""
    if a == b:
        return 0
    head = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[head:], b[head:]
    return 1 if a[1:] == b[1:] or a[1:] == b or a == b[1:] else 2


def closest(key: str, known: set[str]) -> tuple:
    clean = lambda k: k.strip(" ").upper()
    far = {k: distance(clean(key), clean(k)) for k in known}
    low = min(far.values(), default=2)
    found = [k for k in known if far[k] == low] if low < 2 else []
    return (low if found else None, len(found), found[0] if len(found) == 1 else None)


def test_near_keys_equal_all_pairs(spark):
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("aBé ") for _ in range(rng.randrange(6)))
    own, known = {word() for _ in range(250)}, {word() for _ in range(40)}
    rows = nearest_keys(spark.createDataFrame([("g", k) for k in own] + [("other", "aa")], "g string, k string"),
                        spark.createDataFrame([("g", k) for k in known], "g string, k string"), "g", "k").collect()
    assert {(r.g, r.k, r.distance, r.candidates, r.likely) for r in rows} == (
        {("g", k, *closest(k, known)) for k in own} | {("other", "aa", None, 0, None)})
    assert {r.distance for r in rows} == {None, 0, 1} and len(rows) == len(own) + 1


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_orphans_of_all_feeds(spark, dataset):
    folder = data_dir(dataset)
    tables = silver.build_silver(read_feeds(spark, folder))
    keys = lambda feed, column, where="true": [r[0] for r in tables[feed].where(where).select(column).collect() if r[0] is not None]
    wanted = set()
    for feed, (column, parent, parent_key) in REFERENCES.items():
        known = set(keys(parent, parent_key, "prd_end_dt IS NULL" if parent == "crm_prd_info" else "true"))
        own = keys(feed, column)
        wanted |= {(feed, k, own.count(k), *closest(k, known)) for k in set(own) - known}
    rows = [tuple(r) for r in jobs.orphan_key_matches(spark, folder).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == wanted
