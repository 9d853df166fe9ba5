"""Customer profiles with their periods, on versions made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from strata.operators.history import validity_periods
from strata.plans.customer_history import customer_history
from strata.schemas import BRONZE

D = dt.date


def test_hand_worked_history(spark):
    ann = lambda last, day, status="S": (1, "AW1", " Ann", last, status, "F", day)
    rows = [
        ann("Lee", "2020-01-10"), ann("Lee", "2020-03-01"),           # unchanged: one period
        ann("Ray", "2020-06-01", "m"), ann("Ray", "2020-06-01", "M "),  # married; the same day twice, codes alike
        ann("Lee", "2021-02-15"),                                     # the earlier name and status return
        ann("Old", None), ann("Older", "2020/01/01"),                 # no readable date: others have one
        (2, "AW2", None, "Ng", None, None, "not a date"),             # only an undated version
        (None, "AW3", "No", "Id", "S", "M", "2020-01-01"),
    ]
    periods = [tuple(r) for r in customer_history(spark.createDataFrame(rows, BRONZE["crm_cust_info"])).collect()]
    assert sorted(periods, key=str) == [
        (1, "AW1", "Ann", "Lee", "Single", "Female", D(2020, 1, 10), D(2020, 5, 31)),
        (1, "AW1", "Ann", "Lee", "Single", "Female", D(2021, 2, 15), None),
        (1, "AW1", "Ann", "Ray", "Married", "Female", D(2020, 6, 1), D(2021, 2, 14)),
        (2, "AW2", None, "Ng", "n/a", "n/a", None, None)]


def test_periods_tile_time_and_keep_every_value(spark):
    rng = random.Random(5)
    versions = {(k, D(2020, 1, 1) + dt.timedelta(rng.randrange(60))): rng.choice("ab") if rng.random() < .8 else None
                for k in range(20) for _ in range(12)}
    df = spark.createDataFrame([(k, v, day) for (k, day), v in versions.items()], "k int, v string, day date")
    periods = validity_periods(df, "k", ["v"], "day", "until").collect()
    for k in range(20):
        own = sorted((p for p in periods if p.k == k), key=lambda p: p.day)
        assert own[0].day == min(d for key, d in versions if key == k) and own[-1].until is None
        for p, q in zip(own, own[1:]):
            assert p.until == q.day - dt.timedelta(1) and p.v != q.v
        for (key, day), v in versions.items():
            if key == k:
                assert [p.v for p in own if p.day <= day and (p.until is None or day <= p.until)] == [v]
