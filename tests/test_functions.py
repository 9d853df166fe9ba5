"""Golden cases for the column rules: parsers, code maps, key alignment, repairs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import (
    CRM_GENDER, ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE, map_codes, normalize_country,
    parse_compact_date, parse_int, parse_iso_date, prefer_source, remove_separator, strip_prefix,
)
from strata.plans.silver import plausible_birthdate, repaired_sales

AS_OF = dt.datetime(2025, 1, 1, 12, 0, 0)


def one_column(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_a_line_break_is_no_part_of_a_value(spark):
    assert one_column(spark, ["12\n"], parse_int) == [None]
    assert one_column(spark, ["20140131\n"], parse_compact_date) == [None]
    assert one_column(spark, ["2014-01-31\n"], parse_iso_date) == [None]


def test_parse_int_accepts_padded_digits_only(spark):
    values = [" 12 ", "-7", "0", "12.50", "n/a", "1e3", "2,325", "+5", "2147483648", "-2147483648", None, ""]
    assert one_column(spark, values, parse_int) == [12, -7, 0, None, None, None, None, None, None,
                                                     -2147483648, None, None]


def test_parse_compact_date(spark):
    values = ["20101229", "0", "5489", None, "20100230", "2010122", " 20101229", "00000000"]
    assert one_column(spark, values, parse_compact_date) == [
        dt.date(2010, 12, 29), None, None, None, None, None, None, None]


def test_parse_iso_date(spark):
    values = ["2014-06-03", "2014/06/03", "2014-6-3", "2014-02-30", None, " 2014-06-03"]
    assert one_column(spark, values, parse_iso_date) == [dt.date(2014, 6, 3), None, None, None,
                                                          None, None]


@pytest.mark.parametrize("mapping,cases", [
    (MARITAL_STATUS, {" s": "Single", "M": "Married", "X": "n/a", None: "n/a"}),
    (CRM_GENDER, {"f": "Female", "Male": "n/a", " M": "Male", "": "n/a"}),
    (ERP_GENDER, {" female": "Female", "M ": "Male", " ": "n/a", "MALE": "Male", None: "n/a"}),
    (PRODUCT_LINE, {"R ": "Road", "S": "Other Sales", None: "n/a", "m": "Mountain", "Z": "n/a"}),
])
def test_map_codes(spark, mapping, cases):
    got = one_column(spark, list(cases), lambda c: map_codes(c, mapping))
    assert got == list(cases.values())


def test_normalize_country(spark):
    cases = {" de": "Germany", "USA ": "United States", "us": "United States",
             " France ": "France", " ": "n/a", None: "n/a", "Ísland": "Ísland", "UK": "UK",
             " DE": " DE"}
    assert one_column(spark, list(cases), normalize_country) == list(cases.values())


def test_key_alignment(spark):
    assert one_column(spark, ["NASAW01", "NASNAS1", "AWNAS", "nasAW2", None],
                      lambda c: strip_prefix(c, "NAS")) == ["AW01", "NAS1", "AWNAS", "AW2", None]
    assert one_column(spark, ["AW-00-1", "AW001", None],
                      lambda c: remove_separator(c, "-")) == ["AW001", "AW001", None]


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "a string, b string")
    assert [r[0] for r in df.select(prefer_source("a", "b")).collect()] == ["Male", "Female", "n/a"]


def test_plausible_birthdate(spark):
    values = [dt.date(2025, 1, 1), dt.date(1925, 1, 2), dt.date(2025, 1, 2), dt.date(1925, 1, 1)]
    got = one_column(spark, values, lambda c: plausible_birthdate(c, AS_OF), "date")
    assert got == [dt.date(2025, 1, 1), dt.date(1925, 1, 2), None, None]


# (amount, quantity, price) -> (repaired amount, repaired price)
SALES_REPAIR_CASES = [
    ((20, 2, 10), (20, 10)), ((None, 2, 10), (20, 10)), ((-20, 2, 10), (20, 10)),
    ((25, 2, 10), (20, 10)), ((20, 2, None), (20, 10)), ((25, 2, None), (25, 12)),
    ((20, 2, -10), (20, 10)), ((30, 2, -10), (20, 15)), ((20, 2, 0), (0, 10)),
    ((None, 2, -10), (20, None)), ((-20, 2, None), (None, 10)), ((None, 2, None), (None, None)),
    ((20, 0, None), (20, None)), ((20, 0, 10), (0, 10)), ((20, -2, 10), (-20, 10)),
    ((-25, 2, None), (None, 12)), ((7, -2, -1), (-2, -3)),
]


def test_sales_repair_reads_original_values(spark):
    df = spark.createDataFrame([c for c, _ in SALES_REPAIR_CASES], "a int, q int, p int")
    amount, price = repaired_sales(F.col("a"), F.col("q"), F.col("p"))
    got = [(r[0], r[1]) for r in df.select(amount, price).collect()]
    assert got == [want for _, want in SALES_REPAIR_CASES]


def test_load_stamp_ignores_time_zones(spark):
    from strata.operators.cleanse import audit_stamp
    saved = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = audit_stamp(spark.createDataFrame([(1,)], "x int"), AS_OF)
        assert df.first().dwh_create_date == AS_OF
        born = spark.createDataFrame([(dt.date(1925, 1, 1),), (dt.date(1925, 1, 2),)], "b date")
        kept = [r[0] for r in born.select(plausible_birthdate(F.col("b"), AS_OF)).collect()]
        assert kept == [None, dt.date(1925, 1, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
