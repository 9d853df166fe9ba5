"""Property tests: the Spark parsers agree with plain-Python statements of their rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.functions import parse_compact_date, parse_int

INT_RE = re.compile(r"-?[0-9]+")


def python_int(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not INT_RE.fullmatch(t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def python_compact_date(text):
    if text is None or len(text) != 8 or not text.isascii() or not text.isdigit():
        return None
    try:
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None


int_texts = st.one_of(
    st.none(),
    st.text(alphabet=" -+.,e0123456789a\t", max_size=14),
    st.integers(-2**40, 2**40).map(str),
    st.tuples(st.sampled_from(["", " ", "  "]), st.integers(-2**33, 2**33),
              st.sampled_from(["", " "])).map(lambda t: f"{t[0]}{t[1]}{t[2]}"),
)

date_texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789 -", max_size=10),
    st.dates(dt.date(1000, 1, 1), dt.date(9999, 12, 31)).map(lambda d: d.strftime("%Y%m%d")),
    st.tuples(st.integers(1000, 9999), st.integers(0, 13), st.integers(0, 32))
      .map(lambda t: f"{t[0]:04d}{t[1]:02d}{t[2]:02d}"),
)

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(int_texts, min_size=1, max_size=60))
def test_parse_int_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_int("v")).collect()]
    assert got == [python_int(t) for t in texts]


@SETTINGS
@given(st.lists(date_texts, min_size=1, max_size=60))
def test_parse_compact_date_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_compact_date("v")).collect()]
    assert got == [python_compact_date(t) for t in texts]


def test_product_validity_periods_do_not_overlap(spark):
    from pyspark.sql import functions as F

    from conftest import data_dir
    from strata import jobs
    versions = jobs.silver_products(spark, data_dir("odd")).filter(F.col("prd_start_dt").isNotNull())
    a = versions.alias("a")
    b = versions.alias("b")
    overlapping = a.join(b, (F.col("a.cat_id") == F.col("b.cat_id"))
                         & (F.col("a.prd_key") == F.col("b.prd_key"))
                         & (F.col("a.prd_start_dt") < F.col("b.prd_start_dt"))
                         & (F.col("a.prd_end_dt").isNull()
                            | (F.col("a.prd_end_dt") >= F.col("b.prd_start_dt"))))
    assert overlapping.count() == 0


def test_fact_keeps_every_sale_once_when_lookup_keys_are_unique(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from strata.plans.gold import build_star
    d = dt.date(2013, 1, 1)
    ts = dt.datetime(2025, 1, 1, 12)
    customers = spark.createDataFrame(
        [(1, "AW1", "A", "B", "Single", "Male", "2013-01-01", ts),
         (2, "AW2", "C", "D", "n/a", "n/a", None, ts)],
        "cst_id long, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date string, dwh_create_date timestamp_ntz")
    demographics = spark.createDataFrame([("AW1", d, "Female", ts)],
                                         "cid string, bdate date, gen string, dwh_create_date timestamp_ntz")
    locations = spark.createDataFrame([("AW2", "Germany", ts)],
                                      "cid string, cntry string, dwh_create_date timestamp_ntz")
    products = spark.createDataFrame(
        [(10, "AB_CD", "P1", "one", 5, "Road", d, None, ts),
         (11, "AB_CD", "P2", "two", 0, "n/a", None, None, ts)],
        "prd_id long, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt date, prd_end_dt date, dwh_create_date timestamp_ntz")
    categories = spark.createDataFrame([("AB_CD", "Cat", "Sub", "Yes", ts)],
                                       "id string, cat string, subcat string, maintenance string, "
                                       "dwh_create_date timestamp_ntz")
    sales = spark.createDataFrame(
        [("SO1", "P1", 1, d, d, d, 10, 1, 10, ts), ("SO1", "P1", 1, d, d, d, 10, 1, 10, ts),
         ("SO2", "P2", None, None, None, None, None, None, None, ts),
         ("SO3", "ZZ", 9, d, d, d, 5, 1, 5, ts)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, "
        "dwh_create_date timestamp_ntz")
    star = build_star({"crm_cust_info": customers, "erp_cust_az12": demographics,
                       "erp_loc_a101": locations, "crm_prd_info": products,
                       "erp_px_cat_g1v2": categories, "crm_sales_details": sales})
    fact = star.fact_sales
    assert fact.count() == sales.count()
    assert fact.filter(F.col("product_key").isNull()).count() == 1
    assert fact.filter(F.col("customer_key").isNull()).count() == 2
