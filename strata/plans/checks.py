"""Data-quality checks over the raw feeds and the silver tables.

Each function takes DataFrames (raw feeds unless stated) and returns the
violating rows or the values to review. The checks mostly inspect the raw
feeds, where defects are expected, so the cleansing rules can be reviewed
against real input before a silver load. ``silver_audit`` runs all of them and
counts their rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.codes import ERP_GENDER, map_codes, normalize_country
from strata.functions.parsing import ntz_literal, parse_compact_date, parse_int, parse_iso_date
from strata.functions.text import remove_separator, strip_prefix
from strata.operators.cleanse import preview_changes
from strata.operators.ordering import asc, desc, rank_within
from strata.operators.quality import distinct_values, duplicate_keys, orphans, padded_rows
from strata.plans.silver import CUSTOMER_TIEBREAK, DEFAULT_AS_OF, repaired_sales
from strata.plans.silver import SILVER_CTES as _SILVER
from strata.plans.sqltext import AS_OF_SQL as _AS_OF
from strata.plans.sqltext import sql_code as _code
from strata.plans.sqltext import sql_compact_date as _cd
from strata.plans.sqltext import sql_country as _country
from strata.plans.sqltext import sql_int as _int
from strata.plans.sqltext import sql_iso_date as _iso
from strata.plans.sqltext import sql_padded as _padded
from strata.plans.sqltext import sql_strip_nas as _nas
from strata.plans.sqltext import with_ctes as _with

# Birthdates before this day are reported for review.
EARLIEST_BIRTHDATE = dt.date(1945, 1, 1)

SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_COLUMNS = ("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                 "sls_due_dt", "sls_sales", "sls_quantity", "sls_price")


# Customers -----------------------------------------------------------------

def customer_key_check(customers: DataFrame) -> DataFrame:
    """Customer ids that repeat, and the group of rows without an id."""
    return duplicate_keys(customers, ["cst_id"])


def customer_superseded_rows(customers: DataFrame) -> DataFrame:
    """Rows that deduplication discards, with ``flag_last`` = their rank within their id."""
    order = [desc(parse_iso_date("cst_create_date"))] + [asc(c) for c in CUSTOMER_TIEBREAK]
    ranked = rank_within(customers.filter(F.col("cst_id").isNotNull()), ["cst_id"], order,
                         "flag_last")
    return ranked.filter(F.col("flag_last") > 1)


def customer_name_whitespace(customers: DataFrame) -> DataFrame:
    """Rows whose first or last name has leading or trailing spaces."""
    return padded_rows(customers, ["cst_firstname", "cst_lastname"]).select(
        "cst_id", "cst_key", "cst_firstname", "cst_lastname")


def customer_gender_domain(customers: DataFrame) -> DataFrame:
    """Distinct raw gender codes, NULL included."""
    return customers.select("cst_gndr").distinct()


def customer_marital_domain(customers: DataFrame) -> DataFrame:
    """Distinct raw marital status codes, NULL included."""
    return customers.select("cst_marital_status").distinct()


# Products ------------------------------------------------------------------

def product_key_check(products: DataFrame) -> DataFrame:
    """Product version ids that repeat, and the group of rows without an id."""
    return duplicate_keys(products, ["prd_id"])


def product_name_whitespace(products: DataFrame) -> DataFrame:
    """Rows whose product name has leading or trailing spaces."""
    return padded_rows(products, ["prd_nm"]).select("prd_id", "prd_nm")


def product_cost_check(products: DataFrame) -> DataFrame:
    """Rows whose cost is missing, not integer text, or negative (zero passes)."""
    cost = parse_int("prd_cost")
    return products.filter(cost.isNull() | (cost < 0)).select("prd_id", "prd_cost")


def product_line_domain(products: DataFrame) -> DataFrame:
    """Distinct raw product line codes, NULL included."""
    return products.select("prd_line").distinct()


def product_date_order(products: DataFrame) -> DataFrame:
    """Rows whose readable start date is after their readable end date."""
    return products.filter(parse_iso_date("prd_start_dt") > parse_iso_date("prd_end_dt"))


def product_version_overlaps(silver_products: DataFrame) -> DataFrame:
    """Silver product versions whose derived validity period is empty (end before start)."""
    return silver_products.filter(F.col("prd_end_dt") < F.col("prd_start_dt")).select(
        "prd_id", "cat_id", "prd_key", "prd_start_dt", "prd_end_dt")


# Sales ---------------------------------------------------------------------

def sales_compact_date_check(sales: DataFrame) -> DataFrame:
    """Raw dates that are zero, negative or not eight characters long (trailing spaces ignored).

    The three date columns are unpivoted into ``(date_column, value)`` in one
    scan. A value reading as the integer 0 is shown as NULL.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("date_column"), F.col(c).alias("value")) for c in SALES_DATE_COLUMNS
    ]))
    long_form = sales.select(pairs.alias("p")).select("p.*")
    as_int = parse_int("value", "long")
    bad = F.col("value").isNotNull() & (
        F.coalesce(as_int <= 0, F.lit(False)) | (F.length(F.rtrim("value")) != 8))
    return long_form.filter(bad).select(
        "date_column", F.when(F.coalesce(as_int == 0, F.lit(False)), F.lit(None).cast("string"))
        .otherwise(F.col("value")).alias("value"))


def sales_date_order(sales: DataFrame) -> DataFrame:
    """Lines ordered after they were shipped or after they were due."""
    order = parse_compact_date("sls_order_dt")
    late = (order > parse_compact_date("sls_ship_dt")) | (order > parse_compact_date("sls_due_dt"))
    return sales.filter(late).select(*SALES_COLUMNS)


def _typed_sales(sales: DataFrame) -> DataFrame:
    """The raw sales rows plus amount, quantity and price parsed once (``__s``, ``__q``, ``__p``)."""
    return sales.select("*", parse_int("sls_sales").alias("__s"),
                        parse_int("sls_quantity").alias("__q"),
                        parse_int("sls_price").alias("__p"))


def _inconsistent():
    s, q, p = F.col("__s"), F.col("__q"), F.col("__p")
    return (s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0)
            | (s.cast("long") != q.cast("long") * p.cast("long")))


def sales_amount_consistency(sales: DataFrame) -> DataFrame:
    """Distinct raw (amount, quantity, price) texts that break amount = quantity * price."""
    return (_typed_sales(sales).filter(_inconsistent())
            .select("sls_sales", "sls_quantity", "sls_price").distinct())


def sales_repair_preview(sales: DataFrame) -> DataFrame:
    """Every inconsistent line: raw amount and price beside the repaired values."""
    amount, price = repaired_sales(F.col("__s"), F.col("__q"), F.col("__p"))
    preview = preview_changes(_typed_sales(sales), {"sls_sales": amount, "sls_price": price},
                              where=_inconsistent(), keep=["sls_quantity"])
    return preview.select("old_sls_sales", "sls_quantity", "old_sls_price", "sls_sales",
                          "sls_price")


# ERP customers -------------------------------------------------------------

def demographics_orphans(demographics: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Demographic rows whose NAS-stripped key matches no cleansed CRM customer key."""
    found = orphans(demographics, strip_prefix("cid", "NAS"), silver_customers, "cst_key",
                    "cleaned_cid")
    return found.select(F.col("cid").alias("original_cid"), "cleaned_cid", "bdate", "gen")


def demographics_birthdate_range(demographics: DataFrame,
                                 as_of: dt.datetime = DEFAULT_AS_OF,
                                 earliest: dt.date = EARLIEST_BIRTHDATE) -> DataFrame:
    """Rows with a readable birthdate before ``earliest`` or after ``as_of``."""
    b = parse_iso_date("bdate")
    out = (b < F.lit(earliest)) | (b.cast("timestamp_ntz") > ntz_literal(as_of))
    return demographics.filter(out).select("cid", "bdate", "gen")


def demographics_gender_domain(demographics: DataFrame) -> DataFrame:
    """Distinct gender labels after standardisation."""
    return demographics.select(map_codes("gen", ERP_GENDER).alias("gen")).distinct()


def location_orphans(locations: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Location rows whose dash-free key matches no cleansed CRM customer key."""
    found = orphans(locations, remove_separator("cid", "-"), silver_customers, "cst_key",
                    "cleaned_cid")
    return found.select(F.col("cleaned_cid").alias("cid"), "cntry")


def location_country_preview(locations: DataFrame) -> DataFrame:
    """Each raw country beside its standardised name (a dry run of the rule)."""
    return preview_changes(locations, {"cntry": normalize_country("cntry")})


def erp_key_duplicates(demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Aligned ERP customer keys occurring more than once per feed (they fan out dimensions)."""
    keys = (demographics.select(F.lit("erp_cust_az12").alias("table_name"),
                                strip_prefix("cid", "NAS").alias("cid"))
            .unionByName(locations.select(F.lit("erp_loc_a101").alias("table_name"),
                                          remove_separator("cid", "-").alias("cid"))))
    return duplicate_keys(keys.filter(F.col("cid").isNotNull()), ["table_name", "cid"],
                          report_null=False)


# Categories ----------------------------------------------------------------

def category_whitespace(categories: DataFrame) -> DataFrame:
    """Category rows with padding in category, subcategory or maintenance flag."""
    return padded_rows(categories, ["cat", "subcat", "maintenance"]).select(
        "id", "cat", "subcat", "maintenance")


def category_domains(categories: DataFrame) -> DataFrame:
    """Distinct raw values of category, subcategory and maintenance flag, in one scan."""
    return distinct_values(categories, ["cat", "subcat", "maintenance"])


# Reference SQL (DuckDB) -------------------------------------------------------


CUSTOMER_KEY_CHECK_SQL = """
SELECT cst_id, count(*) AS duplicate_count FROM crm_cust_info
GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL"""

CUSTOMER_SUPERSEDED_ROWS_SQL = f"""
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
       cst_create_date, CAST(flag_last AS INTEGER) AS flag_last
FROM (SELECT *, row_number() OVER (
        PARTITION BY cst_id
        ORDER BY {_iso('cst_create_date')} DESC NULLS LAST,
                 {", ".join(f"{c} ASC NULLS FIRST" for c in CUSTOMER_TIEBREAK)}) AS flag_last
      FROM crm_cust_info WHERE cst_id IS NOT NULL) r
WHERE flag_last > 1"""

CUSTOMER_NAME_WHITESPACE_SQL = f"""
SELECT cst_id, cst_key, cst_firstname, cst_lastname FROM crm_cust_info
WHERE {_padded('cst_firstname')} OR {_padded('cst_lastname')}"""

CUSTOMER_GENDER_DOMAIN_SQL = "SELECT DISTINCT cst_gndr FROM crm_cust_info"
CUSTOMER_MARITAL_DOMAIN_SQL = "SELECT DISTINCT cst_marital_status FROM crm_cust_info"

PRODUCT_KEY_CHECK_SQL = """
SELECT prd_id, count(*) AS duplicate_count FROM crm_prd_info
GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL"""

PRODUCT_NAME_WHITESPACE_SQL = f"SELECT prd_id, prd_nm FROM crm_prd_info WHERE {_padded('prd_nm')}"

PRODUCT_COST_CHECK_SQL = f"""
SELECT prd_id, prd_cost FROM crm_prd_info
WHERE {_int('prd_cost')} IS NULL OR {_int('prd_cost')} < 0"""

PRODUCT_LINE_DOMAIN_SQL = "SELECT DISTINCT prd_line FROM crm_prd_info"

PRODUCT_DATE_ORDER_SQL = f"""
SELECT * FROM crm_prd_info WHERE {_iso('prd_start_dt')} > {_iso('prd_end_dt')}"""

PRODUCT_VERSION_OVERLAPS_SQL = _with(
    {"silver_products": _SILVER["silver_products"]},
    "SELECT prd_id, cat_id, prd_key, prd_start_dt, prd_end_dt FROM silver_products "
    "WHERE prd_end_dt < prd_start_dt")

SALES_COMPACT_DATE_CHECK_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS date_column,
       CASE WHEN {_int(c, 'BIGINT')} = 0 THEN NULL ELSE {c} END AS value
FROM crm_sales_details
WHERE {c} IS NOT NULL AND (coalesce({_int(c, 'BIGINT')} <= 0, false)
                           OR length(rtrim({c}, ' ')) <> 8)""" for c in SALES_DATE_COLUMNS)

SALES_DATE_ORDER_SQL = f"""
SELECT * FROM crm_sales_details
WHERE {_cd('sls_order_dt')} > {_cd('sls_ship_dt')} OR {_cd('sls_order_dt')} > {_cd('sls_due_dt')}"""

_INCONSISTENT = f"""
  s IS NULL OR q IS NULL OR p IS NULL OR s <= 0 OR q <= 0 OR p <= 0 OR s <> q * p"""
_TYPED_SALES = f"""
  SELECT *, CAST({_int('sls_sales')} AS BIGINT) AS s, CAST({_int('sls_quantity')} AS BIGINT) AS q,
         CAST({_int('sls_price')} AS BIGINT) AS p FROM crm_sales_details"""

SALES_AMOUNT_CONSISTENCY_SQL = f"""
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM ({_TYPED_SALES}) t
WHERE {_INCONSISTENT}"""

SALES_REPAIR_PREVIEW_SQL = f"""
SELECT sls_sales AS old_sls_sales, sls_quantity, sls_price AS old_sls_price,
       CASE WHEN s IS NULL OR s <= 0 OR s <> q * abs(p) THEN q * abs(p) ELSE s END AS sls_sales,
       CASE WHEN p IS NULL OR p <= 0 THEN (CASE WHEN q <> 0 THEN abs(s) // q END) ELSE p END
         AS sls_price
FROM ({_TYPED_SALES}) t
WHERE {_INCONSISTENT}"""

DEMOGRAPHICS_ORPHANS_SQL = _with(
    {"silver_customers": _SILVER["silver_customers"]},
    f"""SELECT cid AS original_cid, {_nas('cid')} AS cleaned_cid, bdate, gen
FROM erp_cust_az12
WHERE {_nas('cid')} IS NOT NULL
  AND {_nas('cid')} NOT IN (SELECT cst_key FROM silver_customers WHERE cst_key IS NOT NULL)""")

DEMOGRAPHICS_BIRTHDATE_RANGE_SQL = f"""
SELECT cid, bdate, gen FROM erp_cust_az12
WHERE {_iso('bdate')} < DATE '1945-01-01' OR CAST({_iso('bdate')} AS TIMESTAMP) > {_AS_OF}"""

DEMOGRAPHICS_GENDER_DOMAIN_SQL = f"SELECT DISTINCT {_code('gen', ERP_GENDER)} AS gen FROM erp_cust_az12"

LOCATION_ORPHANS_SQL = _with(
    {"silver_customers": _SILVER["silver_customers"]},
    """SELECT replace(cid, '-', '') AS cid, cntry FROM erp_loc_a101
WHERE replace(cid, '-', '') IS NOT NULL
  AND replace(cid, '-', '') NOT IN (SELECT cst_key FROM silver_customers WHERE cst_key IS NOT NULL)""")

LOCATION_COUNTRY_PREVIEW_SQL = f"SELECT cntry AS old_cntry, {_country('cntry')} AS cntry FROM erp_loc_a101"

ERP_KEY_DUPLICATES_SQL = f"""
SELECT table_name, cid, count(*) AS duplicate_count FROM (
  SELECT 'erp_cust_az12' AS table_name, {_nas('cid')} AS cid FROM erp_cust_az12
  UNION ALL
  SELECT 'erp_loc_a101' AS table_name, replace(cid, '-', '') AS cid FROM erp_loc_a101) k
WHERE cid IS NOT NULL
GROUP BY table_name, cid HAVING count(*) > 1"""

CATEGORY_WHITESPACE_SQL = f"""
SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2
WHERE {_padded('cat')} OR {_padded('subcat')} OR {_padded('maintenance')}"""

CATEGORY_DOMAINS_SQL = """
SELECT DISTINCT 'cat' AS column_name, cat AS value FROM erp_px_cat_g1v2
UNION SELECT DISTINCT 'subcat', subcat FROM erp_px_cat_g1v2
UNION SELECT DISTINCT 'maintenance', maintenance FROM erp_px_cat_g1v2"""

_DATE_FAIL = "{c} IS NOT NULL AND (CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END) IS NULL"
_INT_FAIL = "{c} IS NOT NULL AND {parsed} IS NULL"


def _conform_row(c: str, kind: str) -> str:
    if kind == "text":
        failed = "0"
    elif kind == "int":
        failed = f"count(*) FILTER (WHERE {_INT_FAIL.format(c=c, parsed=_int(c))})"
    else:
        failed = f"count(*) FILTER (WHERE {_DATE_FAIL.format(c=c)})"
    return (f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"CAST({failed} AS BIGINT) AS failed, "
            f"count(*) FILTER (WHERE length({c}) > 50) AS over_width FROM crm_sales_details")


SALES_CONFORM_KINDS = {"sls_ord_num": "text", "sls_prd_key": "text", "sls_cust_id": "int",
                       "sls_order_dt": "compact_date", "sls_ship_dt": "compact_date",
                       "sls_due_dt": "compact_date", "sls_sales": "int", "sls_quantity": "int",
                       "sls_price": "int"}

SALES_CONFORM_SQL = "\nUNION ALL\n".join(_conform_row(c, k) for c, k in SALES_CONFORM_KINDS.items())
