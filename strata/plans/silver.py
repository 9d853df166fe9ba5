"""Silver layer: cleansed, typed copies of the six feeds.

Each builder takes the raw (bronze) DataFrame and the load time ``as_of`` and
returns the silver table with its declared column order. Only customers and
products need a shuffle: customers keep one survivor per id (a map-side
combined aggregate), products derive end dates from the next version (a global
index and an even equi-join). Sales and the three ERP tables are projections;
sales input that arrives in fewer splits than cores is spread first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.codes import (
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    map_codes,
    normalize_country,
)
from strata.functions.parsing import (
    ntz_literal,
    parse_compact_date,
    parse_int,
    parse_iso_date,
    to_int32,
)
from strata.functions.text import remove_separator, strip_prefix
from strata.operators.cleanse import (
    audit_stamp,
    drop_null_keys,
    fill_defaults,
    split_composite_key,
    trim_columns,
)
from strata.operators.dedup import keep_first, newest_first, smallest_first
from strata.operators.history import derive_end_dates
from strata.sources.feeds import spread

# Load time used by the reproducible warehouse runs.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, 12, 0, 0)

# Customer columns that break ties between versions of one id, in order.
CUSTOMER_TIEBREAK = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status",
                     "cst_gndr", "cst_create_date")

# Product columns that order versions of one key with the same start date.
PRODUCT_TIEBREAK = ("prd_id", "prd_nm", "prd_cost", "prd_line")

# Oldest birthdate kept, in years before the load time.
MAX_AGE_YEARS = 100


# Name columns trimmed during cleansing.
CUSTOMER_NAMES = ("cst_firstname", "cst_lastname")

# The raw product key: characters 1-5 are the category id (with '_' for '-'),
# characters 7 onwards the product number.
PRODUCT_KEY_PARTS = {"cat_id": (1, 5, "->_"), "prd_key": (7, None, None)}


def stamp(as_of: dt.datetime) -> Column:
    """The load stamp column ``dwh_create_date``."""
    return ntz_literal(as_of).alias("dwh_create_date")


_RANK_DATE = "__cst_date"


def customer_rank() -> list[Column]:
    """Preference among versions of a customer id: newest readable date, then smallest text.

    Reads the parsed date column added by ``latest_customers``.
    """
    return newest_first(F.col(_RANK_DATE)) + smallest_first(CUSTOMER_TIEBREAK)


def latest_customers(raw: DataFrame) -> DataFrame:
    """The surviving raw row per non-NULL ``cst_id`` (raw columns, unchanged).

    Valid on batch and streaming input. The date is parsed once per row into a
    helper column that the rank reads and the result drops.
    """
    typed = drop_null_keys(raw, ["cst_id"]).withColumn(
        _RANK_DATE, parse_iso_date("cst_create_date"))
    return keep_first(typed, ["cst_id"], customer_rank()).drop(_RANK_DATE)


def customer_dedup_preview(raw: DataFrame) -> DataFrame:
    """Dry run of deduplication: the surviving row per id, names trimmed, codes raw."""
    return trim_columns(latest_customers(raw), CUSTOMER_NAMES).select(
        "cst_id", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr",
        "cst_create_date")


def cleanse_customers(latest: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trim names and spell out codes of already de-duplicated customer rows; columns to ``keep`` follow unchanged."""
    return trim_columns(latest, CUSTOMER_NAMES).select(
        "cst_id", "cst_key", "cst_firstname", "cst_lastname",
        map_codes("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        map_codes("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        "cst_create_date", *keep,
    )


def silver_customers(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per customer id: newest version, trimmed names, spelled-out codes."""
    return audit_stamp(cleanse_customers(latest_customers(raw)), as_of)


def silver_products(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, *, materialize: bool = True) -> DataFrame:
    """All product versions with split keys, default cost, line label and validity dates.

    A version ends the day before the next version of the same full raw key
    starts (versions ordered by start date, NULL first, then ``prd_id``, then the
    other columns, so that the order is always the same); the last version stays open. The feed's own end date is not trusted. The key is
    split after the history is derived, so a product number listed under two
    category prefixes keeps two histories. ``materialize=False`` derives the
    history within the query, without a checkpoint (see ``derive_end_dates``).
    """
    typed = raw.select(
        "prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line",
        parse_iso_date("prd_start_dt").alias("prd_start_dt"),
    )
    history = derive_end_dates(typed, ["prd_key"], "prd_start_dt", PRODUCT_TIEBREAK, "prd_end_dt", in_place=not materialize)
    split = split_composite_key(history, "prd_key", PRODUCT_KEY_PARTS)
    filled = fill_defaults(split, {"prd_cost": "0"})
    return filled.select(
        "prd_id", "cat_id", "prd_key", "prd_nm",
        parse_int("prd_cost").alias("prd_cost"),
        map_codes("prd_line", PRODUCT_LINE).alias("prd_line"),
        "prd_start_dt", "prd_end_dt",
        stamp(as_of),
    )


def repaired_sales(amount: Column, quantity: Column, price: Column) -> tuple[Column, Column]:
    """Repaired (amount, price) as 64-bit values, both computed from the original values.

    The amount becomes quantity * |price| when it is NULL, not positive, or
    differs from that product (an unknown comparison keeps it). The price
    becomes |amount| / quantity, truncated toward zero and NULL for a zero
    quantity, when it is NULL or not positive.
    """
    a, q, p = amount.cast("long"), quantity.cast("long"), price.cast("long")
    expected = q * F.abs(p)
    new_amount = F.when(a.isNull() | (a <= 0) | (a != expected), expected).otherwise(a)
    new_price = F.when(p.isNull() | (p <= 0),
                       _truncated_div(F.abs(a), F.nullif(q, F.lit(0)))).otherwise(p)
    return new_amount, new_price


def _truncated_div(n: Column, d: Column) -> Column:
    """Integer division truncated toward zero (SQL ``div``); NULL when ``d`` is NULL."""
    return F.call_function("div", n, d)


# Sales columns every fact query reads (the two lookup keys).
SALES_LOOKUP_KEYS = ("sls_prd_key", "sls_cust_id")


def silver_sales(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, *,
                 spread_input: bool = True, spread_by: tuple[str, ...] | None = None) -> DataFrame:
    """Typed sales lines: parsed dates, repaired amount and price, quantity as delivered.

    An under-split batch input is first spread over the cores (see
    ``spread``): by all columns when the whole table is materialised, or by
    ``spread_by`` when the result feeds queries that read only some columns,
    so that column pruning still reaches the scan.
    """
    source = spread(raw, by=spread_by) if spread_input else raw
    return cleanse_sales(source).select("*", stamp(as_of))


def cleanse_sales(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver sales columns without the load stamp (two projections, no shuffle); columns to ``keep`` follow unchanged.

    The texts are parsed once in a first projection and the repairs read the
    parsed values, so each regex runs once per value and the plan stays small
    (the optimizer does not inline an expensive expression used several times).
    """
    parsed = raw.select(
        "sls_ord_num", "sls_prd_key",
        parse_int("sls_cust_id").alias("sls_cust_id"),
        parse_compact_date("sls_order_dt").alias("sls_order_dt"),
        parse_compact_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_compact_date("sls_due_dt").alias("sls_due_dt"),
        parse_int("sls_sales").alias("__a"),
        parse_int("sls_quantity").alias("sls_quantity"),
        parse_int("sls_price").alias("__p"), *keep,
    )
    amount, price = repaired_sales(F.col("__a"), F.col("sls_quantity"), F.col("__p"))
    return parsed.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
        to_int32(amount).alias("sls_sales"),
        "sls_quantity",
        to_int32(price).alias("sls_price"), *keep,
    )


def plausible_birthdate(bdate: Column, as_of: dt.datetime, max_years: int = MAX_AGE_YEARS) -> Column:
    """The date if it lies between ``as_of`` minus ``max_years`` and ``as_of``, else NULL."""
    now = ntz_literal(as_of)
    ts = bdate.cast("timestamp_ntz")
    earliest = now - F.make_ym_interval(F.lit(max_years), F.lit(0))
    return F.when((ts >= earliest) & (ts <= now), bdate)


def silver_demographics(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """ERP demographics: key aligned to CRM, implausible birthdates removed, gender spelled out."""
    return raw.select(
        strip_prefix("cid", "NAS").alias("cid"),
        plausible_birthdate(parse_iso_date("bdate"), as_of).alias("bdate"),
        map_codes("gen", ERP_GENDER).alias("gen"),
        stamp(as_of),
    )


def silver_locations(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """ERP locations: dash-free customer key and country names."""
    return raw.select(
        remove_separator("cid", "-").alias("cid"),
        normalize_country("cntry").alias("cntry"),
        stamp(as_of),
    )


def silver_categories(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """ERP categories copied unchanged, with the load stamp."""
    return raw.select("id", "cat", "subcat", "maintenance", stamp(as_of))


def build_silver(feeds: dict[str, DataFrame], as_of: dt.datetime = DEFAULT_AS_OF, *,
                 materialize: bool = True) -> dict[str, DataFrame]:
    """All six silver tables from the raw feeds, keyed by table name.

    ``materialize=False`` builds them for direct querying rather than for
    writing, leaving the sales scan prunable (see ``silver_sales``).
    """
    return {
        "crm_cust_info": silver_customers(feeds["crm_cust_info"], as_of),
        "crm_prd_info": silver_products(feeds["crm_prd_info"], as_of, materialize=materialize),
        "crm_sales_details": silver_sales(
            feeds["crm_sales_details"], as_of,
            spread_by=None if materialize else SALES_LOOKUP_KEYS),
        "erp_cust_az12": silver_demographics(feeds["erp_cust_az12"], as_of),
        "erp_loc_a101": silver_locations(feeds["erp_loc_a101"], as_of),
        "erp_px_cat_g1v2": silver_categories(feeds["erp_px_cat_g1v2"], as_of),
    }


# Reference SQL (DuckDB) -------------------------------------------------------

def _silver_cte_sql():
    from strata.plans.sqltext import (
        AS_OF_SQL, sql_code, sql_compact_date, sql_country, sql_int, sql_iso_date, sql_strip_nas,
    )
    tiebreak = ", ".join(f"{c} ASC NULLS FIRST" for c in CUSTOMER_TIEBREAK)
    customers = f"""
  SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname,
         trim(cst_lastname, ' ') AS cst_lastname,
         {sql_code('cst_marital_status', MARITAL_STATUS)} AS cst_marital_status,
         {sql_code('cst_gndr', CRM_GENDER)} AS cst_gndr,
         cst_create_date, {AS_OF_SQL} AS dwh_create_date
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cst_id
      ORDER BY {sql_iso_date('cst_create_date')} DESC NULLS LAST, {tiebreak}) AS rn
    FROM crm_cust_info WHERE cst_id IS NOT NULL) ranked
  WHERE rn = 1"""
    products = f"""
  SELECT prd_id, replace(substr(raw_key, 1, 5), '-', '_') AS cat_id,
         substr(raw_key, 7) AS prd_key, prd_nm,
         CASE WHEN prd_cost IS NULL THEN 0 ELSE {sql_int('prd_cost')} END AS prd_cost,
         {sql_code('prd_line', PRODUCT_LINE)} AS prd_line,
         prd_start_dt,
         CAST(lead(prd_start_dt) OVER (PARTITION BY raw_key
              ORDER BY prd_start_dt ASC NULLS FIRST, {", ".join(f"{c} ASC NULLS FIRST" for c in PRODUCT_TIEBREAK)}) - INTERVAL 1 DAY AS DATE)
           AS prd_end_dt,
         {AS_OF_SQL} AS dwh_create_date
  FROM (SELECT prd_id, prd_key AS raw_key, prd_nm, prd_cost, prd_line,
               {sql_iso_date('prd_start_dt')} AS prd_start_dt FROM crm_prd_info) typed"""
    sales = f"""
  SELECT sls_ord_num, sls_prd_key, {sql_int('sls_cust_id')} AS sls_cust_id,
         {sql_compact_date('sls_order_dt')} AS sls_order_dt,
         {sql_compact_date('sls_ship_dt')} AS sls_ship_dt,
         {sql_compact_date('sls_due_dt')} AS sls_due_dt,
         TRY_CAST(CASE WHEN a IS NULL OR a <= 0 OR a <> q * abs(p) THEN q * abs(p) ELSE a END
                  AS INTEGER) AS sls_sales,
         CAST(q AS INTEGER) AS sls_quantity,
         TRY_CAST(CASE WHEN p IS NULL OR p <= 0
                       THEN (CASE WHEN q <> 0 THEN abs(a) // q END) ELSE p END AS INTEGER)
           AS sls_price,
         {AS_OF_SQL} AS dwh_create_date
  FROM (SELECT *, CAST({sql_int('sls_sales')} AS BIGINT) AS a, CAST({sql_int('sls_quantity')} AS BIGINT) AS q,
               CAST({sql_int('sls_price')} AS BIGINT) AS p FROM crm_sales_details) s"""
    bdate = sql_iso_date('bdate')
    demographics = f"""
  SELECT {sql_strip_nas('cid')} AS cid,
         CASE WHEN CAST({bdate} AS TIMESTAMP) >= {AS_OF_SQL} - INTERVAL {MAX_AGE_YEARS} YEAR
               AND CAST({bdate} AS TIMESTAMP) <= {AS_OF_SQL} THEN {bdate} END AS bdate,
         {sql_code('gen', ERP_GENDER)} AS gen, {AS_OF_SQL} AS dwh_create_date
  FROM erp_cust_az12"""
    locations = f"""
  SELECT replace(cid, '-', '') AS cid, {sql_country('cntry')} AS cntry,
         {AS_OF_SQL} AS dwh_create_date
  FROM erp_loc_a101"""
    categories = f"""
  SELECT id, cat, subcat, maintenance, {AS_OF_SQL} AS dwh_create_date FROM erp_px_cat_g1v2"""
    return {
        "silver_customers": customers, "silver_products": products, "silver_sales": sales,
        "silver_demographics": demographics, "silver_locations": locations,
        "silver_categories": categories,
    }


# Common table expressions defining the six silver tables, for composed statements.
SILVER_CTES = _silver_cte_sql()

SILVER_CUSTOMERS_SQL = SILVER_CTES["silver_customers"]
SILVER_PRODUCTS_SQL = SILVER_CTES["silver_products"]
SILVER_SALES_SQL = SILVER_CTES["silver_sales"]
SILVER_DEMOGRAPHICS_SQL = SILVER_CTES["silver_demographics"]
SILVER_LOCATIONS_SQL = SILVER_CTES["silver_locations"]
SILVER_CATEGORIES_SQL = SILVER_CTES["silver_categories"]

# Dry run of customer deduplication: surviving row, names trimmed, codes raw.
CUSTOMER_DEDUP_PREVIEW_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY cst_id
    ORDER BY (CASE WHEN regexp_full_match(cst_create_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                   THEN TRY_CAST(cst_create_date AS DATE) END) DESC NULLS LAST,
             {", ".join(f"{c} ASC NULLS FIRST" for c in CUSTOMER_TIEBREAK)}) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL)
SELECT cst_id, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       cst_marital_status, cst_gndr, cst_create_date
FROM ranked WHERE rn = 1"""
