"""Checks of silver tables: before a strict load stores them, and after any load has.

``bad_rows`` finds what a strict load refuses: values that can't be read as their column's type, and
text wider than the declared columns. ``verify_silver`` reads the stored tables again and counts what
cleansing left.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.parsing import parse_compact_date, parse_int, parse_iso_date, to_int32
from strata.functions.text import has_padding, strip_prefix, width_exceeded
from strata.operators.quality import orphans
from strata.plans.silver import SILVER_CTES, latest_customers, repaired_sales, silver_locations
from strata.plans.sqltext import sql_padded, with_ctes
from strata.schemas import TEXT_WIDTH

# Birthdates outside these days are reported after a load.
BIRTHDATE_RANGE = (dt.date(1945, 1, 1), dt.date(2025, 1, 1))


def _any(conditions: list[Column]) -> Column:
    """True when a condition holds; unknown ones don't count."""
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conditions])


def _unread(column: str, value: Column) -> Column:
    return F.col(column).isNotNull() & value.isNull()


def _wide(*values: Column | str) -> list[Column]:
    return [width_exceeded(v, TEXT_WIDTH) for v in values]


def _unreadable_sales_date(column: str) -> Column:
    """True for text that is neither a date nor a number that stands for 'missing' (0 or a wrong length)."""
    number = parse_int(column)
    missing = F.coalesce((number == 0) | (number.isNotNull() & (F.length(column) != 8)), F.lit(False))
    return _unread(column, parse_compact_date(column)) & ~missing


def _bad_sales(raw: DataFrame) -> DataFrame:
    numbers = [parse_int(c) for c in ("sls_sales", "sls_quantity", "sls_price")]
    repaired = repaired_sales(*numbers)
    return raw.filter(_any(
        [_unread(c, parse_int(c)) for c in ("sls_cust_id", "sls_sales", "sls_quantity", "sls_price")]
        + [_unreadable_sales_date(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")]
        + [v.isNotNull() & to_int32(v).isNull() for v in repaired]
        + _wide("sls_ord_num", "sls_prd_key")))


def bad_rows(name: str, raw: DataFrame) -> DataFrame:
    """Raw rows of feed ``name`` that a strict silver load refuses, repeats included.

    Customer versions that the load would drop anyway are not judged. Birthdates out of range, the
    product end date that the load ignores, and sales dates that stand for 'missing' are not bad.
    """
    if name == "crm_cust_info":
        return latest_customers(raw).filter(_any(
            [_unread("cst_create_date", parse_iso_date("cst_create_date"))]
            + _wide("cst_key", F.trim("cst_firstname"), F.trim("cst_lastname"), "cst_create_date")))
    if name == "crm_prd_info":
        return raw.filter(_any(
            [_unread("prd_cost", parse_int("prd_cost")), _unread("prd_start_dt", parse_iso_date("prd_start_dt"))]
            + _wide(F.substring("prd_key", 7, 2_147_483_647), "prd_nm")))
    if name == "crm_sales_details":
        return _bad_sales(raw)
    if name == "erp_cust_az12":
        return raw.filter(_any([_unread("bdate", parse_iso_date("bdate"))] + _wide(strip_prefix("cid", "NAS"))))
    if name == "erp_loc_a101":
        return silver_locations(raw).filter(_any(_wide("cid", "cntry")))
    return raw.filter(_any(_wide("id", "cat", "subcat", "maintenance")))


def _counts(table: str, df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """One row per check over ``df``, all from one aggregate: a column counts rows or is a count itself."""
    totals = df.agg(*[c.alias(name) for name, c in checks.items()])
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.lit(table).alias("table_name"), F.col(n).alias("rows"))
        for n in checks])).alias("check")).select("check.*")


def verify_silver(silver: dict[str, DataFrame]) -> DataFrame:
    """Violating rows per check over the stored silver tables, and whether the check passed.

    Each table is scanned once for its row checks; orphans take one anti join each. NULL is a
    violation only for costs, amounts, quantities and prices.
    """
    customers, sales = silver["crm_cust_info"], silver["crm_sales_details"]
    numbers = ("sls_sales", "sls_quantity", "sls_price")
    not_positive = [F.col(c).isNull() | (F.col(c) <= 0) for c in numbers]
    product = F.col("sls_quantity").cast("long") * F.col("sls_price").cast("long")
    low, high = BIRTHDATE_RANGE
    parts = [
        _counts("crm_cust_info", customers, {
            "customer_duplicates": F.count("cst_id") - F.countDistinct("cst_id"),
            "customer_names": F.count_if(_any([has_padding("cst_firstname"), has_padding("cst_lastname")]))}),
        _counts("crm_prd_info", silver["crm_prd_info"], {
            "product_cost": F.count_if(F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)),
            "product_dates": F.count_if(F.col("prd_end_dt") < F.col("prd_start_dt"))}),
        _counts("crm_sales_details", sales, {
            "sales_dates": F.count_if(_any([F.col("sls_order_dt") > F.col("sls_ship_dt"),
                                            F.col("sls_order_dt") > F.col("sls_due_dt")])),
            "sales_amount": F.count_if(_any([*not_positive, F.col("sls_sales") != product]))}),
        _counts("erp_cust_az12", silver["erp_cust_az12"], {
            "birthdates": F.count_if((F.col("bdate") < F.lit(low)) | (F.col("bdate") > F.lit(high)))}),
        _counts("erp_px_cat_g1v2", silver["erp_px_cat_g1v2"], {
            "category_spaces": F.count_if(_any([has_padding(c) for c in ("cat", "subcat", "maintenance")]))}),
    ]
    parts += [_counts(table, orphans(silver[table], F.col("cid"), customers, "cst_key"),
                      {name: F.count(F.lit(1))})
              for name, table in (("demographics_orphans", "erp_cust_az12"), ("location_orphans", "erp_loc_a101"))]
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("rows") == 0)


# Reference SQL (DuckDB) -------------------------------------------------------

_VERIFIED = (
    ("customer_duplicates", "crm_cust_info",
     "SELECT unnest(range(count(*) - 1)) FROM silver_customers GROUP BY cst_id"),
    ("customer_names", "crm_cust_info", f"""SELECT 1 FROM silver_customers
      WHERE {sql_padded('cst_firstname')} OR {sql_padded('cst_lastname')}"""),
    ("product_cost", "crm_prd_info", "SELECT 1 FROM silver_products WHERE prd_cost IS NULL OR prd_cost < 0"),
    ("product_dates", "crm_prd_info", "SELECT 1 FROM silver_products WHERE prd_end_dt < prd_start_dt"),
    ("sales_dates", "crm_sales_details",
     "SELECT 1 FROM silver_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt"),
    ("sales_amount", "crm_sales_details", """SELECT 1 FROM silver_sales
      WHERE coalesce(sls_sales, 0) <= 0 OR coalesce(sls_quantity, 0) <= 0 OR coalesce(sls_price, 0) <= 0
         OR sls_sales <> sls_quantity::BIGINT * sls_price"""),
    ("birthdates", "erp_cust_az12",
     "SELECT 1 FROM silver_demographics WHERE bdate NOT BETWEEN DATE '1945-01-01' AND DATE '2025-01-01'"),
    ("demographics_orphans", "erp_cust_az12", """SELECT 1 FROM silver_demographics d
      WHERE cid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_key = d.cid)"""),
    ("location_orphans", "erp_loc_a101", """SELECT 1 FROM silver_locations l
      WHERE cid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_key = l.cid)"""),
    ("category_spaces", "erp_px_cat_g1v2", f"""SELECT 1 FROM silver_categories
      WHERE {sql_padded('cat')} OR {sql_padded('subcat')} OR {sql_padded('maintenance')}"""),
)

SILVER_VERIFY_SQL = with_ctes(SILVER_CTES, "\nUNION ALL\n".join(
    f"SELECT '{check}' AS check_name, '{table}' AS table_name, count(*) AS rows, count(*) = 0 AS passed\n"
    f"FROM ({sql}) v" for check, table, sql in _VERIFIED))
