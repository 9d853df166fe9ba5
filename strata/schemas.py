"""Declared schemas of the warehouse layers.

Schemas are fixed and declared, never inferred. Bronze keeps the feeds as
delivered: ids are 64-bit integers and everything else is text. Silver types the
cleansed values, and every silver table ends with the load stamp
``dwh_create_date``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DateType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Bronze: one table per feed, same names, column order and types as the feed.
BRONZE = {
    "crm_cust_info": _struct(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", S)),
    "crm_prd_info": _struct(
        ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", S), ("prd_line", S),
        ("prd_start_dt", S), ("prd_end_dt", S)),
    "crm_sales_details": _struct(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", S), ("sls_order_dt", S),
        ("sls_ship_dt", S), ("sls_due_dt", S), ("sls_sales", S), ("sls_quantity", S),
        ("sls_price", S)),
    "erp_cust_az12": _struct(("cid", S), ("bdate", S), ("gen", S)),
    "erp_loc_a101": _struct(("cid", S), ("cntry", S)),
    "erp_px_cat_g1v2": _struct(("id", S), ("cat", S), ("subcat", S), ("maintenance", S)),
}

FEEDS = tuple(BRONZE)

# Silver: cleansed and typed; every table also carries dwh_create_date.
SILVER = {
    "crm_cust_info": _struct(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", S),
        ("dwh_create_date", TS)),
    "crm_prd_info": _struct(
        ("prd_id", L), ("cat_id", S), ("prd_key", S), ("prd_nm", S), ("prd_cost", I),
        ("prd_line", S), ("prd_start_dt", D), ("prd_end_dt", D), ("dwh_create_date", TS)),
    "crm_sales_details": _struct(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", I), ("sls_order_dt", D),
        ("sls_ship_dt", D), ("sls_due_dt", D), ("sls_sales", I), ("sls_quantity", I),
        ("sls_price", I), ("dwh_create_date", TS)),
    "erp_cust_az12": _struct(("cid", S), ("bdate", D), ("gen", S), ("dwh_create_date", TS)),
    "erp_loc_a101": _struct(("cid", S), ("cntry", S), ("dwh_create_date", TS)),
    "erp_px_cat_g1v2": _struct(
        ("id", S), ("cat", S), ("subcat", S), ("maintenance", S), ("dwh_create_date", TS)),
}

# Gold: the star schema.
GOLD = {
    "dim_customers": _struct(
        ("customer_key", L), ("customer_id", L), ("customer_number", S), ("first_name", S),
        ("last_name", S), ("country", S), ("marital_status", S), ("birthdate", D),
        ("gender", S), ("create_date", D)),
    "dim_products": _struct(
        ("product_key", L), ("product_id", L), ("product_number", S), ("product_name", S),
        ("category_id", S), ("category", S), ("sub_category", S), ("maintenance", S),
        ("product_cost", I), ("product_line", S), ("start_date", D)),
    "fact_sales": _struct(
        ("order_number", S), ("product_key", L), ("customer_key", L), ("order_date", D),
        ("shipping_date", D), ("due_date", D), ("sales_amount", I), ("quantity", I),
        ("price", I)),
}

# Text width declared for every text column of bronze and silver.
TEXT_WIDTH = 50
