"""Gold layer: the star schema built from the silver tables.

Dimensions get dense surrogate keys 1..N from ``dense_index`` (range
partitioning plus per-partition offsets), never from a window without a
partition, which would funnel the table through one task. Building a dimension
checkpoints it, so it is computed once per build, and its exact row count is
known for free; lookups use that count to decide whether the key map may be
broadcast into the fact join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.codes import prefer_source
from strata.functions.parsing import parse_iso_date
from strata.operators.cleanse import current_rows
from strata.operators.joins import lookup
from strata.operators.ordering import Indexed, asc, surrogate_key

# Column order of the customer dimension after its surrogate key.
CUSTOMER_COLUMNS = ("customer_id", "customer_number", "first_name", "last_name", "country",
                    "marital_status", "birthdate", "gender", "create_date")

# Column order of the product dimension after its surrogate key.
PRODUCT_COLUMNS = ("product_id", "product_number", "product_name", "category_id", "category",
                   "sub_category", "maintenance", "product_cost", "product_line", "start_date")

FACT_COLUMNS = ("order_number", "product_key", "customer_key", "order_date", "shipping_date",
                "due_date", "sales_amount", "quantity", "price")


@dataclass(frozen=True)
class Star:
    """The three gold objects and, if known, the exact row counts of the dimensions."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame
    customer_rows: int | None = None
    product_rows: int | None = None

    def objects(self) -> dict[str, DataFrame]:
        return {"dim_customers": self.dim_customers, "dim_products": self.dim_products,
                "fact_sales": self.fact_sales}


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension rows before keys: CRM customers enriched from both ERP feeds.

    Left joins keep every customer; a repeated ERP key multiplies the customer,
    as the dimension is defined (the ``dim_customer_id_duplicates`` check
    reports it).
    """
    c = customers.alias("c")
    d = demographics.select(F.col("cid").alias("d_cid"), "bdate", F.col("gen").alias("erp_gen"))
    loc = locations.select(F.col("cid").alias("l_cid"), "cntry")
    joined = (c.join(d, F.col("c.cst_key") == F.col("d_cid"), "left")
               .join(loc, F.col("c.cst_key") == F.col("l_cid"), "left"))
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("bdate").alias("birthdate"),
        prefer_source("cst_gndr", "erp_gen").alias("gender"),
        parse_iso_date("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                  num_partitions: int | None = None) -> Indexed:
    """Customer dimension with ``customer_key`` 1..N by customer id, then every other column."""
    rows = customer_rows(customers, demographics, locations)
    return surrogate_key(rows, [asc(c) for c in CUSTOMER_COLUMNS], "customer_key", num_partitions)


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension rows before keys: current versions with their ERP category."""
    current = current_rows(products, "prd_end_dt")
    cats = categories.select(F.col("id").alias("cat_key"), "cat", "subcat", "maintenance")
    joined = current.join(cats, current["cat_id"] == cats["cat_key"], "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("sub_category"),
        "maintenance",
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


# Sort order of product keys: start date, product number, then the other columns.
PRODUCT_ORDER = ("start_date", "product_number", "product_id", "product_name", "category_id",
                 "category", "sub_category", "maintenance", "product_cost", "product_line")


def dim_products(products: DataFrame, categories: DataFrame,
                 num_partitions: int | None = None) -> Indexed:
    """Product dimension of current versions with ``product_key`` 1..N by start date."""
    rows = product_rows(products, categories)
    keyed = surrogate_key(rows, [asc(c) for c in PRODUCT_ORDER], "product_key", num_partitions)
    return Indexed(keyed.df.select("product_key", *PRODUCT_COLUMNS), keyed.rows)


def fact_sales(sales: DataFrame, products: Indexed, customers: Indexed) -> DataFrame:
    """Sales fact: every silver sales line with product and customer surrogate keys.

    Business keys are swapped for surrogate keys by left lookups, so an
    unmatched or NULL key stays with a NULL surrogate key. Each lookup side is
    pruned to its two key columns and broadcast when its exact row count is
    within the limit; otherwise the join shuffles.
    """
    with_product = lookup(sales, products.df, "sls_prd_key", "product_number", ["product_key"],
                          side_rows=products.rows, spread_by=["sls_ord_num"])
    with_customer = lookup(with_product, customers.df, "sls_cust_id", "customer_id",
                           ["customer_key"], side_rows=customers.rows, spread_by=["sls_ord_num"])
    return with_customer.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


def build_star(silver: dict[str, DataFrame], num_partitions: int | None = None) -> Star:
    """Both dimensions and the fact, built together so keys and fact agree."""
    customers = dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"],
                              silver["erp_loc_a101"], num_partitions)
    products = dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"], num_partitions)
    fact = fact_sales(silver["crm_sales_details"], products, customers)
    return Star(customers.df, products.df, fact, customers.rows, products.rows)


def _told_apart(rows: DataFrame, business_key: str, name: str) -> Indexed:
    """``rows`` with a key that is unique but no number: the business key, and a row's place among those that share it."""
    place = F.row_number().over(Window.partitionBy(business_key).orderBy(*[asc(c) for c in rows.columns]))
    return Indexed(rows.select(F.struct(F.col(business_key).alias("id"), place.alias("n")).alias(name), *rows.columns), None)


def query_star(silver: dict[str, DataFrame]) -> Star:
    """The star schema for a single query that joins on its keys without showing them.

    Dense surrogate keys need every dimension row numbered and checkpointed. A report drops the keys, so here they
    are made of the business keys, row by row, and nothing is written before the query runs.
    """
    customers = _told_apart(customer_rows(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]),
                            "customer_id", "customer_key")
    products = _told_apart(product_rows(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]), "product_number", "product_key")
    return Star(customers.df, products.df, fact_sales(silver["crm_sales_details"], products, customers))


# Reference SQL (DuckDB) -------------------------------------------------------

def _gold_cte_sql() -> dict[str, str]:
    from strata.plans.silver import SILVER_CTES
    cust_order = ", ".join(f"{c} ASC NULLS FIRST" for c in CUSTOMER_COLUMNS)
    prod_order = ", ".join(f"{c} ASC NULLS FIRST" for c in PRODUCT_ORDER)
    iso = ("(CASE WHEN regexp_full_match(c.cst_create_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
           "THEN TRY_CAST(c.cst_create_date AS DATE) END)")
    customer_rows = f"""
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
         d.bdate AS birthdate,
         coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender,
         {iso} AS create_date
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON c.cst_key = d.cid
  LEFT JOIN silver_locations l ON c.cst_key = l.cid"""
    dim_customers = f"""
  SELECT CAST(row_number() OVER (ORDER BY {cust_order}) AS BIGINT) AS customer_key,
         {", ".join(CUSTOMER_COLUMNS)}
  FROM customer_rows"""
    product_rows = """
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
         p.cat_id AS category_id, c.cat AS category, c.subcat AS sub_category,
         c.maintenance, p.prd_cost AS product_cost, p.prd_line AS product_line,
         p.prd_start_dt AS start_date
  FROM silver_products p LEFT JOIN silver_categories c ON p.cat_id = c.id
  WHERE p.prd_end_dt IS NULL"""
    dim_products = f"""
  SELECT CAST(row_number() OVER (ORDER BY {prod_order}) AS BIGINT) AS product_key,
         {", ".join(PRODUCT_COLUMNS)}
  FROM product_rows"""
    fact = """
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
         s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
         s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
  FROM silver_sales s
  LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id"""
    return {**SILVER_CTES, "customer_rows": customer_rows, "dim_customers": dim_customers,
            "product_rows": product_rows, "dim_products": dim_products, "fact_sales": fact}


# Common table expressions defining silver and the star schema, for composed statements.
GOLD_CTES = _gold_cte_sql()


def gold_sql(final: str) -> str:
    """A statement over the star schema: all gold CTEs, then ``final``."""
    from strata.plans.sqltext import with_ctes
    return with_ctes(GOLD_CTES, final)


DIM_CUSTOMERS_SQL = gold_sql("SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = gold_sql("SELECT * FROM dim_products")
FACT_SALES_SQL = gold_sql("SELECT * FROM fact_sales")
