"""What a refresh changes in the star schema, and how sales amounts reach it.

Both look at the fact by business keys. Surrogate keys shift with every refresh, so they say nothing about
change, and a dimension isn't numbered here at all. Instead each sale meets the number of dimension rows
that its product and customer have, which is all that decides how often the fact holds it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.parsing import parse_int
from strata.operators.joins import lookup
from strata.operators.ordering import Indexed
from strata.plans.deliveries import new_rows
from strata.plans.gold import GOLD_CTES, customer_rows, gold_sql, product_rows
from strata.plans.silver import (build_silver, cleanse_sales, silver_categories, silver_customers, silver_demographics,
                                 silver_locations, silver_products)
from strata.plans.sqltext import sql_int, with_ctes
from strata.schemas import BRONZE
from strata.session import checkpoint_dir

#: Business key of each gold table.
BUSINESS_KEYS = {"dim_customers": "customer_id", "dim_products": "product_number", "fact_sales": "order_number"}


def with_matches(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """``sales`` plus customer_id and product_number where the dimensions have them, and the number of their rows.

    ``customers_found`` and ``products_found`` are NULL where a sale matches nothing.
    """
    per_key = lambda dim, key, found: dim.groupBy(key).agg(F.count("*").alias(found))
    matched = lookup(sales, per_key(products, "product_number", "products_found"), "sls_prd_key", "product_number",
                     ["product_number", "products_found"], spread_by=["sls_ord_num"])
    return lookup(matched, per_key(customers, "customer_id", "customers_found"), "sls_cust_id", "customer_id",
                  ["customer_id", "customers_found"], spread_by=["sls_ord_num"])


def _times() -> F.Column:
    """How many fact rows a sale has: unmatched sales stay, several dimension rows multiply."""
    one = F.lit(1).cast("long")
    return F.coalesce("products_found", one) * F.coalesce("customers_found", one)


def dimension_rows(feeds: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Both dimensions without surrogate keys, written once because several comparisons read them."""
    customers = customer_rows(silver_customers(feeds["crm_cust_info"]), silver_demographics(feeds["erp_cust_az12"]),
                              silver_locations(feeds["erp_loc_a101"]))
    products = product_rows(silver_products(feeds["crm_prd_info"], materialize=False), silver_categories(feeds["erp_px_cat_g1v2"]))
    checkpoint_dir(customers.sparkSession)
    return {"dim_customers": customers.checkpoint(), "dim_products": products.checkpoint()}


def moved_keys(before: DataFrame, after: DataFrame, key: str) -> Indexed:
    """The values of ``key`` that have another number of rows in ``after`` than in ``before``, and how many they are."""
    none, one = F.lit(0), F.lit(1)
    rows = (before.select(F.col(key).alias("key"), one.alias("before"), none.alias("after"))
            .unionByName(after.select(F.col(key).alias("key"), none.alias("before"), one.alias("after"))))
    moved = (rows.where("key is not null").groupBy("key").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
             .where("before != after").select("key", F.lit(True).alias("moved")).checkpoint())
    return Indexed(moved, moved.count())


def touched_sales(sales: DataFrame, sent: DataFrame, products: Indexed, customers: Indexed) -> DataFrame:
    """All raw lines of the orders that a refresh can change, with how often each occurs ``before`` and ``after`` it.

    These are the orders that ``sent`` has lines of, and those with one of the ``moved_keys``. All lines are dealt out
    by order once, as an order holds few of them; only lines of touched orders are compared or matched after that.
    """
    columns = BRONZE["crm_sales_details"].fieldNames()
    lines = sales.select(*columns).unionByName(sent.select(*columns, "batch_no"), allowMissingColumns=True)
    lines = lines.withColumn("customer", parse_int("sls_cust_id"))
    for side, key, found in ((products, "sls_prd_key", "product_moved"), (customers, "customer", "customer_moved")):
        lines = lookup(lines, side.df.withColumnRenamed("moved", found), key, "key", [found], side_rows=side.rows,
                       spread_by=["sls_ord_num"])
    hit = F.col("batch_no").isNotNull() | F.col("product_moved").isNotNull() | F.col("customer_moved").isNotNull()
    touched = (lines.select(*columns, "batch_no", hit.alias("hit")).repartition("sls_ord_num")
               .withColumn("touched", F.max("hit").over(Window.partitionBy("sls_ord_num"))).where("touched"))
    # Of a row that wasn't loaded yet, the lowest batch that carries it counts.
    loaded = F.coalesce(F.sum(F.when(F.col("batch_no").isNull(), F.col("n"))), F.lit(0))
    return (touched.groupBy(*columns, "batch_no").agg(F.count("*").alias("n"))
            .groupBy(*columns).agg(loaded.alias("before"), F.min_by("n", "batch_no").alias("first"))
            .select(*columns, "before", F.when(F.col("before") > 0, F.col("before")).otherwise(F.col("first")).alias("after")))


def fact_by_business_key(sales: DataFrame, dimensions: dict[str, DataFrame], times: str) -> DataFrame:
    """Fact rows of raw ``sales`` with business keys; ``copies`` says how often a row occurs if its line does ``times``."""
    matched = with_matches(cleanse_sales(sales, keep=(times,)), dimensions["dim_customers"], dimensions["dim_products"])
    return matched.select(
        F.col("sls_ord_num").alias("order_number"), "customer_id", "product_number", "sls_order_dt", "sls_ship_dt",
        "sls_due_dt", "sls_sales", "sls_quantity", "sls_price", (_times() * F.col(times)).alias("copies"))


def changed_keys(before: DataFrame, after: DataFrame, key: str, copies: str) -> DataFrame:
    """The values of ``key`` whose rows differ between two versions of a table, with their row counts.

    Rows are compared as a whole, NULL equal to NULL, and as often as ``copies`` says. Equal rows collapse
    before anything is grouped by key, so a key with many rows doesn't gather them in one task.
    """
    columns = [c for c in before.columns if c != copies]
    none = F.lit(0).cast("long")
    rows = (before.select(*columns, F.col(copies).alias("before"), none.alias("after"))
            .unionByName(after.select(*columns, none.alias("before"), F.col(copies).alias("after")))
            .groupBy(*columns).agg(F.sum("before").alias("before"), F.sum("after").alias("after")))
    return (rows.groupBy(key).agg(F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"),
                                  F.max(F.col("before") != F.col("after")).alias("differs"))
            .where("differs").drop("differs"))


def refresh_changes(feeds: dict[str, DataFrame], deliveries: dict[str, DataFrame]) -> DataFrame:
    """Business keys of the gold tables whose rows change when the ``deliveries`` are loaded.

    Downstream copies of the star schema need to update only these. An old order changes too if its customer or
    product becomes known. Orders that nothing new concerns are left out before any rows are compared.
    """
    grown = {name: feeds[name].unionByName(new_rows(feeds[name], deliveries[name], BRONZE[name].fieldNames()))
             for name in ("crm_cust_info", "crm_prd_info")}
    before, after = dimension_rows(feeds), dimension_rows(feeds | grown)
    moved = {name: moved_keys(before[name], after[name], BUSINESS_KEYS[name]) for name in before}
    sales = touched_sales(feeds["crm_sales_details"], deliveries["crm_sales_details"], moved["dim_products"],
                          moved["dim_customers"]).checkpoint()
    once = F.lit(1).cast("long").alias("copies")
    before, after = ({name: rows.select("*", once) for name, rows in side.items()}
                     | {"fact_sales": fact_by_business_key(sales, side, times)}
                     for side, times in ((before, "before"), (after, "after")))
    return reduce(DataFrame.unionByName, [
        changed_keys(before[name], after[name], key, "copies").select(
            F.lit(name).alias("name"), F.col(key).cast("string").alias("business_key"),
            F.when(F.col("rows_before") == 0, "added").otherwise("changed").alias("change"), "rows_before", "rows_after")
        for name, key in BUSINESS_KEYS.items()])


def revenue_reconciliation(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per order month, the way from the delivered sales amounts to the revenue that reports show.

    delivered + repaired + multiplied - unmatched = reported. ``repaired`` is what cleansing changed,
    ``multiplied`` what sales count more than once because a dimension repeats their key, and
    ``unmatched`` what reports leave out because a dimension lacks it. One pass over the sales.
    """
    silver = build_silver(feeds, materialize=False)
    raw = feeds["crm_sales_details"]
    cleansed = cleanse_sales(raw.withColumn("delivered", parse_int("sls_sales").cast("long")), keep=("delivered",))
    sales = with_matches(cleansed, customer_rows(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]),
                         product_rows(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]))
    amount, matched = F.col("sls_sales").cast("long"), F.col("products_found").isNotNull() & F.col("customers_found").isNotNull()
    total = lambda value: F.coalesce(F.sum(value), F.lit(0).cast("long"))
    return sales.groupBy(F.trunc("sls_order_dt", "month").alias("month")).agg(
        F.count("*").alias("lines"),
        total(F.col("delivered")).alias("delivered"),
        F.count_if(~amount.eqNullSafe(F.col("delivered"))).alias("repaired_lines"),
        (total(amount) - total(F.col("delivered"))).alias("repaired"),
        total(amount * (_times() - 1)).alias("multiplied"),
        total(F.when(~matched, amount * _times())).alias("unmatched"),
        total(F.when(matched, amount * _times())).alias("reported"))


# Reference SQL (DuckDB) -------------------------------------------------------

REVENUE_RECONCILIATION_SQL = gold_sql(f"""
, delivered AS (
  SELECT date_trunc('month', s.sls_order_dt)::DATE AS month, CAST({sql_int('r.sls_sales')} AS BIGINT) AS raw, s.sls_sales
  FROM (SELECT *, row_number() OVER () AS n FROM silver_sales) s
  JOIN (SELECT *, row_number() OVER () AS n FROM crm_sales_details) r USING (n)),
source AS (
  SELECT month, count(*) AS lines, coalesce(sum(raw), 0) AS delivered,
         count(*) FILTER (WHERE raw IS DISTINCT FROM sls_sales) AS repaired_lines, coalesce(sum(sls_sales), 0) AS cleansed
  FROM delivered GROUP BY month),
target AS (
  SELECT date_trunc('month', order_date)::DATE AS month, coalesce(sum(sales_amount), 0) AS total,
         coalesce(sum(sales_amount) FILTER (WHERE product_key IS NULL OR customer_key IS NULL), 0) AS unmatched
  FROM fact_sales GROUP BY 1)
SELECT s.month, lines, CAST(delivered AS BIGINT) AS delivered, repaired_lines, CAST(cleansed - delivered AS BIGINT) AS repaired,
       CAST(total - cleansed AS BIGINT) AS multiplied, CAST(unmatched AS BIGINT) AS unmatched,
       CAST(total - unmatched AS BIGINT) AS reported
FROM source s JOIN target t ON s.month IS NOT DISTINCT FROM t.month""")


def _refresh_changes_sql() -> str:
    """Both stars side by side: the feeds as they are, and with the rows of the deliveries that nobody sent before."""
    tables = {}
    for feed in ("crm_cust_info", "crm_prd_info", "crm_sales_details"):
        columns = ", ".join(BRONZE[feed].fieldNames())
        tables[f"new_{feed}"] = f"""
  SELECT {columns} FROM {feed} UNION ALL
  SELECT {columns} FROM (SELECT *, min(batch_no) OVER (PARTITION BY {columns}) AS first_batch FROM (
    SELECT {columns}, -1 AS batch_no FROM {feed} UNION ALL SELECT {columns}, batch_no FROM {feed}_batches))
  WHERE batch_no = first_batch AND batch_no >= 0"""
    after = {}
    for name, sql in GOLD_CTES.items():
        for feed in ("crm_cust_info", "crm_prd_info", "crm_sales_details"):
            sql = sql.replace(f"FROM {feed}", f"FROM new_{feed}")
        for other in GOLD_CTES:
            sql = sql.replace(f"FROM {other} ", f"FROM after_{other} ").replace(f"JOIN {other} ", f"JOIN after_{other} ")
            sql = sql if not sql.endswith(f"FROM {other}") else sql.removesuffix(other) + f"after_{other}"
        after[f"after_{name}"] = sql
    parts = []
    for name, key in BUSINESS_KEYS.items():
        of = lambda side: (f"SELECT * EXCLUDE ({name.removeprefix('dim_').removesuffix('s')}_key) FROM {side}{name}" if name != "fact_sales" else
                           f"""SELECT f.* EXCLUDE (product_key, customer_key), p.product_number, c.customer_id FROM {side}fact_sales f
                               LEFT JOIN {side}dim_products p USING (product_key) LEFT JOIN {side}dim_customers c USING (customer_key)""")
        parts.append(f"""
SELECT '{name}' AS name, CAST(k AS VARCHAR) AS business_key, CASE WHEN sum(b) = 0 THEN 'added' ELSE 'changed' END AS change,
       CAST(sum(b) AS BIGINT) AS rows_before, CAST(sum(a) AS BIGINT) AS rows_after
FROM (SELECT {key} AS k, r, sum(b) AS b, sum(a) AS a FROM (
        SELECT {key}, CAST(x AS VARCHAR) AS r, 1 AS b, 0 AS a FROM ({of('')}) x UNION ALL
        SELECT {key}, CAST(x AS VARCHAR), 0, 1 FROM ({of('after_')}) x) GROUP BY ALL)
GROUP BY k HAVING bool_or(a <> b)""")
    return with_ctes(GOLD_CTES | tables | after, "\nUNION ALL\n".join(parts))


REFRESH_CHANGES_SQL = _refresh_changes_sql()
