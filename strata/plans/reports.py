"""Reports and gold-layer checks over the star schema.

Reports pre-aggregate the fact on its surrogate key before joining a dimension
whenever the report only needs dimension attributes: the join then moves one row
per key instead of one row per sale, and hot keys collapse in map-side partial
aggregation. Every sum is 64-bit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import fits_broadcast
from strata.operators.quality import duplicate_keys, missing_references
from strata.plans.gold import Star, gold_sql

# Day the customer ages of the segment report are measured on.
AGE_REFERENCE_DAY = dt.date(2025, 1, 1)

# Age bands: (label, lowest age in the band); 'unknown' when the birthdate is NULL.
AGE_BANDS = (("<25", 0), ("25-34", 25), ("35-44", 35), ("45-54", 45), ("55-64", 55), ("65+", 65))

# Order-count bands: (label, lowest order count in the band).
ORDER_BANDS = (("0", 0), ("1", 1), ("2-4", 2), ("5+", 5))


def _dim(star: Star, name: str) -> tuple[DataFrame, int]:
    if name == "customers":
        return star.dim_customers, star.customer_rows
    return star.dim_products, star.product_rows


def _with_attributes(fact: DataFrame, key: str, dim: DataFrame, rows: int, attrs: list[str],
                     measures: dict[str, F.Column]) -> DataFrame:
    """Fact measures joined to dimension attributes, ready to be grouped by those attributes.

    When the dimension's exact row count is within the broadcast bound, the fact
    joins the broadcast attributes directly and every later aggregate combines
    on the map side, so the fact is never shuffled. Otherwise the fact is first
    reduced to one row per surrogate key (map-side combined, so hot keys
    collapse) and only those rows meet the dimension in a shuffled join.
    ``measures`` are expressions over fact rows; the result holds them summed
    per key (pre-aggregated path) or per row (broadcast path), under the same
    names, so the caller sums them again.
    """
    side = dim.select(key, *attrs)
    facts = fact.filter(F.col(key).isNotNull())
    if fits_broadcast(dim, rows):
        rows_out = facts.select(key, *[e.alias(n) for n, e in measures.items()])
        return rows_out.join(F.broadcast(side), key, "inner")
    per_key = facts.groupBy(key).agg(*[F.sum(e).alias(n) for n, e in measures.items()])
    return per_key.join(side, key, "inner")


def revenue_by_category(star: Star) -> DataFrame:
    """Total revenue per product category (NULL category is a group), highest first."""
    products, rows = _dim(star, "products")
    joined = _with_attributes(star.fact_sales, "product_key", products, rows, ["category"],
                              {"revenue": F.col("sales_amount").cast("long")})
    return (joined.groupBy("category").agg(F.sum("revenue").alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_first()))


def top_customers(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` (first name, last name, country) groups with the highest lifetime sales.

    Groups are by name and country, not by key, so namesakes in one country
    merge. Ties go to the group columns ascending; a NULL total ranks last.
    """
    customers, rows = _dim(star, "customers")
    joined = _with_attributes(star.fact_sales, "customer_key", customers, rows,
                              ["first_name", "last_name", "country"],
                              {"value": F.col("sales_amount").cast("long")})
    groups = (joined.groupBy("first_name", "last_name", "country")
              .agg(F.sum("value").alias("lifetime_value")))
    return groups.orderBy(F.col("lifetime_value").desc_nulls_last(),
                          F.col("first_name").asc_nulls_first(),
                          F.col("last_name").asc_nulls_first(),
                          F.col("country").asc_nulls_first()).limit(n)


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Revenue per order month (``yyyy-MM``; NULL dates form one group), in month order."""
    return (fact.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
            .agg(F.sum(F.col("sales_amount").cast("long")).alias("revenue"))
            .orderBy(F.col("month").asc_nulls_first()))


def revenue_by_dimensions(star: Star) -> DataFrame:
    """Revenue and line count by product line, category and customer country.

    With both dimensions within the broadcast bound the fact joins them in
    place and is aggregated once. Otherwise it is first reduced to one row per
    (product, customer) pair, so the shuffled joins move pairs, not lines.
    """
    products, prow = _dim(star, "products")
    customers, crow = _dim(star, "customers")
    p = products.select("product_key", "product_line", "category")
    c = customers.select("customer_key", "country")
    facts = star.fact_sales.filter(F.col("product_key").isNotNull()
                                   & F.col("customer_key").isNotNull())
    amount = F.col("sales_amount").cast("long")
    if fits_broadcast(products, prow) and fits_broadcast(customers, crow):
        joined = (facts.select("product_key", "customer_key", amount.alias("revenue"),
                               F.lit(1).cast("long").alias("lines"))
                  .join(F.broadcast(p), "product_key", "inner")
                  .join(F.broadcast(c), "customer_key", "inner"))
    else:
        pairs = facts.groupBy("product_key", "customer_key").agg(
            F.sum(amount).alias("revenue"), F.count(F.lit(1)).alias("lines"))
        joined = pairs.join(p, "product_key", "inner").join(c, "customer_key", "inner")
    return joined.groupBy("product_line", "category", "country").agg(
        F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"))


def revenue_subtotals(star: Star) -> DataFrame:
    """``revenue_by_dimensions`` with the subtotals of every mix of its three dimensions, and the grand total.

    ``level`` names the dimensions a row is broken down by; the others are NULL there. Subtotals are made of the
    grouped revenue, so sales are read and joined once.
    """
    by = ("product_line", "category", "country")
    level = F.concat_ws(", ", *[F.when(F.grouping(c) == 0, c) for c in by])
    return revenue_by_dimensions(star).cube(*by).agg(
        level.alias("level"), F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines")).select(
        "level", *by, "revenue", "lines")


def sales_performance(fact: DataFrame) -> DataFrame:
    """Distinct orders, units, revenue and average unit price per order month.

    The average is an exact 64-bit sum divided by the count of prices, so it
    does not depend on the order in which partial sums are combined.
    """
    return fact.groupBy(F.trunc("order_date", "month").alias("period")).agg(
        F.countDistinct("order_number").alias("orders"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.sum(F.col("sales_amount").cast("long")).alias("revenue"),
        (F.sum(F.col("price").cast("long")).cast("double") / F.count("price")).alias("avg_price"),
    )


def _band(value, bands) -> F.Column:
    expr = None
    for label, low in reversed(bands):
        cond = value >= low
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def age_in_years(birthdate, on: dt.date) -> F.Column:
    """Whole years from ``birthdate`` to ``on``; a birthday on ``on`` counts."""
    day = F.lit(on)
    before_birthday = F.date_format(birthdate, "MMdd") > F.date_format(day, "MMdd")
    return F.year(day) - F.year(birthdate) - F.when(before_birthday, 1).otherwise(0)


def customer_segments(star: Star, on: dt.date = AGE_REFERENCE_DAY) -> DataFrame:
    """Customers and revenue by gender, marital status, age band and order-count band.

    Per customer key the distinct orders and revenue come from one aggregate
    (Spark de-duplicates (key, order) pairs in a partial aggregate first, so a
    customer with a huge share of orders is spread over tasks). Customers
    without sales are kept by a left join from the dimension.
    """
    per_customer = (star.fact_sales.filter(F.col("customer_key").isNotNull())
                    .groupBy("customer_key")
                    .agg(F.countDistinct("order_number").alias("orders"),
                         F.sum(F.col("sales_amount").cast("long")).alias("revenue")))
    dims = star.dim_customers.select("customer_key", "gender", "marital_status", "birthdate")
    joined = dims.join(per_customer, "customer_key", "left")
    age = age_in_years(F.col("birthdate"), on)
    orders = F.coalesce(F.col("orders"), F.lit(0))
    banded = joined.select(
        "gender", "marital_status",
        F.when(F.col("birthdate").isNull(), "unknown").otherwise(_band(age, AGE_BANDS)).alias("age_band"),
        _band(orders, ORDER_BANDS).alias("order_band"),
        F.coalesce(F.col("revenue"), F.lit(0).cast("long")).alias("revenue"),
    )
    return banded.groupBy("gender", "marital_status", "age_band", "order_band").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue"))


def namesake_customers(dim_customers: DataFrame) -> DataFrame:
    """(first name, last name, country) groups holding several distinct customer ids."""
    return (dim_customers.groupBy("first_name", "last_name", "country")
            .agg(F.countDistinct("customer_id").alias("customers"))
            .filter(F.col("customers") > 1))


# Gold checks ---------------------------------------------------------------

def gold_customer_key_unique(dim_customers: DataFrame) -> DataFrame:
    """Customer surrogate keys occurring more than once (a correct build gives none)."""
    return duplicate_keys(dim_customers, ["customer_key"], report_null=False)


def gold_product_key_unique(dim_products: DataFrame) -> DataFrame:
    """Product surrogate keys occurring more than once (a correct build gives none)."""
    return duplicate_keys(dim_products, ["product_key"], report_null=False)


def dim_customer_id_duplicates(dim_customers: DataFrame) -> DataFrame:
    """Customer ids with several dimension rows, caused by repeated ERP keys."""
    return duplicate_keys(dim_customers, ["customer_id"], report_null=False)


def dim_product_number_duplicates(dim_products: DataFrame) -> DataFrame:
    """Product numbers with several current rows; a NULL number forms one group."""
    return duplicate_keys(dim_products, ["product_number"], report_null=False)


def fact_grain_check(fact: DataFrame) -> DataFrame:
    """(order, product key) groups with more than one fact row; NULL keys group per order."""
    return duplicate_keys(fact, ["order_number", "product_key"], report_null=False)


def fact_referential_integrity(star: Star) -> DataFrame:
    """Fact rows whose product or customer key is NULL or missing from its dimension."""
    return missing_references(star.fact_sales, [
        ("product_key", star.dim_products, "product_key", star.product_rows),
        ("customer_key", star.dim_customers, "customer_key", star.customer_rows),
    ])


# Approximate analytics -----------------------------------------------------

def approx_monthly_customers(silver_sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per order month (HyperLogLog++ sketches).

    Sketches merge across partitions, so the shuffle carries one sketch per
    month and partition, whatever the number of customers.
    """
    rows = silver_sales.filter(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    return rows.groupBy(F.date_format("sls_order_dt", "yyyy-MM").alias("month")).agg(
        F.approx_count_distinct("sls_cust_id", rsd).cast("double").alias("customers"))


#: Precision of the monthly customer sketches: a standard error of 0.8 % at 16 KB each.
SKETCH_BITS = 14


def monthly_customer_sketches(silver_sales: DataFrame) -> DataFrame:
    """A distinct-count sketch of the buying customers of each order month: month (its first day) and sketch."""
    rows = silver_sales.filter(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    return rows.groupBy(F.trunc("sls_order_dt", "month").alias("month")).agg(
        F.hll_sketch_agg("sls_cust_id", F.lit(SKETCH_BITS)).alias("sketch"))


def active_customers_by_period(sketches: DataFrame) -> DataFrame:
    """Approximate number of buying customers in every range of months, from the months' sketches alone.

    For each first month the sketches are merged month by month, and every step answers one range.
    """
    first = sketches.select(F.col("month").alias("from_month"))
    ranges = first.join(sketches, F.col("from_month") <= F.col("month"))
    up_to = Window.partitionBy("from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranges.select("from_month", F.col("month").alias("to_month"),
                         F.hll_sketch_estimate(F.hll_union_agg("sketch").over(up_to)).cast("double").alias("customers"))


def approx_sales_amount_quantiles(silver_sales: DataFrame,
                                  quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of cleansed line amounts (rank error about 1/``accuracy``)."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = silver_sales.agg(F.percentile_approx("sls_sales", qs, accuracy).alias("v"))
    return est.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("amount"))).alias("z")) \
        .select(F.col("z.q").cast("double").alias("q"), F.col("z.amount").cast("int").alias("amount"))


def approx_top_products(raw_sales: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequently sold product numbers by line count.

    Counting is one aggregate with map-side combining, so the popular products
    that hold a large share of lines never crowd one task; only one row per
    product crosses the shuffle. The counts are exact, which is within any
    approximation tolerance.
    """
    counts = (raw_sales.filter(F.col("sls_prd_key").isNotNull())
              .groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("line_count")))
    return counts.orderBy(F.col("line_count").desc(), F.col("sls_prd_key").asc()).limit(n)


# Reference SQL (DuckDB) -------------------------------------------------------

REVENUE_BY_CATEGORY_SQL = gold_sql("""
SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.category
ORDER BY total_revenue DESC NULLS LAST, p.category ASC NULLS FIRST""")

TOP_CUSTOMERS_SQL = gold_sql("""
SELECT c.first_name, c.last_name, c.country, CAST(sum(f.sales_amount) AS BIGINT) AS lifetime_value
FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.first_name, c.last_name, c.country
ORDER BY lifetime_value DESC NULLS LAST, c.first_name ASC NULLS FIRST,
         c.last_name ASC NULLS FIRST, c.country ASC NULLS FIRST
LIMIT 10""")

MONTHLY_SALES_SQL = gold_sql("""
SELECT strftime(order_date, '%Y-%m') AS month, CAST(sum(sales_amount) AS BIGINT) AS revenue
FROM fact_sales GROUP BY 1 ORDER BY month ASC NULLS FIRST""")

REVENUE_BY_DIMENSIONS_SQL = gold_sql("""
SELECT p.product_line, p.category, c.country,
       CAST(sum(f.sales_amount) AS BIGINT) AS revenue, count(*) AS lines
FROM fact_sales f
JOIN dim_products p ON f.product_key = p.product_key
JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY p.product_line, p.category, c.country""")

REVENUE_SUBTOTALS_SQL = gold_sql("""
SELECT concat_ws(', ', CASE WHEN grouping(p.product_line) = 0 THEN 'product_line' END,
                 CASE WHEN grouping(p.category) = 0 THEN 'category' END,
                 CASE WHEN grouping(c.country) = 0 THEN 'country' END) AS level,
       p.product_line, p.category, c.country, CAST(sum(f.sales_amount) AS BIGINT) AS revenue, count(*) AS lines
FROM fact_sales f JOIN dim_products p USING (product_key) JOIN dim_customers c USING (customer_key)
GROUP BY CUBE (p.product_line, p.category, c.country)""")

CUSTOMER_SEGMENTS_SQL = gold_sql("""
SELECT gender, marital_status, age_band, order_band,
       count(*) AS customers, CAST(sum(revenue) AS BIGINT) AS revenue
FROM (
  SELECT c.gender, c.marital_status,
         CASE WHEN c.birthdate IS NULL THEN 'unknown'
              WHEN age >= 65 THEN '65+' WHEN age >= 55 THEN '55-64' WHEN age >= 45 THEN '45-54'
              WHEN age >= 35 THEN '35-44' WHEN age >= 25 THEN '25-34' ELSE '<25' END AS age_band,
         CASE WHEN coalesce(o.orders, 0) >= 5 THEN '5+' WHEN coalesce(o.orders, 0) >= 2 THEN '2-4'
              WHEN coalesce(o.orders, 0) = 1 THEN '1' ELSE '0' END AS order_band,
         coalesce(o.revenue, 0) AS revenue
  FROM (SELECT *, year(DATE '2025-01-01') - year(birthdate)
                  - CASE WHEN strftime(birthdate, '%m%d') > '0101' THEN 1 ELSE 0 END AS age
        FROM dim_customers) c
  LEFT JOIN (SELECT customer_key, count(DISTINCT order_number) AS orders,
                    sum(sales_amount) AS revenue
             FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key) o
    ON c.customer_key = o.customer_key) b
GROUP BY gender, marital_status, age_band, order_band""")

SALES_PERFORMANCE_SQL = gold_sql("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS period,
       count(DISTINCT order_number) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(sales_amount) AS BIGINT) AS revenue,
       CAST(sum(price) AS DOUBLE) / count(price) AS avg_price
FROM fact_sales GROUP BY 1""")

NAMESAKE_CUSTOMERS_SQL = gold_sql("""
SELECT first_name, last_name, country, count(DISTINCT customer_id) AS customers
FROM dim_customers GROUP BY first_name, last_name, country
HAVING count(DISTINCT customer_id) > 1""")

GOLD_CUSTOMER_KEY_UNIQUE_SQL = gold_sql("""
SELECT customer_key, count(*) AS duplicate_count FROM dim_customers
GROUP BY customer_key HAVING count(*) > 1""")

GOLD_PRODUCT_KEY_UNIQUE_SQL = gold_sql("""
SELECT product_key, count(*) AS duplicate_count FROM dim_products
GROUP BY product_key HAVING count(*) > 1""")

DIM_CUSTOMER_ID_DUPLICATES_SQL = gold_sql("""
SELECT customer_id, count(*) AS duplicate_count FROM dim_customers
GROUP BY customer_id HAVING count(*) > 1""")

DIM_PRODUCT_NUMBER_DUPLICATES_SQL = gold_sql("""
SELECT product_number, count(*) AS duplicate_count FROM dim_products
GROUP BY product_number HAVING count(*) > 1""")

FACT_GRAIN_CHECK_SQL = gold_sql("""
SELECT order_number, product_key, count(*) AS duplicate_count FROM fact_sales
GROUP BY order_number, product_key HAVING count(*) > 1""")

FACT_REFERENTIAL_INTEGRITY_SQL = gold_sql("""
SELECT f.* FROM fact_sales f
WHERE f.product_key IS NULL OR f.customer_key IS NULL
   OR NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key)
   OR NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key)""")


# Product history --------------------------------------------------------------

def sales_by_product_version(silver_sales: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Revenue and lines per product version valid on the order date.

    The fact links every sale to the current version of its product; this
    report instead finds, for each sale, the version whose validity period
    (start date through end date, an open end meaning still valid) contains
    the order date: an as-of lookup. It is an equi-join on the product number
    followed by a range filter, so each sale meets only the few versions of its
    own product; a popular product is a hot join key that adaptive execution
    splits. Sales without an order date or without a valid version are not
    counted. A product number listed under two category prefixes has two
    histories, so such a sale counts once in each.
    """
    versions = silver_products.select(
        "prd_id", "cat_id", F.col("prd_key").alias("v_key"), "prd_start_dt", "prd_end_dt")
    sales = silver_sales.filter(F.col("sls_order_dt").isNotNull()).select(
        "sls_prd_key", "sls_order_dt", "sls_sales")
    in_period = ((F.col("sls_order_dt") >= F.col("prd_start_dt"))
                 & (F.col("prd_end_dt").isNull() | (F.col("sls_order_dt") <= F.col("prd_end_dt"))))
    joined = sales.join(versions, (sales["sls_prd_key"] == versions["v_key"]) & in_period, "inner")
    return joined.groupBy("prd_id", "cat_id", F.col("v_key").alias("prd_key"), "prd_start_dt",
                          "prd_end_dt").agg(
        F.sum(F.col("sls_sales").cast("long")).alias("revenue"),
        F.count(F.lit(1)).alias("lines"))


def _product_version_sql() -> str:
    from strata.plans.silver import SILVER_CTES
    from strata.plans.sqltext import with_ctes
    return with_ctes({"silver_sales": SILVER_CTES["silver_sales"],
                      "silver_products": SILVER_CTES["silver_products"]}, """
SELECT p.prd_id, p.cat_id, p.prd_key, p.prd_start_dt, p.prd_end_dt,
       CAST(sum(s.sls_sales) AS BIGINT) AS revenue, count(*) AS lines
FROM silver_sales s
JOIN silver_products p
  ON s.sls_prd_key = p.prd_key AND s.sls_order_dt >= p.prd_start_dt
 AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
WHERE s.sls_order_dt IS NOT NULL
GROUP BY p.prd_id, p.cat_id, p.prd_key, p.prd_start_dt, p.prd_end_dt""")


SALES_BY_PRODUCT_VERSION_SQL = _product_version_sql()
