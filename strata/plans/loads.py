"""Layer loads, the end-to-end refresh and the audits.

Loads run in layer order: bronze (feeds copied unchanged), silver (cleansed)
and gold (star schema). Every table is a full refresh through
``Warehouse.replace``: the new version is written completely before the table
points at it, so a failed load raises and leaves the previous rows, and a run
that was stopped is completed by running it again. Each load reports rows and
wall time per table as a small DataFrame.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.cleanse import enforce_width
from strata.operators.quality import row_count
from strata.plans import checks, reports
from strata.plans.deliveries import new_rows
from strata.plans.gold import Star, build_star, gold_sql
from strata.plans.silver import DEFAULT_AS_OF, build_silver, silver_customers
from strata.plans.stored_silver import bad_rows
from strata.schemas import BRONZE, FEEDS
from strata.sources.delimited import CORRUPT, OK, REJECTED, parse_feed_lines, read_csv_feed
from strata.sources.feeds import read_feed
from strata.sources.warehouse import LoadResult, Warehouse, new_run_id

LOAD_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("load_seconds", T.DoubleType()),
])

# Where the source systems deliver each feed as comma-separated text, below the delivery folder.
DELIVERED_FILES = {
    "crm_cust_info": "source_crm/cust_info.csv",
    "crm_prd_info": "source_crm/prd_info.csv",
    "crm_sales_details": "source_crm/sales_details.csv",
    "erp_cust_az12": "source_erp/CUST_AZ12.csv",
    "erp_loc_a101": "source_erp/LOC_A101.csv",
    "erp_px_cat_g1v2": "source_erp/PX_CAT_G1V2.csv",
}

GOLD_OBJECTS = ("dim_customers", "dim_products", "fact_sales")
# The manifest that says which version of each gold object is current.
STAR_MANIFEST = "star_versions"


def _report(spark: SparkSession, results: list[LoadResult], rows_name: str) -> DataFrame:
    data = [(r.name, r.rows, float(r.seconds)) for r in results]
    return spark.createDataFrame(data, LOAD_REPORT).withColumnRenamed("rows", rows_name)


def replace_all(wh: Warehouse, layer: str, tables: dict[str, DataFrame], run_id: str,
                max_parallel: int = 4, group: str | None = None) -> list[LoadResult]:
    """Refresh the tables of one layer, several Spark jobs at a time.

    The tables do not depend on each other, so their jobs are submitted from a
    few driver threads and share the cluster; results keep the input order.
    If one fails, the error is raised after the others have finished, and all
    tables keep their previous rows: readers see new versions only once every one
    of them is written. Tables of a ``group`` then change in a single step.
    """
    wh.ensure_layer(layer)
    # Job groups and other local properties of the caller follow into the threads.
    write = inheritable_thread_target(wh.spark)(wh.write)
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(tables)))) as pool:
        futures = [pool.submit(write, layer, name, df, run_id, group is not None) for name, df in tables.items()]
        results = [f.result() for f in futures]
    if group:
        wh.show_group(group, results, run_id)
    else:
        for result in results:
            wh.show(result)
    return results


def utc_now() -> dt.datetime:
    """The current time in UTC, as loads stamp it."""
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def bronze_load(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                run_id: str | None = None, feed_format: str = "parquet") -> DataFrame:
    """Copy the six feeds unchanged into bronze tables; report rows loaded and seconds per table.

    ``feed_format="csv"`` reads the delivered text files (header line, unquoted,
    matched by position) instead of Parquet; see ``bronze_load_csv``.
    """
    if feed_format == "csv":
        return bronze_load_csv(spark, source_dir, warehouse, run_id)
    if feed_format != "parquet":
        raise ValueError("feed_format must be 'parquet' or 'csv'")
    wh = warehouse or Warehouse(spark)
    run_id = run_id or new_run_id()
    feeds = {name: read_feed(spark, source_dir, name, spread_scan=True) for name in FEEDS}
    return _report(spark, replace_all(wh, "bronze", feeds, run_id), "rows_loaded")


def bronze_load_csv(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                    run_id: str | None = None) -> DataFrame:
    """Load the six feeds from comma-separated files; malformed lines go to ``<feed>_rejects``.

    Each of the ``DELIVERED_FILES`` (a file or a folder of files) is parsed
    with the declared schema. Lines that do not fit it (wrong field count, an id
    that is not an integer) are kept verbatim, beside their partly parsed
    fields, in ``bronze.<feed>_rejects`` rather than silently dropped, and
    counted in ``rows_rejected``.
    """
    wh = warehouse or Warehouse(spark)
    run_id = run_id or new_run_id()
    good, rejects = {}, {}
    for name in FEEDS:
        parsed = read_csv_feed(spark, os.path.join(source_dir, DELIVERED_FILES[name]), BRONZE[name])
        cols = BRONZE[name].fieldNames()
        good[name] = parsed.filter(F.col(CORRUPT).isNull()).select(*cols)
        # The partly parsed fields stay beside the raw line: useful for review,
        # and Spark refuses a query that reads nothing but the raw-line column.
        rejects[f"{name}_rejects"] = (parsed.filter(F.col(CORRUPT).isNotNull())
                                      .select(*cols, F.col(CORRUPT).alias("line")))
    loaded = {r.name: r for r in replace_all(wh, "bronze", good | rejects, run_id)}
    rows = [(n, loaded[n].rows, loaded[f"{n}_rejects"].rows, float(loaded[n].seconds)) for n in FEEDS]
    return spark.createDataFrame(
        rows, "table_name string, rows_loaded bigint, rows_rejected bigint, load_seconds double")


def bronze_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The bronze tables, read back with their declared column order."""
    return {name: wh.table("bronze", name).select(*BRONZE[name].fieldNames()) for name in FEEDS}


def silver_tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.table("silver", name) for name in FEEDS}


def silver_load(spark: SparkSession, warehouse: Warehouse | None = None,
                as_of: dt.datetime = DEFAULT_AS_OF, run_id: str | None = None,
                strict: bool = False) -> DataFrame:
    """Rebuild the six silver tables from bronze; report rows written and seconds per table.

    With ``strict`` a text value over the declared 50-character width fails
    the load of its table (which keeps its previous rows) instead of being kept.
    """
    wh = warehouse or Warehouse(spark)
    run_id = run_id or new_run_id()
    silver = build_silver(bronze_tables(wh), as_of)
    if strict:
        silver = {name: enforce_width(df) for name, df in silver.items()}
    return _report(spark, replace_all(wh, "silver", {n: silver[n] for n in FEEDS}, run_id),
                   "rows_written")


def silver_strict_load(spark: SparkSession, warehouse: Warehouse | None = None,
                       as_of: dt.datetime | None = None, run_id: str | None = None) -> DataFrame:
    """Load each silver table only if no row of it loses a value; report bad rows and rows written.

    A table with rows that ``bad_rows`` finds is refused and keeps its previous contents; the others
    are replaced and stamped with ``as_of`` (default: now).
    """
    wh = warehouse or Warehouse(spark)
    bronze = bronze_tables(wh)
    counts = reduce(DataFrame.unionByName, [row_count(bad_rows(n, bronze[n]), n) for n in FEEDS])
    bad = {r.check_name: r.rows for r in counts.collect()}
    silver = build_silver(bronze, as_of or utc_now())
    good = {n: silver[n] for n in FEEDS if not bad[n]}
    written = {r.name: r.rows for r in replace_all(wh, "silver", good, run_id or new_run_id())} if good else {}
    rows = [(n, "loaded" if n in written else "refused", bad[n], written.get(n, 0)) for n in FEEDS]
    return spark.createDataFrame(rows, "table_name string, status string, bad_rows bigint, rows_written bigint")


@dataclass(frozen=True)
class GoldBuild:
    star: Star
    results: list[LoadResult]


def gold_build(spark: SparkSession, warehouse: Warehouse | None = None,
               run_id: str | None = None, num_partitions: int | None = None) -> GoldBuild:
    """Build the star schema from silver, write it, and publish it by name.

    Both dimensions and the fact are rebuilt together, so the fact's keys
    always refer to the dimensions it was built with. The published names
    (``dim_customers``, ``dim_products``, ``fact_sales``) are temporary views
    over the written gold tables, for SQL users of the session.
    """
    wh = warehouse or Warehouse(spark)
    run_id = run_id or new_run_id()
    star = build_star(silver_tables(wh), num_partitions)
    published, results = _written_star(wh, star, run_id)
    return GoldBuild(published, results)


def _written_star(wh: Warehouse, star: Star, run_id: str) -> tuple[Star, list[LoadResult]]:
    """``star`` written, published and read back: exactly these versions, whatever is published later."""
    results = replace_all(wh, "gold", star.objects(), run_id, group=STAR_MANIFEST)
    written = {r.name: wh.spark.read.parquet(r.location) for r in results}
    publish(written)
    return Star(*(written[name] for name in GOLD_OBJECTS), results[0].rows, results[1].rows), results


def publish(objects: dict[str, DataFrame]) -> None:
    """Expose DataFrames under their names for SQL queries in this session."""
    for name, df in objects.items():
        df.createOrReplaceTempView(name)


def publish_gold(star: Star, materialize: bool = False, warehouse: Warehouse | None = None) -> Star:
    """Expose the star schema by name; with ``materialize`` write it as gold tables first.

    Without materialising, the views are the star's own plans (dimensions are
    already checkpointed, the fact is recomputed per query); materialised views
    read the written tables, which suits repeated reports.
    """
    if not materialize:
        publish(star.objects())
        return star
    return _written_star(warehouse or Warehouse(star.fact_sales.sparkSession), star, new_run_id())[0]


def gold_report(spark: SparkSession, build: GoldBuild) -> DataFrame:
    """One row per published gold object: ``name`` and ``rows``."""
    return spark.createDataFrame([(r.name, r.rows) for r in build.results], "name string, rows bigint")


def warehouse_refresh(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                      as_of: dt.datetime | None = None, feed_format: str = "parquet") -> DataFrame:
    """Bronze, silver and gold in order; one row per table or view produced (15 in all).

    Silver rows are stamped with ``as_of`` (default: now). From ``feed_format="csv"`` the report also
    counts each bronze table's ``rejected`` lines.
    """
    wh = warehouse or Warehouse(spark)
    run_id = new_run_id()
    bronze = bronze_load(spark, source_dir, wh, run_id, feed_format).collect()
    rejected = {r.table_name: r.rows_rejected for r in bronze} if feed_format == "csv" else {}
    rows = [("bronze", r.table_name, r.rows_loaded) for r in bronze] + refresh_from_bronze(spark, wh, as_of, run_id)
    if feed_format == "csv":
        return spark.createDataFrame([(*r, rejected.get(r[1], 0) if r[0] == "bronze" else 0) for r in rows],
                                     "layer string, name string, rows bigint, rejected bigint")
    return spark.createDataFrame(rows, "layer string, name string, rows bigint")


def refresh_from_bronze(spark: SparkSession, wh: Warehouse, as_of: dt.datetime | None,
                        run_id: str) -> list[tuple[str, str, int]]:
    """Rebuild silver and gold; (layer, table, rows) of each table."""
    silver = silver_load(spark, wh, as_of or utc_now(), run_id).collect()
    gold = gold_build(spark, wh, run_id)
    return ([("silver", r.table_name, r.rows_written) for r in silver]
            + [("gold", r.name, r.rows) for r in gold.results])


def incremental_refresh(spark: SparkSession, deliveries: dict[str, DataFrame], warehouse: Warehouse | None = None,
                        as_of: dt.datetime | None = None) -> DataFrame:
    """Add what later ``deliveries`` (by feed name) bring to bronze, then rebuild silver and gold.

    Rows sent again are left out, so applying a delivery twice changes nothing, and a stopped run is
    completed by running it again. Reports the rows of all 15 tables.
    """
    wh = warehouse or Warehouse(spark)
    run_id = new_run_id()
    bronze = bronze_tables(wh)
    grown = {name: bronze[name].unionByName(new_rows(bronze[name], sent, BRONZE[name].fieldNames()))
             for name, sent in deliveries.items()}
    counts = {r.name: r.rows for r in replace_all(wh, "bronze", grown, run_id)}
    rows = [("bronze", n, counts[n] if n in counts else bronze[n].count()) for n in FEEDS]
    return spark.createDataFrame(rows + refresh_from_bronze(spark, wh, as_of, run_id),
                                 "layer string, name string, rows bigint")


def stored_rows(wh: Warehouse, layer: str, name: str) -> int:
    """Rows in all data files stored for a table, superseded versions included."""
    return wh.spark.read.parquet(os.path.join(wh.root, layer, name)).count()


def refresh_and_clean(spark: SparkSession, source_dir: str, wh: Warehouse, as_of: dt.datetime | None = None,
                      times: int = 1) -> DataFrame:
    """``warehouse_refresh`` as often as asked, then without the versions that these runs superseded.

    Reports the rows of every table beside the rows its files still hold.
    """
    for _ in range(times):
        report = warehouse_refresh(spark, source_dir, wh, as_of)
    wh.remove_superseded()
    rows = [(layer, name, wh.table(layer, name).count(), stored_rows(wh, layer, name))
            for layer, name, _ in report.collect()]
    return spark.createDataFrame(rows, "layer string, name string, rows bigint, stored_rows bigint")


# Audits --------------------------------------------------------------------

def silver_audit(feeds: dict[str, DataFrame], as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Row count of every bronze and silver check, with the feed it reads first.

    All checks are unioned into one DataFrame, so one action runs them all and
    none is skipped because another found rows.
    """
    cust, prd, sales = feeds["crm_cust_info"], feeds["crm_prd_info"], feeds["crm_sales_details"]
    demo, loc, cat = feeds["erp_cust_az12"], feeds["erp_loc_a101"], feeds["erp_px_cat_g1v2"]
    clean_customers = silver_customers(cust, as_of)
    runs = [
        ("customer_key_check", "crm_cust_info", checks.customer_key_check(cust)),
        ("customer_superseded_rows", "crm_cust_info", checks.customer_superseded_rows(cust)),
        ("customer_name_whitespace", "crm_cust_info", checks.customer_name_whitespace(cust)),
        ("customer_gender_domain", "crm_cust_info", checks.customer_gender_domain(cust)),
        ("customer_marital_domain", "crm_cust_info", checks.customer_marital_domain(cust)),
        ("product_key_check", "crm_prd_info", checks.product_key_check(prd)),
        ("product_name_whitespace", "crm_prd_info", checks.product_name_whitespace(prd)),
        ("product_cost_check", "crm_prd_info", checks.product_cost_check(prd)),
        ("product_line_domain", "crm_prd_info", checks.product_line_domain(prd)),
        ("product_date_order", "crm_prd_info", checks.product_date_order(prd)),
        ("sales_compact_date_check", "crm_sales_details", checks.sales_compact_date_check(sales)),
        ("sales_date_order", "crm_sales_details", checks.sales_date_order(sales)),
        ("sales_amount_consistency", "crm_sales_details", checks.sales_amount_consistency(sales)),
        ("demographics_orphans", "erp_cust_az12", checks.demographics_orphans(demo, clean_customers)),
        ("demographics_birthdate_range", "erp_cust_az12",
         checks.demographics_birthdate_range(demo, as_of)),
        ("demographics_gender_domain", "erp_cust_az12", checks.demographics_gender_domain(demo)),
        ("location_orphans", "erp_loc_a101", checks.location_orphans(loc, clean_customers)),
        ("erp_key_duplicates", "erp_cust_az12", checks.erp_key_duplicates(demo, loc)),
        ("category_whitespace", "erp_px_cat_g1v2", checks.category_whitespace(cat)),
        ("category_domains", "erp_px_cat_g1v2", checks.category_domains(cat)),
    ]
    return _union_counts(runs, with_table=True)


def gold_audit(star: Star) -> DataFrame:
    """Row count of every gold check over one build of the star schema."""
    runs = [
        ("gold_customer_key_unique", None, reports.gold_customer_key_unique(star.dim_customers)),
        ("gold_product_key_unique", None, reports.gold_product_key_unique(star.dim_products)),
        ("dim_customer_id_duplicates", None, reports.dim_customer_id_duplicates(star.dim_customers)),
        ("dim_product_number_duplicates", None,
         reports.dim_product_number_duplicates(star.dim_products)),
        ("fact_grain_check", None, reports.fact_grain_check(star.fact_sales)),
        ("fact_referential_integrity", None, reports.fact_referential_integrity(star)),
    ]
    return _union_counts(runs, with_table=False)


def _union_counts(runs, with_table: bool) -> DataFrame:
    out = None
    for name, table, df in runs:
        counted = row_count(df, name, {"table_name": table} if with_table else None)
        out = counted if out is None else out.unionByName(counted)
    return out


# Delivered customer text ---------------------------------------------------

CUSTOMER_COLUMNS = tuple(BRONZE["crm_cust_info"].fieldNames())


@dataclass(frozen=True)
class IngestResult:
    parsed: DataFrame
    per_file: DataFrame
    accepted: LoadResult
    rejected: LoadResult


def ingest_customer_lines(spark: SparkSession, lines: DataFrame,
                          warehouse: Warehouse | None = None) -> IngestResult:
    """Load accepted customer lines into bronze and quarantine the rejected ones.

    Accepted rows go to ``bronze.crm_cust_info_extract`` with their line
    provenance; rejected lines go, verbatim with their reason, to
    ``bronze.crm_cust_info_quarantine``. Counts of both per file go to
    ``bronze.crm_cust_info_file_counts``. The result reads these tables, so no
    later use parses the text again.
    """
    wh = warehouse or Warehouse(spark)
    run_id = new_run_id()
    with_line = parse_feed_lines(lines, CUSTOMER_COLUMNS, id_column="cst_id",
                                 keep=("line_id", "file_name", "line_no", "line"))
    accepted = with_line.filter(F.col("status") == OK).select(
        "line_id", "file_name", "line_no", *CUSTOMER_COLUMNS)
    rejected_lines = with_line.filter(F.col("status") == REJECTED).select(
        "line_id", "file_name", "line_no", "line", "reason")
    acc = wh.replace("bronze", "crm_cust_info_extract", accepted, run_id)
    rej = wh.replace("bronze", "crm_cust_info_quarantine", rejected_lines, run_id)
    stored = (wh.table("bronze", "crm_cust_info_extract").withColumn("status", F.lit(OK))
              .unionByName(wh.table("bronze", "crm_cust_info_quarantine").drop("line")
                           .withColumn("status", F.lit(REJECTED)), allowMissingColumns=True))
    parsed = stored.select("line_id", "file_name", "line_no", "status", "reason", *CUSTOMER_COLUMNS)
    wh.replace("bronze", "crm_cust_info_file_counts", ingest_file_counts(parsed), run_id)
    return IngestResult(parsed, wh.table("bronze", "crm_cust_info_file_counts"), acc, rej)


# Reference SQL (DuckDB) -------------------------------------------------------

def _count_sql(name_cols: dict[str, str], source: str) -> str:
    labels = ", ".join(f"'{v}' AS {k}" for k, v in name_cols.items())
    return f"SELECT {labels}, count(*) AS rows FROM (\n{source}\n) t"


def _silver_audit_sql() -> str:
    parts = []
    for check, table in SILVER_AUDIT_CHECKS:
        sql = getattr(checks, f"{check.upper()}_SQL")
        parts.append(_count_sql({"check_name": check, "table_name": table}, sql))
    return "\nUNION ALL\n".join(parts)


def _gold_audit_sql() -> str:
    parts = []
    for check in GOLD_AUDIT_CHECKS:
        parts.append(_count_sql({"check_name": check}, getattr(reports, f"{check.upper()}_SQL")))
    return "\nUNION ALL\n".join(parts)


# The checks of the silver audit, with the feed each reads first.
SILVER_AUDIT_CHECKS = (
    ("customer_key_check", "crm_cust_info"), ("customer_superseded_rows", "crm_cust_info"),
    ("customer_name_whitespace", "crm_cust_info"), ("customer_gender_domain", "crm_cust_info"),
    ("customer_marital_domain", "crm_cust_info"), ("product_key_check", "crm_prd_info"),
    ("product_name_whitespace", "crm_prd_info"), ("product_cost_check", "crm_prd_info"),
    ("product_line_domain", "crm_prd_info"), ("product_date_order", "crm_prd_info"),
    ("sales_compact_date_check", "crm_sales_details"), ("sales_date_order", "crm_sales_details"),
    ("sales_amount_consistency", "crm_sales_details"), ("demographics_orphans", "erp_cust_az12"),
    ("demographics_birthdate_range", "erp_cust_az12"), ("demographics_gender_domain", "erp_cust_az12"),
    ("location_orphans", "erp_loc_a101"), ("erp_key_duplicates", "erp_cust_az12"),
    ("category_whitespace", "erp_px_cat_g1v2"), ("category_domains", "erp_px_cat_g1v2"),
)

GOLD_AUDIT_CHECKS = ("gold_customer_key_unique", "gold_product_key_unique",
                     "dim_customer_id_duplicates", "dim_product_number_duplicates",
                     "fact_grain_check", "fact_referential_integrity")

SILVER_AUDIT_SQL = _silver_audit_sql()
GOLD_AUDIT_SQL = _gold_audit_sql()

GOLD_BUILD_SQL = gold_sql("\nUNION ALL\n".join(
    f"SELECT '{name}' AS name, count(*) AS rows FROM {name}" for name in GOLD_OBJECTS))

_SILVER_CTE_OF = {"crm_cust_info": "silver_customers", "crm_prd_info": "silver_products",
                  "crm_sales_details": "silver_sales", "erp_cust_az12": "silver_demographics",
                  "erp_loc_a101": "silver_locations", "erp_px_cat_g1v2": "silver_categories"}

WAREHOUSE_REFRESH_SQL = gold_sql("\nUNION ALL\n".join(
    [f"SELECT 'bronze' AS layer, '{f}' AS name, count(*) AS rows FROM {f}" for f in FEEDS]
    + [f"SELECT 'silver', '{f}', count(*) FROM {_SILVER_CTE_OF[f]}" for f in FEEDS]
    + [f"SELECT 'gold', '{g}', count(*) FROM {g}" for g in GOLD_OBJECTS]))

_FIELDS = ", ".join(
    f"CASE WHEN reason IS NULL THEN nullif(parts[{i + 1}], '') END AS {c}"
    for i, c in enumerate(CUSTOMER_COLUMNS) if i > 0)

CUSTOMER_FEED_INGEST_SQL = f"""
WITH cleaned AS (
  SELECT line_id, file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS t
  FROM cust_info_lines WHERE line_no <> 1),
split AS (SELECT *, string_split(t, ',') AS parts FROM cleaned WHERE t <> ''),
judged AS (
  SELECT *, CASE WHEN len(parts) <> 7 THEN 'field_count'
                 WHEN parts[1] <> '' AND NOT coalesce(regexp_full_match(parts[1], '-?[0-9]+')
                      AND TRY_CAST(parts[1] AS BIGINT) IS NOT NULL, false) THEN 'bad_id' END AS reason
  FROM split)
SELECT line_id, file_name, line_no,
       CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason,
       CASE WHEN reason IS NULL THEN TRY_CAST(nullif(parts[1], '') AS BIGINT) END AS cst_id,
       {_FIELDS}
FROM judged"""


def ingest_file_counts(parsed: DataFrame) -> DataFrame:
    """Accepted and rejected delivered lines per source file."""
    return parsed.groupBy("file_name").agg(
        F.count_if(F.col("status") == OK).alias("accepted"),
        F.count_if(F.col("status") == REJECTED).alias("rejected"))


CUSTOMER_FEED_FILE_COUNTS_SQL = f"""
SELECT file_name, count(*) FILTER (WHERE status = 'ok') AS accepted,
       count(*) FILTER (WHERE status = 'rejected') AS rejected
FROM ({CUSTOMER_FEED_INGEST_SQL}) parsed GROUP BY file_name"""
