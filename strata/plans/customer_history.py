"""Customer history: the successive profiles of each customer and when they were valid.

The customer dimension shows how a customer is now. Reports on past sales need to know how the customer
was then, which the CRM's older record versions tell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.functions.codes import CRM_GENDER, MARITAL_STATUS
from strata.functions.parsing import parse_iso_date
from strata.operators.cleanse import drop_null_keys
from strata.operators.dedup import keep_first, smallest_first
from strata.operators.history import validity_periods
from strata.plans.silver import CUSTOMER_TIEBREAK, cleanse_customers
from strata.plans.sqltext import sql_code, sql_iso_date

#: What a profile consists of; a change in any of these begins a new period.
PROFILE = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")


def customer_history(versions: DataFrame) -> DataFrame:
    """One row per customer and period in which the profile stayed the same.

    ``versions`` holds raw customer rows of all deliveries, in any order. Of several versions with one
    date, the one that the silver table would keep counts. Versions without a readable date count only
    for customers who have no other, with an open start.
    """
    dated = drop_null_keys(versions, ["cst_id"]).withColumn("valid_from", parse_iso_date("cst_create_date"))
    per_day = keep_first(dated, ["cst_id", "valid_from"], smallest_first(CUSTOMER_TIEBREAK))
    profiles = cleanse_customers(per_day, keep=("valid_from",)).drop("cst_create_date")
    return validity_periods(profiles, "cst_id", PROFILE, "valid_from", "valid_to")


# Reference SQL (DuckDB) -------------------------------------------------------

_SAME_DAY = ", ".join(f"{c} ASC NULLS FIRST" for c in CUSTOMER_TIEBREAK)

CUSTOMER_HISTORY_SQL = f"""
WITH versions AS (
  SELECT *, {sql_iso_date('cst_create_date')} AS day FROM (
    SELECT * FROM crm_cust_info
    UNION ALL BY NAME SELECT * EXCLUDE (delivery_id, batch_no) FROM crm_cust_info_batches)
  WHERE cst_id IS NOT NULL),
per_day AS (
  SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
         {sql_code('cst_marital_status', MARITAL_STATUS)} AS cst_marital_status,
         {sql_code('cst_gndr', CRM_GENDER)} AS cst_gndr, day
  FROM versions
  QUALIFY row_number() OVER (PARTITION BY cst_id, day ORDER BY {_SAME_DAY}) = 1
      AND (day IS NOT NULL OR max(day) OVER (PARTITION BY cst_id) IS NULL)),
starts AS (
  SELECT * FROM per_day WINDOW w AS (PARTITION BY cst_id ORDER BY day)
  QUALIFY row_number() OVER w = 1
       OR lag(cst_key) OVER w IS DISTINCT FROM cst_key
       OR lag(cst_firstname) OVER w IS DISTINCT FROM cst_firstname
       OR lag(cst_lastname) OVER w IS DISTINCT FROM cst_lastname
       OR lag(cst_marital_status) OVER w IS DISTINCT FROM cst_marital_status
       OR lag(cst_gndr) OVER w IS DISTINCT FROM cst_gndr)
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, day AS valid_from,
       CAST(lead(day) OVER (PARTITION BY cst_id ORDER BY day) - INTERVAL 1 DAY AS DATE) AS valid_to
FROM starts"""
