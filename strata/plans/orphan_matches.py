"""Which key an unmatched sales, demographics or location key probably meant.

The orphan checks tell which rows match nothing. Most of their keys are mistyped, and one correction
brings the data back, so this report proposes it where only one known key is close enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.cleanse import current_rows
from strata.operators.joins import distinct_keys
from strata.operators.matching import nearest_keys

#: Feeds whose keys refer to a parent: their key column, and the parent's feed and key column.
REFERENCES = {
    "crm_sales_details": ("sls_prd_key", "crm_prd_info", "prd_key"),
    "erp_cust_az12": ("cid", "crm_cust_info", "cst_key"),
    "erp_loc_a101": ("cid", "crm_cust_info", "cst_key"),
}


def orphan_key_matches(silver: dict[str, DataFrame]) -> DataFrame:
    """One row per feed and unmatched key, with its row count and the known key it probably stands for.

    ``silver`` holds the cleansed tables by feed name. Products count with their current versions only, as in
    the product dimension.
    """
    parents = {"crm_cust_info": silver["crm_cust_info"], "crm_prd_info": current_rows(silver["crm_prd_info"], "prd_end_dt")}
    orphans, known = [], []
    for feed, (key, parent, parent_key) in REFERENCES.items():
        of_parent = distinct_keys(parents[parent], parent_key, "orphan_key")
        counted = (silver[feed].where(F.col(key).isNotNull()).groupBy(F.col(key).alias("orphan_key"))
                   .agg(F.count("*").alias("rows")))
        orphans.append(counted.join(of_parent, "orphan_key", "left_anti")
                       .select(F.lit(feed).alias("feed"), F.lit(parent).alias("parent"), "orphan_key", "rows"))
        known.append(of_parent.select(F.lit(parent).alias("parent"), "orphan_key"))
    unmatched = orphans[0].unionByName(orphans[1]).unionByName(orphans[2])
    keys = unmatched.select("parent", "orphan_key").distinct()
    near = nearest_keys(keys, known[0].unionByName(known[1]), "parent", "orphan_key")
    return unmatched.join(near, ["parent", "orphan_key"]).select(
        "feed", "orphan_key", "rows", "distance", "candidates", F.col("likely").alias("likely_key"))
