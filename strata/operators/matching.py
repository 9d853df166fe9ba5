"""Finding keys that differ by one typing error, without comparing every key with every other.

Two texts are one insertion, deletion or replacement apart only if they share a spelling that leaves out at
most one character of each. So every key is listed under itself and under each of its spellings
with one character less, keys that meet there are candidates, and their edit distance decides. The work
grows with the number of keys and their length, and the join is an equi-join that Spark can spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import trim_spaces


def spellings(key: Column) -> Column:
    """``key`` and what is left of it without one of its characters, as an array."""
    without = F.transform(F.sequence(F.lit(1), F.length(key)),
                          lambda i: F.concat(F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, F.length(key))))
    return F.when(F.length(key) == 0, F.array(key)).otherwise(F.array_distinct(F.concat(F.array(key), without)))


def nearest_keys(unmatched: DataFrame, known: DataFrame, within: str, key: str) -> DataFrame:
    """The known keys at most one character away from each unmatched key, by group.

    Both inputs have the columns ``within`` (keys are only compared inside a group) and ``key``, without
    repeated rows. Case and ASCII spaces around a key don't count. Every row of ``unmatched`` comes
    back with ``distance`` (the smallest, NULL if none is 0 or 1), ``candidates`` (known keys at that
    distance) and ``likely`` (the candidate, if there is only one).
    """
    listed = lambda df, name: (df.select(within, F.col(key).alias(name), F.upper(trim_spaces(key)).alias(f"{name}_text"))
                               .withColumn("spelling", F.explode(spellings(F.col(f"{name}_text")))))
    distance = F.levenshtein("own_text", "other_text")
    near = (listed(unmatched, "own").join(listed(known, "other"), [within, "spelling"])
            .select(within, "own", "other", distance.alias("distance")).where("distance <= 1").distinct()
            .groupBy(within, "own", "distance").agg(F.count("*").alias("n"), F.min("other").alias("other"))
            .groupBy(within, "own").agg(F.min(F.struct("distance", "n", "other")).alias("best")))
    return (unmatched.join(near.withColumnRenamed("own", key), [within, key], "left")
            .select(*unmatched.columns, F.col("best.distance").alias("distance"),
                    F.coalesce("best.n", F.lit(0).cast("long")).alias("candidates"),
                    F.when(F.col("best.n") == 1, F.col("best.other")).alias("likely")))
