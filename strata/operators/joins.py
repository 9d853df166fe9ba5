"""Lookup joins between a large table and a keyed lookup side.

A lookup side is broadcast only when its row count is known and below the
session's limit (``spark.strata.broadcastMaxRows``); otherwise the join
shuffles and adaptive execution may still switch to a broadcast at run time
from measured sizes, or split a skewed key. Rows whose join key is NULL can
never match, so a left lookup spreads them over the shuffle instead of sending
all of them to the single partition that NULL hashes to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import broadcast_row_limit


def fits_broadcast(df: DataFrame, rows: int | None) -> bool:
    """True when ``rows`` is a known count within the session's broadcast limit."""
    return rows is not None and rows <= broadcast_row_limit(df.sparkSession)


def left_match(base: DataFrame, right: DataFrame, left_on: str, right_on: str, *, broadcast: bool,
               spread_by: Sequence[str] | None = None) -> DataFrame:
    """All of ``base`` with the rows of ``right`` where ``left_on = right_on``, in one pass over ``base``.

    A shuffled join would send every NULL key to one task. A second join column prevents it: it is 0
    for all keys, and a hash of the columns ``spread_by`` (default: all) where the key is NULL.
    """
    matches = base[f"`{left_on}`"] == right[f"`{right_on}`"]
    if broadcast:
        return base.join(F.broadcast(right), matches, "left")
    spread = F.xxhash64(*[base[f"`{c}`"] for c in (spread_by or base.columns)])
    left_part = F.when(base[f"`{left_on}`"].isNull(), spread).otherwise(F.lit(0))
    # Always 0, but not a constant: the optimizer would take a constant out of the join keys.
    right_part = F.pmod(F.xxhash64(right[f"`{right_on}`"]), F.lit(1))
    return base.join(right, matches & (left_part == right_part), "left")


def lookup(base: DataFrame, side: DataFrame, left_on: str, right_on: str,
           columns: Sequence[str], *, how: str = "left", side_rows: int | None = None,
           spread_by: Sequence[str] | None = None) -> DataFrame:
    """Join ``side`` to ``base`` on ``left_on = right_on`` and add ``columns`` from ``side``.

    ``how`` is ``left`` (every base row stays; a repeated side key multiplies
    it) or ``inner``. Output columns: all of ``base``, then ``columns``. The size
    of ``side`` decides only whether it is broadcast; see ``left_match`` for ``spread_by``.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    key = "__strata_lookup_key"
    right = side.select(F.col(right_on).alias(key), *[F.col(c) for c in columns])
    right = right.filter(F.col(key).isNotNull())
    small = fits_broadcast(side, side_rows)
    if how == "left":
        joined = left_match(base, right, left_on, key, broadcast=small, spread_by=spread_by)
    else:
        joined = base.join(F.broadcast(right) if small else right, base[left_on] == right[key], "inner")
    return joined.select(*[base[f"`{c}`"] for c in base.columns], *[right[c] for c in columns])


def distinct_keys(df: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """The distinct non-NULL values of ``key`` (partial aggregation before the shuffle)."""
    return df.select(F.col(key).alias(alias or key)).filter(F.col(alias or key).isNotNull()).distinct()
