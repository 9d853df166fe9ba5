"""Keep one survivor row per key.

The survivor is chosen with ``min_by`` over a rank struct inside a hash
aggregate, not with ``row_number`` over a window. The aggregate combines rows on
the map side before the shuffle, so a key holding a third of all rows is reduced
to one row per partition before it moves; a window would sort that whole key in
one task. The same aggregate is valid in a streaming query, where it keeps one
row of state per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import col_of

_WINNER = "__strata_winner"


def newest_first(date: Column | str) -> list[Column]:
    """Rank fields that put the newest date first and a NULL date last."""
    d = col_of(date)
    return [d.isNull(), -F.unix_date(d)]


def smallest_first(cols: Sequence[str]) -> list[Column]:
    """Rank fields that prefer the smallest values, NULL before any value."""
    return [F.col(f"`{c}`") for c in cols]


def rank_struct(fields: Sequence[Column]) -> Column:
    """A struct whose natural ordering (field by field, NULL first) is the preference order."""
    return F.struct(*[f.alias(f"r{i}") for i, f in enumerate(fields)])


def keep_first(df: DataFrame, keys: Sequence[str], rank: Sequence[Column]) -> DataFrame:
    """One row per non-NULL-or-NULL key group: the row with the smallest ``rank`` struct.

    Ties in the rank are broken arbitrarily; include every column in ``rank``
    when rows that tie must be interchangeable.
    """
    payload_cols = [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(f"`{c}`") for c in payload_cols])
    winners = df.groupBy(*keys).agg(F.min_by(payload, rank_struct(rank)).alias(_WINNER))
    return winners.select(*[F.col(f"`{c}`") if c in keys else F.col(f"{_WINNER}.`{c}`")
                            for c in df.columns])
