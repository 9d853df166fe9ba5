"""Version history (type 2 slowly changing dimension) operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.ordering import asc, next_in_order

_NEXT = "__strata_next_start"


def derive_end_dates(df: DataFrame, keys: Sequence[str], start_col: str, tiebreak: Sequence[str],
                     end_col: str, num_partitions: int | None = None, in_place: bool = False) -> DataFrame:
    """Close each version the day before the next version of the same key starts.

    Versions of a key are ordered by ``start_col`` (NULL first) and then the
    ``tiebreak`` columns; the last version keeps a NULL end (still current).
    Any end date already in ``df`` is replaced. Versions sharing a start date
    get an end before their start, which ``product_version_overlaps`` reports.
    The next version is found through a global index, so one key with a huge
    history is not sorted inside a single task. ``in_place`` sorts each key's
    versions in a task instead, which needs no checkpoint: for queries over tables
    whose keys have few versions.
    """
    order = [asc(start_col)] + [asc(c) for c in tiebreak]
    base = df.drop(end_col) if end_col in df.columns else df
    if in_place:
        following = F.lead(start_col).over(Window.partitionBy(*keys).orderBy(*order))
        return base.withColumn(end_col, F.date_sub(following, 1))
    with_next = next_in_order(base, list(keys), order, {start_col: _NEXT}, num_partitions)
    return with_next.select(*[F.col(f"`{c}`") for c in base.columns],
                            F.date_sub(_NEXT, 1).alias(end_col))


def validity_periods(versions: DataFrame, key: str, values: Sequence[str], start: str, end: str) -> DataFrame:
    """Merge the successive versions of each ``key`` that are equal in ``values`` into periods.

    ``versions`` has one row per ``key`` and date ``start``. A period begins with its first version and ends
    (``end``) the day before the next one begins; the last stays open. Values that return after others begin a
    new period. A version without a date counts only if its key has no dated one. A key has at most one version a
    day, so its rows fit one task however often they were delivered.
    """
    in_order, whole = Window.partitionBy(key).orderBy(start), Window.partitionBy(key)
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(in_order)) for c in values])
    known = versions.withColumn("__newest", F.max(start).over(whole)).where(F.col(start).isNotNull() | F.col("__newest").isNull())
    begun = (known.withColumn("__begins", (F.row_number().over(in_order) == 1) | ~same).where("__begins"))
    return begun.select(key, *values, start, F.date_sub(F.lead(start).over(in_order), 1).alias(end))
