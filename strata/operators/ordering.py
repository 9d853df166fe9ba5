"""Order-dependent operators that stay parallel when data is large or skewed.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one task,
and a window partitioned by a business key puts all rows of a hot key into one
task. The operators here avoid both:

``dense_index``
    Numbers rows 1..N in a total order. Rows are range-partitioned on the full
    sort key (so one hot leading value still spreads over many partitions when
    the later sort columns differ), sorted inside each partition and written to
    the session's reliable checkpoint folder. That fixes the partitioning, which
    makes the numbering repeatable and tolerant of lost executors. Per-partition
    row counts (one small row per partition) give each partition its offset.

``rank_within``
    Rank of a row among the rows of its key: its global index minus the first
    global index of its key, plus one. The first index per key is an aggregate
    (partial aggregation absorbs hot keys) joined back on the key.

``next_in_order``
    The values of the following row of the same key (a ``lead``), found by an
    equi-join of index ``i`` with index ``i + 1``, which spreads evenly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import col_of
from strata.session import checkpoint_dir

_PID = "__strata_pid"
_MID = "__strata_mid"
_IDX = "__strata_idx"
_FIRST = "__strata_first"
_OFFSET = "__strata_offset"
_SALT = "__strata_salt"

# Bits Spark's monotonically_increasing_id gives the row number inside a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class Indexed:
    """A DataFrame with a key column, and its exact row count if it was numbered."""

    df: DataFrame
    rows: int | None


def asc(c: Column | str) -> Column:
    """Ascending, NULL first."""
    return col_of(c).asc_nulls_first()


def desc(c: Column | str) -> Column:
    """Descending, NULL last."""
    return col_of(c).desc_nulls_last()


def dense_index(df: DataFrame, order: Sequence[Column], name: str,
                num_partitions: int | None = None) -> Indexed:
    """Add ``name`` = 1..N (bigint) following ``order``; ties keep an arbitrary order.

    ``num_partitions`` fixes the number of ranges; by default it is
    ``spark.sql.shuffle.partitions``, coalesced by adaptive execution. Make ``order`` total (include every column that can differ) when the
    numbering must be reproducible; rows that tie in every column are
    interchangeable, so any order among them gives the same result set.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    # Rows equal in every sort column are interchangeable; a per-row salt as the
    # last sort column spreads a large group of them over several range
    # partitions instead of one. Rows are sorted first, so that a task that runs
    # again gives equal rows the same salts, in whatever order they reach it.
    salted = df.sortWithinPartitions(*order).select("*", F.xxhash64(F.spark_partition_id(),
                                       F.monotonically_increasing_id()).alias(_SALT))
    full_order = list(order) + [F.col(_SALT)]
    if num_partitions:
        ranged = salted.repartitionByRange(num_partitions, *full_order)
    else:
        # Without a fixed count, adaptive execution may merge neighbouring small
        # ranges (order is kept), so a small table does not become hundreds of
        # near-empty partitions and checkpoint files.
        ranged = salted.repartitionByRange(*full_order)
    ranged = ranged.sortWithinPartitions(*full_order)
    # Fix the range partitioning and the in-partition order on reliable storage.
    fixed = ranged.drop(_SALT).checkpoint(eager=True)
    located = fixed.select(
        "*",
        F.spark_partition_id().alias(_PID),
        F.monotonically_increasing_id().alias(_MID),
    )
    counts = sorted(
        (r[0], r[1]) for r in located.groupBy(_PID).count().collect()
    )
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    # One row per partition: a size bound fixed by ``parts``, so it may be broadcast.
    offset_table = F.broadcast(spark.createDataFrame(offsets, f"{_PID} int, {_OFFSET} long"))
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), _ROW_BITS)
    out = located.join(offset_table, _PID, "inner").select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.col(_OFFSET) + local + 1).alias(name),
    )
    return Indexed(out, running)


def surrogate_key(df: DataFrame, order: Sequence[Column], name: str,
                  num_partitions: int | None = None) -> Indexed:
    """Dense surrogate key 1..N in ``order``, placed as the first column."""
    indexed = dense_index(df, order, name, num_partitions)
    return Indexed(indexed.df.select(name, *[f"`{c}`" for c in df.columns]), indexed.rows)


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... per group of ``keys`` in ``order`` (a ``row_number``)."""
    full_order = [asc(k) for k in keys] + list(order)
    indexed = dense_index(df, full_order, _IDX, num_partitions).df
    renamed = [f"__strata_key_{i}" for i in range(len(keys))]
    firsts = (indexed.groupBy(*keys).agg(F.min(_IDX).alias(_FIRST))
              .select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)], _FIRST))
    cond = None
    for k, r in zip(keys, renamed):
        c = F.col(k).eqNullSafe(F.col(r))
        cond = c if cond is None else (cond & c)
    joined = indexed.join(firsts, cond, "inner")
    return joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.col(_IDX) - F.col(_FIRST) + 1).cast("int").alias(name),
    )


def next_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  values: dict[str, str], num_partitions: int | None = None) -> DataFrame:
    """For every row, the given columns of the next row with equal ``keys`` (NULL for the last).

    ``values`` maps a source column to the output column name.
    """
    full_order = [asc(k) for k in keys] + list(order)
    indexed = dense_index(df, full_order, _IDX, num_partitions).df
    nxt = indexed.select(
        (F.col(_IDX) - 1).alias(_IDX),
        *[F.col(k).alias(f"__next_key_{i}") for i, k in enumerate(keys)],
        *[F.col(src).alias(f"__next_{dst}") for src, dst in values.items()],
    )
    joined = indexed.join(nxt, _IDX, "left")
    same_key = None
    for i, k in enumerate(keys):
        cond = F.col(k).eqNullSafe(F.col(f"__next_key_{i}"))
        same_key = cond if same_key is None else (same_key & cond)
    return joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        *[F.when(same_key, F.col(f"__next_{dst}")).alias(dst) for dst in values.values()],
    )
