"""Data-quality checks. Each returns the violating rows as a DataFrame.

A check never stops at the first violation and never samples: it returns every
violating row (or group), so its row count is the size of the problem. Checks
are plain filters, aggregates and anti joins, so they run at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import has_padding
from strata.operators.joins import distinct_keys, fits_broadcast, left_match
from strata.session import checkpoint_dir


def duplicate_keys(df: DataFrame, keys: Sequence[str], *, report_null: bool = True,
                   count_name: str = "duplicate_count") -> DataFrame:
    """Keys that occur more than once, with their row count.

    With ``report_null`` a group whose key is NULL is reported even with one
    row, since a missing key is a primary-key violation by itself. The count is
    an aggregate with map-side combining, so hot keys do not overload a task.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    bad = F.col(count_name) > 1
    if report_null:
        for k in keys:
            bad = bad | F.col(k).isNull()
    return counted.filter(bad)


def padded_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where any listed column has a leading or trailing ASCII space."""
    cond: Column | None = None
    for c in columns:
        flag = F.coalesce(has_padding(c), F.lit(False))
        cond = flag if cond is None else (cond | flag)
    return df.filter(cond)


def distinct_values(df: DataFrame, columns: Sequence[str] | dict[str, Column],
                    name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Distinct values (NULL included) of several columns or expressions in one scan.

    The columns are unpivoted into ``(name_col, value_col)`` pairs and then
    de-duplicated, so one pass over the table profiles all of them.
    """
    exprs = columns if isinstance(columns, dict) else {c: F.col(c) for c in columns}
    pairs = F.explode(F.array(*[
        F.struct(F.lit(n).alias(name_col), e.cast("string").alias(value_col))
        for n, e in exprs.items()
    ]))
    return df.select(pairs.alias("__p")).select("__p.*").distinct()


def orphans(child: DataFrame, child_key: Column, parent: DataFrame, parent_key: str,
            key_name: str = "__strata_child_key") -> DataFrame:
    """Child rows whose aligned key is not NULL and matches no non-NULL parent key.

    NULL parent keys are ignored, so they cannot hide orphans (unlike ``NOT
    IN``). The result has the child's columns plus ``key_name``.
    """
    keyed = child.withColumn(key_name, child_key).filter(F.col(key_name).isNotNull())
    return keyed.join(distinct_keys(parent, parent_key, key_name), key_name, "left_anti")


def missing_references(fact: DataFrame,
                       refs: Sequence[tuple[str, DataFrame, str, int | None]]) -> DataFrame:
    """Fact rows where any reference key is NULL or absent from its dimension.

    ``refs`` lists ``(fact_key, dimension, dimension_key, dimension_rows)``;
    the row count (or None) decides whether the key set may be broadcast. Each
    dimension is reduced to its distinct keys first, so a repeated key cannot
    multiply fact rows; every fact row appears at most once, repeats included.
    For a dimension too large to broadcast, the distinct fact keys that it lacks
    are looked up first. Whole fact rows meet only those, or nothing if there are none.
    """
    cols = [F.col(f"`{c}`") for c in fact.columns]
    out, missing = fact, F.lit(False)
    for i, (fk, dim, dk, rows) in enumerate(refs):
        key, hit = f"__strata_key_{i}", f"__strata_found_{i}"
        keys = distinct_keys(dim, dk, key)
        if fits_broadcast(dim, rows):
            out = left_match(out, keys.withColumn(hit, F.lit(True)), fk, key, broadcast=True)
            missing = missing | F.col(hit).isNull()
            continue
        checkpoint_dir(fact.sparkSession)
        absent = distinct_keys(fact, fk, key).join(keys, key, "left_anti").checkpoint()
        missing = missing | F.col(f"`{fk}`").isNull()
        if n := absent.count():
            out = left_match(out, absent.withColumn(hit, F.lit(True)), fk, key, broadcast=fits_broadcast(absent, n),
                             spread_by=fact.columns)
            missing = missing | F.col(hit).isNotNull()
    return out.filter(missing).select(*cols)


def row_count(df: DataFrame, name: str, extra: dict[str, str] | None = None) -> DataFrame:
    """One row: ``check_name`` and ``rows`` (the check's result size), plus literal columns."""
    cols = [F.lit(name).alias("check_name")]
    cols += [F.lit(v).alias(k) for k, v in (extra or {}).items()]
    return df.agg(F.count(F.lit(1)).alias("rows")).select(*cols, "rows")
