"""Conformance of raw text columns to their declared silver types.

``conform_report`` counts, per column, NULL inputs, values that would not
convert and values over the declared text width, in a single aggregation pass
over the table (all counters are computed together, then unpivoted into one row
per column). It tells whether a typed load would lose values before running it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.parsing import parse_compact_date, parse_int
from strata.schemas import TEXT_WIDTH

# Target kinds and the parser that reads each one (NULL when a value fails).
PARSERS: dict[str, Callable[[Column], Column] | None] = {
    "text": None,
    "int": lambda c: parse_int(c),
    "compact_date": lambda c: parse_compact_date(c),
}


def conform_report(df: DataFrame, kinds: Mapping[str, str], width: int = TEXT_WIDTH) -> DataFrame:
    """One row per column: ``column_name``, ``nulls``, ``failed``, ``over_width``."""
    aggs: list[Column] = []
    for i, (name, kind) in enumerate(kinds.items()):
        if kind not in PARSERS:
            raise ValueError(f"unknown kind {kind!r} for column {name!r}")
        c = F.col(f"`{name}`")
        parser = PARSERS[kind]
        failed = F.lit(False) if parser is None else (c.isNotNull() & parser(c).isNull())
        aggs += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            F.count_if(failed).alias(f"f{i}"),
            F.count_if(F.length(c) > width).alias(f"w{i}"),
        ]
    totals = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"n{i}").alias("nulls"),
                 F.col(f"f{i}").alias("failed"), F.col(f"w{i}").alias("over_width"))
        for i, name in enumerate(kinds)
    ]))
    return totals.select(rows.alias("r")).select("r.*")
