"""Generic cleansing operators over DataFrames.

They take column names and rules as arguments; the silver builds apply them to
the CRM and ERP tables. Each is a projection or a filter, so it adds no
shuffle and stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.parsing import ntz_literal, parse_int, parse_iso_date
from strata.functions.text import trim_spaces, width_exceeded
from strata.schemas import TEXT_WIDTH


def _replace_columns(df: DataFrame, new: Mapping[str, Column]) -> DataFrame:
    """Replace (or append) columns in one projection, keeping the column order."""
    out = [new[c].alias(c) if c in new else F.col(f"`{c}`") for c in df.columns]
    out += [expr.alias(name) for name, expr in new.items() if name not in df.columns]
    return df.select(*out)


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove leading and trailing ASCII spaces from the listed text columns."""
    return _replace_columns(df, {c: trim_spaces(c) for c in cols})


def split_composite_key(df: DataFrame, col: str, parts: Mapping[str, tuple[int, int | None, str | None]],
                        drop: bool = False) -> DataFrame:
    """Split a fixed-position key into new columns.

    ``parts`` maps an output name to ``(start, length, separator_replacement)``:
    1-based start, length (None for the rest of the key) and an optional
    ``(old, new)`` text replacement given as ``"old>new"``. For example
    ``{"cat_id": (1, 5, "->_"), "prd_key": (7, None, None)}`` turns
    ``CO-RF-FR-R92B`` into ``CO_RF`` and ``FR-R92B``.
    """
    new: dict[str, Column] = {}
    for name, (start, length, replace) in parts.items():
        piece = F.substring(col, start, length if length is not None else 2_147_483_647)
        if replace:
            old, repl = replace.split(">", 1)
            piece = F.replace(piece, F.lit(old), F.lit(repl))
        new[name] = piece
    out = _replace_columns(df, new)
    return out.drop(col) if drop and col not in parts else out


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL in the listed columns by a default (other values, negatives included, stay)."""
    return _replace_columns(df, {c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key columns are all present."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else (cond & c)
    return df.filter(cond)


def current_rows(df: DataFrame, end_col: str) -> DataFrame:
    """Open-ended versions only (no end date)."""
    return df.filter(F.col(end_col).isNull())


def audit_stamp(df: DataFrame, as_of: dt.datetime, name: str = "dwh_create_date") -> DataFrame:
    """Append the load time as a ``timestamp_ntz`` column."""
    return df.select("*", ntz_literal(as_of).alias(name))


def conform_schema(df: DataFrame, schema: T.StructType, *, strict: bool = False,
                   width: int = TEXT_WIDTH) -> DataFrame:
    """Cast text columns to a table's declared types, by name, in the schema's order.

    Integers read integer text (spaces around allowed, 32 or 64 bits by type),
    dates read ``yyyy-MM-dd`` and text is kept. A value that does not convert
    becomes NULL; with ``strict=True`` it fails the job instead, as does text
    over ``width`` characters, so a load can refuse to lose values silently.
    """
    out = []
    for field in schema.fields:
        src = F.col(f"`{field.name}`")
        t = field.dataType
        if isinstance(t, T.StringType):
            value = src
            bad = width_exceeded(src, width)
        elif isinstance(t, (T.IntegerType, T.LongType)):
            value = parse_int(src, "int" if isinstance(t, T.IntegerType) else "long")
            bad = src.isNotNull() & value.isNull()
        elif isinstance(t, T.DateType):
            value = parse_iso_date(src)
            bad = src.isNotNull() & value.isNull()
        else:
            value = src.try_cast(t)
            bad = src.isNotNull() & value.isNull()
        if strict:
            msg = F.concat(F.lit(f"value does not fit {field.name} {t.simpleString()}: "),
                           src.cast("string"))
            value = F.when(F.coalesce(bad, F.lit(False)), F.raise_error(msg).cast(t)).otherwise(value)
        out.append(value.cast(t).alias(field.name))
    return df.select(*out)


def preview_changes(df: DataFrame, rules: Mapping[str, Column], *, where: Column | None = None,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Dry run of cleansing rules: ``old_<col>`` beside the rule's new value for each column.

    ``keep`` lists unchanged columns to show as they are; ``where`` limits the
    preview to the rows a rule is meant to fix.
    """
    rows = df.filter(where) if where is not None else df
    out: list[Column] = []
    for c in keep:
        out.append(F.col(f"`{c}`"))
    for name, rule in rules.items():
        out += [F.col(f"`{name}`").alias(f"old_{name}"), rule.alias(name)]
    return rows.select(*out)


def enforce_width(df: DataFrame, width: int = TEXT_WIDTH) -> DataFrame:
    """Fail the job on any text value longer than ``width`` characters.

    For loads that must refuse to store values a declared ``varchar(width)``
    column could not hold, instead of keeping them.
    """
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            msg = F.concat(F.lit(f"{field.name} longer than {width} characters: "), c)
            c = F.when(F.coalesce(width_exceeded(c, width), F.lit(False)),
                       F.raise_error(msg).cast("string")).otherwise(c)
        out.append(c.alias(field.name))
    return df.select(*out)
