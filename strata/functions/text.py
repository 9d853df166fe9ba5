"""Text helpers shared by cleansing rules and checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove ASCII spaces (U+0020) at both ends; tabs and no-break spaces stay."""
    return F.trim(col_of(c))


def has_padding(c: Column | str) -> Column:
    """True when the value has a leading or trailing ASCII space; NULL stays NULL."""
    c = col_of(c)
    return c != trim_spaces(c)


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix``, compared ignoring case; other values unchanged."""
    c = col_of(c)
    n = len(prefix)
    return F.when(
        F.upper(F.substring(c, 1, n)) == prefix.upper(),
        F.substring(c, n + 1, 2_147_483_647),
    ).otherwise(c)


def remove_separator(c: Column | str, sep: str) -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(col_of(c), F.lit(sep), F.lit(""))


def width_exceeded(c: Column | str, width: int = 50) -> Column:
    """True when the text is longer than ``width`` characters."""
    return F.length(col_of(c)) > width
