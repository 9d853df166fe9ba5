"""Column expressions that read typed values out of raw feed text.

Every parser here is a built-in Spark expression (no Python UDF), so it stays
inside whole-stage code generation. A value that does not read cleanly becomes
NULL instead of failing the job; callers that need a hard failure can compare
the parsed and raw columns (see ``strata.operators.conform``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import col_of, trim_spaces

# ``\z`` is the very end of the text; ``$`` would also match before a final line break.
# Integer text: optional minus sign, then ASCII digits only.
INT_TEXT_PATTERN = r"^-?[0-9]+\z"
# Compact date text: exactly eight ASCII digits, yyyyMMdd.
COMPACT_DATE_PATTERN = r"^[0-9]{8}\z"
# ISO date text: yyyy-MM-dd with two-digit month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_int_text(c: Column | str) -> Column:
    """True when the text, trimmed of ASCII spaces, is an optional '-' and digits."""
    return trim_spaces(c).rlike(INT_TEXT_PATTERN)


def parse_int(c: Column | str, type_name: str = "int") -> Column:
    """Integer text (spaces around allowed) to a number, NULL when unreadable.

    ``try_cast`` returns NULL on overflow, so a value outside the target type's
    range is NULL as well. The regex guard keeps decimals, exponents, commas and
    a leading '+' out, which a bare cast would accept or round.
    """
    t = trim_spaces(c)
    return F.when(t.rlike(INT_TEXT_PATTERN), t.try_cast(type_name))


def parse_compact_date(c: Column | str) -> Column:
    """``yyyyMMdd`` text to a date; anything but eight digits forming a real date is NULL."""
    c = col_of(c)
    return F.when(c.rlike(COMPACT_DATE_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def parse_iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; other shapes and impossible dates are NULL."""
    c = col_of(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with exactly the given wall-clock time.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it (a naive ``datetime`` passed to ``lit`` would be read as
    local time).
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def to_int32(c: Column | str) -> Column:
    """Narrow a 64-bit result to 32 bits, NULL when it does not fit."""
    return col_of(c).try_cast("int")
