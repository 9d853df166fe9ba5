"""Column-level building blocks: parsers, code maps and text rules.

Each function returns a ``pyspark.sql.Column`` built from Spark built-ins, so it
can be combined freely inside one ``select`` and stays JVM-side.
"""

from strata.functions.codes import (
    COUNTRY_ALIASES,
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    MISSING,
    PRODUCT_LINE,
    map_codes,
    normalize_country,
    normalized_code,
    prefer_source,
)
from strata.functions.parsing import (
    is_int_text,
    parse_compact_date,
    parse_int,
    parse_iso_date,
    to_int32,
)
from strata.functions.text import (
    col_of,
    has_padding,
    remove_separator,
    strip_prefix,
    trim_spaces,
    width_exceeded,
)

__all__ = [
    "COUNTRY_ALIASES", "CRM_GENDER", "ERP_GENDER", "MARITAL_STATUS", "MISSING", "PRODUCT_LINE",
    "map_codes", "normalize_country", "normalized_code", "prefer_source",
    "is_int_text", "parse_compact_date", "parse_int", "parse_iso_date", "to_int32",
    "col_of", "has_padding", "remove_separator", "strip_prefix", "trim_spaces", "width_exceeded",
]
