"""Code-to-label mappings used when cleansing the CRM and ERP feeds.

A code is compared after trimming ASCII spaces and upper-casing, so ``' s'``
and ``'S'`` are the same code. Unknown codes and NULL map to ``n/a``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import col_of, trim_spaces

MISSING = "n/a"

# CRM marital status codes and their labels.
MARITAL_STATUS = {"S": "Single", "M": "Married"}

# CRM gender codes and their labels (single letters only).
CRM_GENDER = {"F": "Female", "M": "Male"}

# ERP gender values and their labels (letters and full words).
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# CRM product line codes and their labels.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# ERP country codes and the country names they stand for.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def normalized_code(c: Column | str) -> Column:
    """The comparison form of a code: trimmed of ASCII spaces and upper-cased."""
    return F.upper(trim_spaces(c))


def map_codes(c: Column | str, mapping: Mapping[str, str], default: str = MISSING) -> Column:
    """Map a code to its label; NULL and unknown codes give ``default``."""
    code = normalized_code(c)
    expr = None
    for key, label in mapping.items():
        cond = code == key.upper()
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def normalize_country(c: Column | str, aliases: Mapping[str, str] = COUNTRY_ALIASES,
                      missing: str = MISSING) -> Column:
    """Country code to name; blank or NULL gives ``missing``; other values pass through trimmed."""
    trimmed = trim_spaces(c)
    code = F.upper(trimmed)
    expr = F.when(trimmed.isNull() | (trimmed == ""), missing)
    for key, name in aliases.items():
        expr = expr.when(code == key.upper(), name)
    return expr.otherwise(trimmed)


def prefer_source(primary: Column | str, fallback: Column | str, missing: str = MISSING) -> Column:
    """Survivorship: the primary value unless it is ``missing``, then the fallback, then ``missing``."""
    return F.coalesce(F.nullif(col_of(primary), F.lit(missing)), col_of(fallback), F.lit(missing))
