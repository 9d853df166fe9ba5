"""Reference SQL text (DuckDB dialect) that restates what each query returns.

The constants beside each plan builder are independent statements of the same
rules in plain SQL over tables named after the feeds. The test suite runs them
in DuckDB and compares the results with the Spark jobs. The helpers below
spell the shared parsing and mapping rules once, as SQL text.
"""

from __future__ import annotations

AS_OF_SQL = "TIMESTAMP '2025-01-01 12:00:00'"


def sql_int(x: str, typ: str = "INTEGER") -> str:
    """Integer text (ASCII spaces around allowed) to a number, else NULL."""
    t = f"trim({x}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS {typ}) END)"


def sql_compact_date(x: str) -> str:
    """Eight digits forming a real yyyyMMdd date, else NULL."""
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') "
            f"THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) END)")


def sql_iso_date(x: str) -> str:
    """A real yyyy-MM-dd date, else NULL."""
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({x} AS DATE) END)")


def sql_code(x: str, mapping: dict[str, str]) -> str:
    """Trimmed, upper-cased code to its label, else 'n/a'."""
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"(CASE upper(trim({x}, ' ')) {whens} ELSE 'n/a' END)"


def sql_padded(x: str) -> str:
    """True when the text has a leading or trailing ASCII space."""
    return f"coalesce({x} <> trim({x}, ' '), false)"


def sql_strip_nas(x: str) -> str:
    return f"(CASE WHEN upper(substr({x}, 1, 3)) = 'NAS' THEN substr({x}, 4) ELSE {x} END)"


def sql_country(x: str) -> str:
    t = f"trim({x}, ' ')"
    return (f"(CASE WHEN {t} IS NULL OR {t} = '' THEN 'n/a' "
            f"WHEN upper({t}) = 'DE' THEN 'Germany' "
            f"WHEN upper({t}) IN ('US', 'USA') THEN 'United States' ELSE {t} END)")


def with_ctes(ctes: dict[str, str], final: str) -> str:
    """One statement: the named common table expressions, then the final query."""
    body = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {body}\n{final}"
