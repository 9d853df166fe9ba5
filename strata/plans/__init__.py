"""The warehouse: silver and gold builds, checks, reports, loads, audits and segments.

Each module also holds reference SQL (DuckDB dialect) restating what its
queries return, used by the test suite.
"""
