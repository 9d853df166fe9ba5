"""Reusable DataFrame operators: ordering and keys, survivors, lookups, cleansing, history, checks.

They take column names and rules as arguments and know nothing about the CRM
and ERP schemas, so they apply to any table.
"""
