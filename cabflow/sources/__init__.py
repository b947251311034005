"""Readers: declared-schema scans, month selection, external tables, seeds and drift."""

from cabflow.sources.readers import (
    read_declared,
    read_external,
    read_feed,
    read_month,
    read_table,
    ref,
    sql_over_view,
    union_month_tables,
)
from cabflow.sources.drift import conform_schema

__all__ = [
    "conform_schema",
    "read_declared",
    "read_external",
    "read_feed",
    "read_month",
    "read_table",
    "ref",
    "sql_over_view",
]
