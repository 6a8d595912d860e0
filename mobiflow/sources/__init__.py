"""Readers for the raw exchange tables."""

from mobiflow.sources.tables import (
    companion_requests,
    delivery_lines,
    exchange_lines,
    exchange_records,
    exported_records,
    read_table,
    table_path,
)

__all__ = [
    "companion_requests",
    "delivery_lines",
    "exchange_lines",
    "exchange_records",
    "exported_records",
    "read_table",
    "table_path",
]
