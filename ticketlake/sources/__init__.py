"""Readers for the raw service-desk exports, always with declared schemas."""

from ticketlake.sources.exports import (
    RAW_SCHEMAS,
    RawExports,
    read_csv_export,
    read_kb_json,
    read_raw_table,
    ticket_export_lines,
)

__all__ = [
    "RAW_SCHEMAS",
    "RawExports",
    "read_csv_export",
    "read_kb_json",
    "read_raw_table",
    "ticket_export_lines",
]
