"""Ledger readers and layer writers."""

from tallyworks.sources.ledger import (
    MONEY,
    RAW_SCHEMAS,
    RAW_TABLES,
    LayerWriter,
    MissingTableError,
    read_layer,
    read_raw_tables,
    read_summary,
    read_table,
)

__all__ = [
    "MONEY", "RAW_SCHEMAS", "RAW_TABLES", "LayerWriter", "MissingTableError", "read_layer",
    "read_raw_tables", "read_summary", "read_table",
]
