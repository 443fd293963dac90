"""Readers and writers for the accident exports."""

from roadsift.sources.tables import (
    ACCIDENTS_SCHEMA,
    CASUALTIES_SCHEMA,
    CODE_LABELS_SCHEMA,
    EXPORT_SCHEMAS,
    VEHICLES_SCHEMA,
    load_exports,
    read_table,
    scan_csv,
)

__all__ = [
    "ACCIDENTS_SCHEMA",
    "CASUALTIES_SCHEMA",
    "CODE_LABELS_SCHEMA",
    "EXPORT_SCHEMAS",
    "VEHICLES_SCHEMA",
    "load_exports",
    "read_table",
    "scan_csv",
]
