"""Readers and writers for the raw tables."""

from quarry.sources.tables import (
    read_table,
    scan_csv,
    scan_csv_dated,
    scan_csv_drop_index,
    scan_json_records,
    sink_scores_csv,
)

__all__ = [
    "read_table",
    "scan_csv",
    "scan_csv_dated",
    "scan_csv_drop_index",
    "scan_json_records",
    "sink_scores_csv",
]
