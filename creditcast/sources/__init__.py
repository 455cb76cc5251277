"""Readers and writers for the lender's tables and for derived tables."""

from creditcast.sources.tables import (
    SCHEMAS,
    Sources,
    read_predictions,
    read_sources,
    read_table,
)
from creditcast.sources.workspace import new_run_dir, work_root

__all__ = [
    "SCHEMAS",
    "Sources",
    "new_run_dir",
    "read_predictions",
    "read_sources",
    "read_table",
    "work_root",
]
