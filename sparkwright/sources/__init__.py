"""Readers: every source returns a lazy DataFrame; nothing is collected."""

from sparkwright.sources.tables import read_table, read_tables
from sparkwright.sources.csv_types import csv_profile, load_exports, typed_csv_scan
from sparkwright.sources.jdbc import jdbc_scan

__all__ = [
    "read_table", "read_tables",
     "jdbc_scan",
    "csv_profile", "load_exports", "typed_csv_scan",
]
