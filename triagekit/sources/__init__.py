"""Scans of raw tables and lookups, and table sinks."""

from triagekit.sources.csv import csv_directory_scan, csv_scan, jdbc_overwrite, jdbc_scan
from triagekit.sources.sinks import read_stored, write_csv, write_table
from triagekit.sources.tables import (
    SCHEMAS, checked_broadcast, dispatch, facility_points, normalize_blanks, read_table,
    registry, rurality, zip_points,
)

__all__ = [
    "SCHEMAS", "checked_broadcast", "csv_directory_scan", "csv_scan", "dispatch",
    "facility_points", "jdbc_overwrite", "jdbc_scan", "normalize_blanks", "read_stored",
    "read_table", "registry", "rurality", "write_csv", "write_table", "zip_points",
]
