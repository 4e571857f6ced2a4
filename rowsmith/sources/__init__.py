"""Readers for landed tables, text files and CSV; JSON and Parquet writers."""

from rowsmith.sources.tables import read_table, LINE_TABLES
from rowsmith.sources.csv import read_csv_all_strings, read_csv_inferred, read_csv_with_header

__all__ = [
    "read_table",
    "LINE_TABLES",
    "read_csv_all_strings",
    "read_csv_inferred",
    "read_csv_with_header",
]
