"""Readers: stored tables, message streams and CSV line exports."""

from webtally.sources.tables import Tables, read_table
from webtally.sources.csv_exports import read_csv_lines

__all__ = [
    "Tables", "read_table",
     "read_csv_lines",
]
