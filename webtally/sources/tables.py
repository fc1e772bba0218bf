"""The folders of tables that jobs read: Parquet, or any other format that Spark has a source for.

Columns and filters are named when a table is read, so that the source reads only those
columns (``ReadSchema``) and skips what the filter rules out (``PushedFilters``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession


@dataclass(frozen=True)
class Tables:
    """A folder with one table in each ``<name>.<format>``, and the options with which its source is read."""

    folder: str
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.{self.fmt}"


def read_table(spark: SparkSession, tables: str | Tables, name: str, columns: Sequence[str] | None = None,
               where: str | Column | None = None) -> DataFrame:
    """One table of a folder (a plain path holds Parquet), only ``columns`` and only rows that meet ``where``."""
    tables = tables if isinstance(tables, Tables) else Tables(tables)
    rows = spark.read.format(tables.fmt).options(**tables.options).load(tables.path(name))
    rows = rows if where is None else rows.where(where)
    return rows.select(*columns) if columns else rows
