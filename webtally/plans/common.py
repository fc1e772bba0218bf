"""Shared readers and SQL fragments of the plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from webtally.sources.tables import Tables, read_table

DayRange = tuple[int, int]

# The stored visit log in DuckDB SQL: per log key, the write with the highest seq.
STORED_LOG_CTE = """WITH log AS (
  SELECT * FROM visit_log
  QUALIFY row_number() OVER (PARTITION BY m_date, userid, fsa, fsid ORDER BY seq DESC) = 1
)
"""

# Each visitor's first stored hit of each UTC day, after STORED_LOG_CTE.
DAILY_FIRST_HITS_CTE = """, kept AS (
  SELECT *, m_date - m_date % 86400 AS day FROM log
  QUALIFY row_number() OVER (PARTITION BY m_date - m_date % 86400, fsa ORDER BY m_date, seq) = 1
)
"""

# Each visitor's first stored hit over all time, after STORED_LOG_CTE.
TOTAL_FIRST_HITS_CTE = """, kept AS (
  SELECT * FROM log
  QUALIFY row_number() OVER (PARTITION BY fsa ORDER BY m_date, seq) = 1
)
"""

# Days from the log's first to its last, after STORED_LOG_CTE.
LOG_DAYS_CTE = """, days AS (
  SELECT unnest(range(lo, hi + 1, 86400)) AS day
  FROM (SELECT min(m_date - m_date % 86400) AS lo, max(m_date - m_date % 86400) AS hi FROM log)
  WHERE lo IS NOT NULL
)
"""


def visit_log(spark: SparkSession, tables_dir: str | Tables, columns: Sequence[str] | None = None,
              where: str | Column | None = None) -> DataFrame:
    """The raw visit log writes, pruned to ``columns`` and to rows that meet ``where``."""
    return read_table(spark, tables_dir, "visit_log", columns, where)


def hit_messages(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """The raw tracker messages."""
    return read_table(spark, tables_dir, "hit_messages")


def as_int(value: int) -> F.Column:
    """An int literal (report buckets are 32-bit)."""
    return F.lit(value).cast("int")
