"""Per-hit session arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def gap_duration(gap: str | Column, timeout: int = 30) -> Column:
    """Seconds a hit adds to its session: the gap when at most ``timeout``, else 0.

    A null gap (first hit of the visitor's day) adds nothing.
    """
    g = F.col(gap) if isinstance(gap, str) else gap
    return F.when(g <= F.lit(timeout), g).otherwise(F.lit(0)).cast("bigint")


def start_flag(duration: str | Column) -> Column:
    """1 when a hit starts a session (it adds no time), else 0."""
    d = F.col(duration) if isinstance(duration, str) else duration
    return (d == F.lit(0)).cast("bigint")
