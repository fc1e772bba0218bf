"""Epoch-second arithmetic for UTC days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from webtally.schemas import SECONDS_PER_DAY


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_start(m_date: str | Column = "m_date") -> Column:
    """Start of the UTC day holding ``m_date`` (epoch seconds), as epoch seconds."""
    m = _col(m_date)
    return m - F.pmod(m, F.lit(SECONDS_PER_DAY))


def day_bounds(m_date: str | Column = "m_date") -> tuple[Column, Column]:
    """Start of this UTC day and of the next one."""
    start = day_start(m_date)
    return start, start + F.lit(SECONDS_PER_DAY)


def epoch_seconds(ts: str | Column) -> Column:
    """Whole epoch seconds of a timestamp, rounded down (also before 1970)."""
    micros = F.unix_micros(_col(ts))
    # The difference is an exact multiple of 10^6, so the division is exact.
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def stamp_time(df: DataFrame, time_col: str | None = None, name: str = "m_date") -> DataFrame:
    """Stamp each row once with its hit time in whole epoch seconds.

    With ``time_col`` (a broker or event timestamp) the stamp comes from the
    row; without it, every row of the batch gets the batch's current time,
    evaluated once per query rather than once per output.
    """
    source = F.col(time_col) if time_col else F.current_timestamp()
    return df.withColumn(name, epoch_seconds(source))
