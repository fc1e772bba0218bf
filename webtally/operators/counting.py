"""Counting helpers and day spines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from webtally.functions.time import day_start
from webtally.schemas import SECONDS_PER_DAY

DayRange = tuple[int, int]


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Row count per key; a null key forms its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """Global row count, kept as a one-row DataFrame."""
    return df.agg(F.count(F.lit(1)).alias(name))


def filter_days(df: DataFrame, days: DayRange | None, m_date: str = "m_date") -> DataFrame:
    """Rows with ``start <= m_date < end``; a pushed-down range on the raw column."""
    if days is None:
        return df
    start, end = days
    return df.where((F.col(m_date) >= F.lit(start)) & (F.col(m_date) < F.lit(end)))


def filter_history(df: DataFrame, day: int, m_date: str = "m_date") -> DataFrame:
    """Rows before ``day``, with no look-back limit."""
    return df.where(F.col(m_date) < F.lit(day))


def filter_date_equals(df: DataFrame, day: int, date_col: str = "date") -> DataFrame:
    """Rows whose day-valued column equals ``day``."""
    return df.where(F.col(date_col) == F.lit(day))


def day_spine(spark: SparkSession, writes: DataFrame, days: DayRange | None,
              name: str = "day") -> DataFrame:
    """One row per UTC day: of ``days`` when given, else from the log's first to last day.

    The log's span is a one-row aggregate expanded with ``sequence``; nothing
    is collected.
    """
    if days is not None:
        start, end = days
        return spark.range(start, end, SECONDS_PER_DAY).select(F.col("id").alias(name))
    span = writes.agg(F.min(day_start("m_date")).alias("_lo"),
                      F.max(day_start("m_date")).alias("_hi"))
    return span.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.lit(SECONDS_PER_DAY).cast("bigint"))).alias(name))


def span_spine(frame: DataFrame, lo: str, hi: str, name: str = "day") -> DataFrame:
    """One row per UTC day from ``min(lo)`` to ``max(hi)`` of a (small) aggregated frame."""
    span = frame.agg(F.min(lo).alias("_lo"), F.max(hi).alias("_hi"))
    return span.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.lit(SECONDS_PER_DAY).cast("bigint"))).alias(name))


def zero_filled(spark: SparkSession, counts: DataFrame, value: str, days: DayRange | None,
                writes: DataFrame, day: str = "day") -> DataFrame:
    """Per-day ``counts`` with a 0 row for each missing day of ``days`` (default: the log's span).

    The span is a global min/max over the ``m_date`` column of ``writes`` alone,
    which reads one column and shuffles nothing but two numbers, instead of
    recomputing the counts.
    """
    return fill_empty_days(counts, day_spine(spark, writes.select("m_date"), days, day), value, day)


def fill_empty_days(counts: DataFrame, spine: DataFrame, value: str,
                    day: str = "day") -> DataFrame:
    """Left-join ``counts`` onto the day spine; a missing day counts 0.

    Both sides hold at most one row per day of the range.
    """
    return (spine.join(counts, on=day, how="left")
            .select(day, F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value)))
