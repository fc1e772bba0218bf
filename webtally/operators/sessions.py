"""Sessions: gaps between a visitor's hits of one UTC day.

Rows are the stored log's rows (one per key). A visitor's rows of a day are
ordered by ``m_date``; a row's gap is the seconds since the previous row, its
duration share is the gap when at most the timeout, else 0, and a row with
share 0 starts a session. Rows in the same second have gap 0, so by default
each of them after the first starts a session too; sessions end at midnight.

Skew: a crawler can hold a large share of one day's rows. Every plan here first
aggregates to one row per ``(fsa, second)`` with partial aggregation before the
shuffle, so the only window runs over at most 86,400 rows per visitor and day,
however many hits the visitor sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from webtally.functions.session_math import gap_duration, start_flag
from webtally.functions.time import day_start
from webtally.operators.log import log_keys, stored_log
from webtally.schemas import LOG_KEY


def _second_gaps(per_second: DataFrame) -> DataFrame:
    """Add ``day`` and ``second_gap``: seconds since the visitor's previous busy second that day."""
    w = Window.partitionBy("day", "fsa").orderBy("m_date")
    return (per_second.withColumn("day", day_start("m_date"))
            .withColumn("second_gap", F.col("m_date") - F.lag("m_date").over(w)))


def session_overview(writes: DataFrame, timeout: int = 30, split_ties: bool = True) -> DataFrame:
    """Per ``(day, fsa)``: total active seconds and number of sessions.

    Output ``fsa, m_date (the day), duration, nb_session``. With
    ``split_ties=False`` a hit in the same second as the previous one
    continues the session.
    """
    # Each step aggregates partially before its shuffle, so copies of one write
    # and a visitor's many hits in one second collapse map-side; a single
    # repartition on (fsa, m_date) would save a shuffle but send such a group
    # whole to one task.
    per_second = (log_keys(writes).groupBy("fsa", "m_date")
                  .agg(F.count(F.lit(1)).alias("_rows")))
    gaps = _second_gaps(per_second)
    duration = gap_duration("second_gap", timeout)
    starts = start_flag(duration)
    if split_ties:
        starts = starts + F.col("_rows") - F.lit(1)
    return (gaps.groupBy("day", "fsa")
            .agg(F.sum(duration).cast("bigint").alias("duration"),
                 F.sum(starts).cast("bigint").alias("nb_session"))
            .select("fsa", F.col("day").alias("m_date"), "duration", "nb_session"))


def hit_gaps(writes: DataFrame) -> DataFrame:
    """Each stored row with ``gap``: seconds since the visitor's previous row that day.

    Rows are ordered by ``(m_date, seq)``, so within one second the row with the
    smallest ``seq`` gets the gap to the previous second (null on the day's
    first second) and the others get 0. The key dedup drops copies map-side
    before its shuffle; the deduplicated rows then meet the per-second table
    on ``(fsa, m_date)``.
    Output ``seq, fsa, m_date, gap``.
    """
    rows = stored_log(writes.select("seq", *LOG_KEY))
    per_second = rows.groupBy("fsa", "m_date").agg(F.min("seq").alias("_first_seq"))
    gaps = _second_gaps(per_second).select("fsa", "m_date", "_first_seq", "second_gap")
    return (rows.join(gaps, on=["fsa", "m_date"], how="inner")
            .select("seq", "fsa", "m_date",
                    F.when(F.col("seq") == F.col("_first_seq"), F.col("second_gap"))
                    .otherwise(F.lit(0).cast("bigint")).alias("gap")))


def gap_measures(writes: DataFrame, timeout: int = 30) -> DataFrame:
    """Each stored row's duration share and session-start flag: ``seq, duration, is_start``."""
    duration = gap_duration("gap", timeout)
    return hit_gaps(writes).select("seq", duration.alias("duration"),
                                   start_flag(duration).alias("is_start"))


def daily_session_totals(overview: DataFrame) -> DataFrame:
    """Per day: visitors, active seconds and sessions, from a session overview."""
    return (overview.groupBy("m_date")
            .agg(F.count(F.lit(1)).alias("visitors"),
                 F.sum("duration").cast("bigint").alias("duration"),
                 F.sum("nb_session").cast("bigint").alias("sessions")))
