"""A visitor's stored hits of one UTC day in their order: sessions, and steps from page to page.

Hits are ordered by ``(m_date, seq)``. A crawler can hold a large share of a day's
hits, so they never meet in one window whole. Within a second, hits are ordered
among themselves; between seconds, only a second's first and last hit matter.
These stay in one lane per visitor and day, at most two for each second, and the
hits between them get a lane for each second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec, functions as F

from webtally.functions.time import day_start
from webtally.operators.log import stored_log
from webtally.schemas import LOG_KEY, SECONDS_PER_DAY


def _lane() -> WindowSpec:
    return Window.partitionBy("day", "fsa", "_lane").orderBy("m_date", "seq")


def _in_lanes(writes: DataFrame) -> DataFrame:
    """Stored hits with ``day``, ``_lane``, ``_follows`` (an earlier hit shares its second) and ``_next`` (the next hit of its second)."""
    rows = stored_log(writes.select("seq", *LOG_KEY, "location_path"))
    second = Window.partitionBy("fsa", "m_date").orderBy("seq")
    return (rows.withColumn("_follows", F.lag("seq").over(second).isNotNull())
            .withColumn("_next", F.lead(F.struct("location_path")).over(second))
            .withColumn("day", day_start("m_date"))
            .withColumn("_lane", F.when(F.col("_follows") & F.col("_next").isNotNull(), F.col("m_date"))))


def visit_sessions(writes: DataFrame, timeout: int = 30) -> DataFrame:
    """One row per session: ``seq`` of its first hit, ``fsa, started, ended, hits, entry_path, exit_path``.

    A hit starts a session when it is the visitor's first of the day, shares its
    second with an earlier hit, or comes more than ``timeout`` seconds after the
    hit before. Sessions end at midnight.
    """
    gap = F.col("m_date") - F.lag("m_date").over(_lane())
    starts = F.col("_follows") | F.coalesce(gap > F.lit(timeout), F.lit(True))
    numbered = (_in_lanes(writes).withColumn("_starts", starts.cast("int"))
                .withColumn("_session", F.sum("_starts").over(_lane())))
    hit = F.struct("m_date", "seq", "location_path")
    return (numbered.groupBy("day", "fsa", "_lane", "_session")
            .agg(F.min(hit).alias("first"), F.max(hit).alias("last"), F.count(F.lit(1)).alias("hits"))
            .select("first.seq", "fsa", F.col("first.m_date").alias("started"),
                    F.col("last.m_date").alias("ended"), "hits",
                    F.col("first.location_path").alias("entry_path"),
                    F.col("last.location_path").alias("exit_path")))


def session_lengths(sessions: DataFrame) -> DataFrame:
    """Sessions per day and length: ``m_date, length`` (0-30 s, 31-300 s or longer), ``sessions``."""
    seconds = F.col("ended") - F.col("started")
    length = F.when(seconds <= 30, "0-30").when(seconds <= 300, "31-300").otherwise("longer")
    return (sessions.groupBy(day_start("started").alias("m_date"), length.alias("length"))
            .agg(F.count(F.lit(1)).alias("sessions")))


def page_flow(writes: DataFrame) -> DataFrame:
    """Steps between pages per day: ``m_date, from_path, to_path, count``.

    Every hit but a visitor's last of the day makes one step, to the next hit's page.
    """
    later = F.lead(F.struct("location_path")).over(_lane())
    steps = (_in_lanes(writes).withColumn("_to", F.coalesce("_next", later))
             .where(F.col("_to").isNotNull()))
    return (steps.groupBy(F.col("day").alias("m_date"), F.col("location_path").alias("from_path"),
                          F.col("_to.location_path").alias("to_path"))
            .agg(F.count(F.lit(1)).alias("count")))


def retention(visitor_days: DataFrame) -> DataFrame:
    """New visitors of a day by when they came back: ``m_date, days_later, visitors``.

    ``visitor_days`` are distinct ``(day, fsa)``; a visitor has one row a day at most.
    """
    first = F.min("day").over(Window.partitionBy("fsa"))
    later = F.expr(f"(day - m_date) div {SECONDS_PER_DAY}")
    return (visitor_days.withColumn("m_date", first).groupBy("m_date", later.alias("days_later"))
            .agg(F.count(F.lit(1)).alias("visitors")))
