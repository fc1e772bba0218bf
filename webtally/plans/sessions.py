"""Session reports over the stored log (30-second inactivity timeout by default)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from webtally.functions.time import day_start
from webtally.operators import sessions as ops
from webtally.operators.counting import filter_days
from webtally.operators.log import log_keys
from webtally.plans.common import STORED_LOG_CTE, DayRange, visit_log
from webtally.schemas import LOG_KEY

_SESSION_COLUMNS = list(LOG_KEY)


def session_overview(spark: SparkSession, tables_dir: str, days: DayRange | None = None,
                     timeout: int = 30) -> DataFrame:
    """Per visitor and day: active seconds and sessions; a same-second hit starts one."""
    writes = filter_days(visit_log(spark, tables_dir, _SESSION_COLUMNS), days)
    return ops.session_overview(writes, timeout, split_ties=True)


def session_overview_merged_ties(spark: SparkSession, tables_dir: str,
                                 days: DayRange | None = None, timeout: int = 30) -> DataFrame:
    """Session overview in which hits sharing a second continue one session."""
    writes = filter_days(visit_log(spark, tables_dir, _SESSION_COLUMNS), days)
    return ops.session_overview(writes, timeout, split_ties=False)


def hit_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored hit with the seconds since the visitor's previous hit that day."""
    return ops.hit_gaps(visit_log(spark, tables_dir, ["seq", *LOG_KEY]))


def gap_measures(spark: SparkSession, tables_dir: str, timeout: int = 30) -> DataFrame:
    """Each stored hit's session duration share and session-start flag."""
    return ops.gap_measures(visit_log(spark, tables_dir, ["seq", *LOG_KEY]), timeout)


def daily_session_totals(spark: SparkSession, tables_dir: str, days: DayRange | None = None,
                         timeout: int = 30) -> DataFrame:
    """Per day: visitors, active seconds and sessions of the session overview."""
    return ops.daily_session_totals(session_overview(spark, tables_dir, days, timeout))


def daily_hits_by_visitor(spark: SparkSession, tables_dir: str,
                          days: DayRange | None = None) -> DataFrame:
    """Stored hits per visitor and day; exposes crawlers and other heavy visitors."""
    keys = log_keys(filter_days(visit_log(spark, tables_dir, _SESSION_COLUMNS), days))
    return (keys.groupBy(day_start("m_date").alias("m_date"), "fsa")
            .agg(F.count(F.lit(1)).alias("hits")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_GAPS_CTE = """, ordered AS (
  SELECT seq, fsa, m_date, m_date - m_date % 86400 AS day,
         m_date - lag(m_date) OVER (PARTITION BY m_date - m_date % 86400, fsa ORDER BY m_date, seq) AS gap
  FROM log
), measured AS (
  SELECT *, CASE WHEN gap <= 30 THEN gap ELSE 0 END AS duration FROM ordered
)
"""

SESSION_OVERVIEW_SQL = STORED_LOG_CTE + _GAPS_CTE + """
SELECT fsa, day AS m_date, sum(duration)::BIGINT AS duration,
       sum(CASE WHEN duration = 0 THEN 1 ELSE 0 END)::BIGINT AS nb_session
FROM measured GROUP BY day, fsa
"""

SESSION_OVERVIEW_MERGED_TIES_SQL = STORED_LOG_CTE + _GAPS_CTE + """
SELECT fsa, day AS m_date, sum(duration)::BIGINT AS duration,
       sum(CASE WHEN gap IS NULL OR gap > 30 THEN 1 ELSE 0 END)::BIGINT AS nb_session
FROM measured GROUP BY day, fsa
"""

HIT_GAPS_SQL = STORED_LOG_CTE + _GAPS_CTE + """
SELECT seq, fsa, m_date, gap FROM ordered
"""

GAP_MEASURES_SQL = STORED_LOG_CTE + _GAPS_CTE + """
SELECT seq, duration::BIGINT AS duration, CASE WHEN duration = 0 THEN 1 ELSE 0 END::BIGINT AS is_start
FROM measured
"""

DAILY_SESSION_TOTALS_SQL = STORED_LOG_CTE + _GAPS_CTE + """
SELECT day AS m_date, count(DISTINCT fsa) AS visitors, sum(duration)::BIGINT AS duration,
       sum(CASE WHEN duration = 0 THEN 1 ELSE 0 END)::BIGINT AS sessions
FROM measured GROUP BY day
"""

DAILY_HITS_BY_VISITOR_SQL = STORED_LOG_CTE + """
SELECT m_date - m_date % 86400 AS m_date, fsa, count(*) AS hits FROM log GROUP BY 1, 2
"""
