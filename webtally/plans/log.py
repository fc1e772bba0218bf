"""The stored visit log and views of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webtally.operators.log import key_collisions, recent_days, stored_log, stored_rows
from webtally.plans.common import STORED_LOG_CTE, visit_log
from webtally.schemas import VISIT_LOG_COLUMNS


def log_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log's writes applied as keyed upserts: one row per key, latest write."""
    return stored_log(visit_log(spark, tables_dir)).select(*VISIT_LOG_COLUMNS)


def recent_log(spark: SparkSession, tables_dir: str, days: int = 2) -> DataFrame:
    """Stored rows of the newest ``days`` days (the newest day present and the one before).

    Every write of a key shares its day, so the day filter runs before the key
    dedup and only the recent days are shuffled.
    """
    return stored_rows(recent_days(visit_log(spark, tables_dir), days)).select(*VISIT_LOG_COLUMNS)


def log_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys written more than once (distinct seq), which the keyed log merges into one row."""
    return key_collisions(visit_log(spark, tables_dir, ["seq", "m_date", "userid", "fsa", "fsid"]))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LOG_UPSERT_SQL = STORED_LOG_CTE + """
SELECT * FROM log
"""

RECENT_LOG_SQL = STORED_LOG_CTE + """
SELECT * FROM log
WHERE m_date - m_date % 86400 >= (SELECT max(m_date - m_date % 86400) FROM log) - 86400
"""

LOG_KEY_COLLISIONS_SQL = """
SELECT m_date, userid, fsa, fsid, count(DISTINCT seq) AS writes, min(seq) AS first_seq, max(seq) AS last_seq
FROM visit_log GROUP BY m_date, userid, fsa, fsid HAVING count(DISTINCT seq) >= 2
"""

MOVED_LOG_SQL = f"""{STORED_LOG_CTE}
SELECT {', '.join(VISIT_LOG_COLUMNS)} FROM log
"""

# A page's id is the hash of its path.
VISIT_ACTIONS_SQL = f"""{STORED_LOG_CTE}
SELECT DISTINCT userid, fsa, fsid, sha256(location_path) AS idaction, location_path AS name FROM log WHERE location_path IS NOT NULL
"""
