"""Batch forms of tracker ingest and reports computed straight from messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from webtally.functions.time import day_start
from webtally.operators import ingest as ops
from webtally.operators.log import stored_log
from webtally.operators.sessions import session_overview
from webtally.plans.audience import AUDIENCE_REPORTS_SQL
from webtally.plans.common import as_int, hit_messages, visit_log
from webtally.plans.traffic import TRAFFIC_REPORTS_SQL
from webtally.schemas import HIT_COLUMNS, LOG_KEY


def parse_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message as 'ok', 'incomplete' or 'malformed': ``msg_offset, status``."""
    return ops.message_status(hit_messages(spark, tables_dir))


def hit_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages ingest quarantines: ``msg_offset, value`` (value unchanged)."""
    return ops.rejected_messages(hit_messages(spark, tables_dir))


def normalize_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted message as a flat visit row, redeliveries and key repeats kept."""
    return ops.normalize_hits(hit_messages(spark, tables_dir))


def ingest_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted hits, one per offset, upserted by log key (the batch form of ingest)."""
    return ops.ingest_hits(hit_messages(spark, tables_dir)).select(*HIT_COLUMNS)


def message_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily page views computed from raw messages: ingest, then the page-view report."""
    hits = ops.normalize_hits(hit_messages(spark, tables_dir)).select("seq", *LOG_KEY, "location_path")
    rows = stored_log(hits)
    return (rows.groupBy(day_start("m_date").alias("m_date"), "location_path")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(as_int(5).alias("bucket"), "m_date", "location_path", "count"))


def message_session_overview(spark: SparkSession, tables_dir: str, timeout: int = 30) -> DataFrame:
    """Per visitor and day session totals computed from raw messages."""
    hits = ops.normalize_hits(hit_messages(spark, tables_dir)).select(*LOG_KEY)
    return session_overview(hits, timeout, split_ties=True)


def visitor_history_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each accepted hit of a known visitor, that visitor's stored hits in the log."""
    hits = ops.normalize_hits(hit_messages(spark, tables_dir))
    return ops.visitor_history(hits, visit_log(spark, tables_dir, list(LOG_KEY)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_REQUIRED = ("'clientID', '_fsid', 'ip', 'language', 'encoding', 'screenResolution', "
             "'screenColors', 'viewportSize', 'javaEnabled', 'config_browser', "
             "'config_device', 'location', 'location_os', 'country', 'city'")


def _classified(distinct: bool) -> str:
    source = ("(SELECT DISTINCT msg_offset, broker_ts, value FROM hit_messages)" if distinct
              else "hit_messages")
    return f"""WITH parsed AS (
  SELECT msg_offset, broker_ts, value,
         CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS obj
  FROM {source}
), classified AS (
  SELECT *,
    CASE WHEN obj IS NULL THEN 'malformed'
         WHEN list_has_all(json_keys(obj), [{_REQUIRED}])
          AND coalesce(json_type(obj, '$.country') = 'OBJECT', false)
          AND coalesce(list_has_all(json_keys(obj, '$.country'), ['country_code', 'country_name']), false)
          AND coalesce(json_type(obj, '$.city') = 'OBJECT', false)
          AND coalesce(list_has_all(json_keys(obj, '$.city'), ['city']), false)
          AND json_type(obj, '$.clientID') <> 'NULL' AND json_type(obj, '$._fsid') <> 'NULL'
         THEN 'ok' ELSE 'incomplete' END AS status
  FROM parsed
), hits AS (
  SELECT msg_offset AS seq, epoch_us(broker_ts) // 1000000 AS m_date,
    coalesce(json_extract_string(obj, '$.userId'), '-1') AS userid,
    json_extract_string(obj, '$.clientID') AS fsa,
    json_extract_string(obj, '$._fsid') AS fsid,
    json_extract_string(obj, '$.ip') AS location_ipv4,
    json_extract_string(obj, '$.language') AS location_browser_lan,
    json_extract_string(obj, '$.country.country_code') AS location_country_code,
    json_extract_string(obj, '$.country.country_name') AS location_country_name,
    json_extract_string(obj, '$.encoding') AS location_browser_en,
    json_extract_string(obj, '$.screenResolution') AS config_resolution,
    json_extract_string(obj, '$.screenColors') AS config_color_depth,
    json_extract_string(obj, '$.viewportSize') AS config_viewport_size,
    json_extract_string(obj, '$.javaEnabled') AS config_java,
    json_extract_string(obj, '$.config_browser') AS config_browser,
    json_extract_string(obj, '$.config_device') AS config_device,
    json_extract_string(obj, '$.location') AS location_path,
    json_extract_string(obj, '$.city.city') AS location_city_name,
    json_extract_string(obj, '$.location_os') AS location_os
  FROM classified WHERE status = 'ok'
)
"""


PARSE_HITS_SQL = _classified(True) + """
SELECT msg_offset, status FROM classified
"""

HIT_REJECTS_SQL = _classified(True) + """
SELECT msg_offset, value FROM classified WHERE status <> 'ok'
"""

NORMALIZE_HITS_SQL = _classified(False) + """
SELECT * FROM hits
"""

INGEST_HITS_SQL = _classified(True) + """
SELECT * FROM hits
QUALIFY row_number() OVER (PARTITION BY m_date, userid, fsa, fsid ORDER BY seq DESC) = 1
"""

MESSAGE_PAGE_VIEWS_SQL = _classified(True) + """
, stored AS (
  SELECT * FROM hits
  QUALIFY row_number() OVER (PARTITION BY m_date, userid, fsa, fsid ORDER BY seq DESC) = 1
)
SELECT 5::INTEGER AS bucket, m_date - m_date % 86400 AS m_date, location_path, count(*) AS count
FROM stored GROUP BY 2, 3
"""

MESSAGE_SESSION_OVERVIEW_SQL = _classified(True) + """
, stored AS (SELECT DISTINCT m_date, userid, fsa, fsid FROM hits)
, measured AS (
  SELECT fsa, m_date - m_date % 86400 AS day,
         CASE WHEN m_date - lag(m_date) OVER (PARTITION BY m_date - m_date % 86400, fsa ORDER BY m_date) <= 30
              THEN m_date - lag(m_date) OVER (PARTITION BY m_date - m_date % 86400, fsa ORDER BY m_date)
              ELSE 0 END AS duration
  FROM stored
)
SELECT fsa, day AS m_date, sum(duration)::BIGINT AS duration,
       sum(CASE WHEN duration = 0 THEN 1 ELSE 0 END)::BIGINT AS nb_session
FROM measured GROUP BY day, fsa
"""

VISITOR_HISTORY_LOOKUP_SQL = _classified(True) + """
, stored AS (
  SELECT fsa, count(*) AS stored_hits FROM (SELECT DISTINCT m_date, userid, fsa, fsid FROM visit_log)
  GROUP BY fsa
)
SELECT hits.seq, hits.fsa, stored.stored_hits FROM hits JOIN stored ON hits.fsa = stored.fsa
"""

# Rows that the log starts with come before all messages; a key enters it once.
LIVE_VISITOR_HISTORY_SQL = _classified(True) + """
, entered AS (
  SELECT fsa, min(seq) AS seq FROM (
    SELECT -1 AS seq, m_date, userid, fsa, fsid FROM visit_log
    UNION ALL SELECT seq, m_date, userid, fsa, fsid FROM hits)
  GROUP BY m_date, userid, fsa, fsid
), steps AS (
  SELECT fsa, seq, sum(n) AS n, bool_or(hit) AS hit
  FROM (SELECT fsa, seq, 1 AS n, false AS hit FROM entered UNION ALL SELECT fsa, seq, 0, true FROM hits)
  GROUP BY fsa, seq
), counted AS (
  SELECT seq, fsa, hit, coalesce(sum(n) OVER (PARTITION BY fsa ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS stored_hits
  FROM steps
)
SELECT seq, fsa, stored_hits FROM counted WHERE hit
"""

# The ten daily reports of the accepted messages: the reports' own SQL over the hits in place of the visit log.
LIVE_REPORTS_SQL = _classified(True) + f"""
, visit_log AS (SELECT * FROM hits)
SELECT bucket, m_date, dimension, dimension_code, count FROM ({AUDIENCE_REPORTS_SQL})
UNION ALL
SELECT bucket, m_date, location_path, NULL, count FROM ({TRAFFIC_REPORTS_SQL})
"""
