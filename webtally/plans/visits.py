"""Reports on what visitors do: their sessions, paths, returns, systems and sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from webtally.operators import visits as ops
from webtally.operators.log import stored_log
from webtally.operators.visitors import daily_visitor_pairs, first_hits
from webtally.plans.common import DAILY_FIRST_HITS_CTE, STORED_LOG_CTE, visit_log
from webtally.plans.loading import LOAD_ACCOUNTS_SQL, LOAD_SITES_SQL, load_accounts, load_sites
from webtally.plans.sessions import daily_hits_by_visitor
from webtally.schemas import LOG_KEY


def visit_sessions(spark: SparkSession, tables_dir: str, timeout: int = 30) -> DataFrame:
    """Each session's begin, end, hits, entry page and exit page."""
    return ops.visit_sessions(visit_log(spark, tables_dir), timeout)


def session_lengths(spark: SparkSession, tables_dir: str, timeout: int = 30) -> DataFrame:
    """Each day's sessions counted by length."""
    return ops.session_lengths(visit_sessions(spark, tables_dir, timeout))


def page_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often visitors go from one page to the next, per day."""
    return ops.page_flow(visit_log(spark, tables_dir))


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each day's new visitors come back so many days later."""
    return ops.retention(daily_visitor_pairs(visit_log(spark, tables_dir, ["m_date", "fsa"])))


def crawler_share(spark: SparkSession, tables_dir: str, threshold: int = 50) -> DataFrame:
    """The share of each day's hits sent by visitors with more than ``threshold`` hits that day."""
    crawled = F.when(F.col("hits") > F.lit(threshold), F.col("hits")).otherwise(F.lit(0))
    return (daily_hits_by_visitor(spark, tables_dir).groupBy("m_date")
            .agg(F.sum("hits").alias("hits"), F.sum(crawled).alias("crawler_hits"))
            .withColumn("share", F.col("crawler_hits") / F.col("hits")))


def daily_os_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors per day by operating system and device of their first hit, which tells mobile from desktop systems."""
    columns = ["seq", *LOG_KEY, "location_os", "config_device"]
    return (first_hits(visit_log(spark, tables_dir, columns))
            .groupBy(F.col("day").alias("m_date"), F.col("location_os").alias("os_name"), "config_device")
            .agg(F.count(F.lit(1)).alias("count")))


def site_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits and visitors of each site, with its register entry and its owner's address.

    Sites that only the log or only the register knows are listed too. Hits are
    counted per visitor first, so a site with most of the hits is no single group.
    """
    log = stored_log(visit_log(spark, tables_dir, ["seq", *LOG_KEY, "idsite"])).where(F.col("idsite").isNotNull())
    traffic = (log.groupBy("idsite", "fsa").agg(F.count(F.lit(1)).alias("hits"))
               .groupBy("idsite").agg(F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("visitors")))
    owners = load_accounts(spark, tables_dir).select("login", "email")
    return (load_sites(spark, tables_dir).join(traffic, "idsite", "full").join(owners, "login", "left")
            .select("idsite", "url", "name", "login", "email",
                    F.coalesce("hits", F.lit(0)).alias("hits"),
                    F.coalesce("visitors", F.lit(0)).alias("visitors")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

VISIT_SESSIONS_SQL = STORED_LOG_CTE + """
, ordered AS (
  SELECT *, m_date - m_date % 86400 AS day,
         m_date - lag(m_date) OVER (PARTITION BY m_date - m_date % 86400, fsa ORDER BY m_date, seq) AS gap FROM log
), numbered AS (
  SELECT *, sum(CASE WHEN gap BETWEEN 1 AND 30 THEN 0 ELSE 1 END)
              OVER (PARTITION BY day, fsa ORDER BY m_date, seq ROWS UNBOUNDED PRECEDING) AS session FROM ordered
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY day, fsa, session ORDER BY m_date, seq) AS nth,
         count(*) OVER (PARTITION BY day, fsa, session) AS hits FROM numbered
)
SELECT a.seq, a.fsa, a.m_date AS started, z.m_date AS ended, a.hits,
       a.location_path AS entry_path, z.location_path AS exit_path
FROM placed a JOIN placed z ON a.day = z.day AND a.fsa = z.fsa AND a.session = z.session
WHERE a.nth = 1 AND z.nth = z.hits
"""

SESSION_LENGTHS_SQL = f"""
SELECT started - started % 86400 AS m_date,
       CASE WHEN ended - started <= 30 THEN '0-30' WHEN ended - started <= 300 THEN '31-300' ELSE 'longer' END AS length,
       count(*) AS sessions
FROM ({VISIT_SESSIONS_SQL}) GROUP BY 1, 2
"""

PAGE_FLOW_SQL = STORED_LOG_CTE + """
, steps AS (
  SELECT m_date - m_date % 86400 AS day, location_path AS from_path, lead(location_path) OVER visitor AS to_path,
         lead(seq) OVER visitor AS next_seq
  FROM log WINDOW visitor AS (PARTITION BY m_date - m_date % 86400, fsa ORDER BY m_date, seq)
)
SELECT day AS m_date, from_path, to_path, count(*) AS count FROM steps WHERE next_seq IS NOT NULL GROUP BY ALL
"""

VISITOR_RETENTION_SQL = """
WITH seen AS (SELECT DISTINCT m_date // 86400 AS day, fsa FROM visit_log),
firsts AS (SELECT fsa, min(day) AS first FROM seen GROUP BY fsa)
SELECT first * 86400 AS m_date, day - first AS days_later, count(*) AS visitors
FROM seen JOIN firsts USING (fsa) GROUP BY 1, 2
"""

CRAWLER_SHARE_SQL = STORED_LOG_CTE + """
, visitors AS (SELECT m_date - m_date % 86400 AS day, fsa, count(*) AS n FROM log GROUP BY ALL)
SELECT day AS m_date, sum(n)::BIGINT AS hits, coalesce(sum(n) FILTER (n > 50), 0)::BIGINT AS crawler_hits,
       coalesce(sum(n) FILTER (n > 50), 0)::DOUBLE / sum(n)::DOUBLE AS share
FROM visitors GROUP BY day
"""

DAILY_OS_VERSIONS_SQL = STORED_LOG_CTE + DAILY_FIRST_HITS_CTE + """
SELECT day AS m_date, location_os AS os_name, config_device, count(*) AS count FROM kept GROUP BY ALL
"""

SITE_TRAFFIC_SQL = f"""
WITH sites AS ({LOAD_SITES_SQL}), accounts AS ({LOAD_ACCOUNTS_SQL}), traffic AS (
  SELECT idsite, count(*) AS hits, count(DISTINCT fsa) AS visitors
  FROM ({STORED_LOG_CTE} SELECT * FROM log) WHERE idsite IS NOT NULL GROUP BY idsite
)
SELECT idsite, url, name, login, email, coalesce(hits, 0) AS hits, coalesce(visitors, 0) AS visitors
FROM sites FULL JOIN traffic USING (idsite) LEFT JOIN accounts USING (login)
"""
