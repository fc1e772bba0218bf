"""People instead of cookies: the visitors that one person left on several devices, joined by logins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from webtally.operators.log import log_keys
from webtally.operators.people import person_of_visitor
from webtally.plans.common import STORED_LOG_CTE, visit_log
from webtally.schemas import LOG_KEY
from webtally.sources.tables import Tables
from webtally.store import TableStore, work_root

#: Values of ``userid`` that stand for no login.
NO_LOGIN = ("-1", "")


def people(spark: SparkSession, tables_dir: str | Tables, store_root: str | None = None) -> DataFrame:
    """One row per person: ``person, visitors, logins, first_seen, last_seen, hits``.

    A person is named by its smallest visitor id; a visitor that never logged in is a person alone. The table
    ``visitor_people`` (``fsa, person``) is written to ``store_root``, or without it to a fresh folder under the
    session's ``spark.checkpoint.dir``. The log is read once, and reduced to a row per visitor and login.
    """
    store = TableStore(spark, store_root or f"{work_root(spark)}/people-{uuid.uuid4().hex[:12]}")
    login = F.when(~F.col("userid").isin(*NO_LOGIN), F.col("userid"))
    seen = (log_keys(visit_log(spark, tables_dir, LOG_KEY)).groupBy("fsa", login.alias("userid"))
            .agg(F.min("m_date").alias("first_seen"), F.max("m_date").alias("last_seen"), F.count("*").alias("hits")).checkpoint())
    joined = person_of_visitor(seen.where("userid IS NOT NULL").select("fsa", "userid"))
    everyone = seen.select("fsa").distinct().join(joined, "fsa", "left").select("fsa", F.coalesce("person", "fsa").alias("person"))
    store.write_report("visitor_people", everyone)
    return (seen.join(store.read_report("visitor_people"), "fsa").groupBy("person")
            .agg(F.count_distinct("fsa").alias("visitors"), F.count_distinct("userid").alias("logins"),
                 F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("hits").alias("hits")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

PEOPLE_SQL = STORED_LOG_CTE.replace("WITH", "WITH RECURSIVE", 1) + """
, ties AS (SELECT DISTINCT fsa, userid FROM log WHERE userid NOT IN ('-1', '')),
met AS (
  SELECT DISTINCT fsa, fsa AS other FROM log
  UNION SELECT met.fsa, b.fsa FROM met JOIN ties a ON a.fsa = met.other JOIN ties b ON b.userid = a.userid
), named AS (SELECT fsa, min(other) AS person FROM met GROUP BY fsa)
SELECT person, count(DISTINCT fsa) AS visitors, count(DISTINCT CASE WHEN userid NOT IN ('-1', '') THEN userid END) AS logins,
       min(m_date) AS first_seen, max(m_date) AS last_seen, count(*) AS hits
FROM log JOIN named USING (fsa) GROUP BY person
"""
