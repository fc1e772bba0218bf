"""Traffic reports: users, new users, returning users, hits and page views per day.

A user is an exact ``(fsa, fsid)`` pair. Day-level user counts do not depend on
which write of a key stands (every write of a key has the same ``m_date``,
``fsa`` and ``fsid``), so they aggregate the raw writes directly; hit and page
counts use the stored log (one row per key, latest write).

Reports with one row per day (users, new users, returning users, hits) give 0
for a day without rows; their day range defaults to the log's first to last
day. The other reports give no row for an empty day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from webtally.functions.time import day_start
from webtally.operators.counting import (
    day_spine, filter_date_equals, filter_days, filter_history, zero_filled,
)
from webtally.operators.log import log_keys, stored_log
from webtally.operators.visitors import daily_pairs, distinct_users as distinct_pairs, first_seen
from webtally.plans.common import LOG_DAYS_CTE, STORED_LOG_CTE, DayRange, as_int, visit_log
from webtally.schemas import LOG_KEY, SECONDS_PER_DAY

_USER_COLUMNS = ["m_date", "fsa", "fsid"]


# ---------------------------------------------------------------- DataFrame level

def users_per_day(writes: DataFrame, days: DayRange | None = None) -> DataFrame:
    """``day, users``: distinct users with a row that day, 0 for an empty day."""
    scoped = filter_days(writes.select(*_USER_COLUMNS), days)
    counts = daily_pairs(scoped).groupBy("day").agg(F.count(F.lit(1)).alias("users"))
    return zero_filled(writes.sparkSession, counts, "users", days, writes)


def new_users_per_day(writes: DataFrame, days: DayRange | None = None) -> DataFrame:
    """``day, newusers``: users whose first day over the whole log is that day.

    History before the range counts, so only the range's end bounds the scan;
    its start applies after the minimum.
    """
    spark = writes.sparkSession
    pairs = writes.select(*_USER_COLUMNS)
    history = pairs if days is None else filter_history(pairs, days[1])
    firsts = first_seen(history)
    if days is not None:
        firsts = firsts.where(F.col("first_day") >= F.lit(days[0]))
    counts = (firsts.groupBy(F.col("first_day").alias("day"))
              .agg(F.count(F.lit(1)).alias("newusers")))
    return zero_filled(spark, counts, "newusers", days, pairs)


def page_views(writes: DataFrame, days: DayRange | None = None) -> DataFrame:
    """``bucket, m_date, location_path, count``: stored rows per path and day."""
    rows = stored_log(filter_days(writes.select("seq", *LOG_KEY, "location_path"), days))
    return (rows.groupBy(day_start("m_date").alias("m_date"), "location_path")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(as_int(5).alias("bucket"), "m_date", "location_path", "count"))


def first_day_page_views(writes: DataFrame) -> DataFrame:
    """Page views of only the earliest day that has rows."""
    first = writes.agg(F.min(day_start("m_date"))).scalar()
    return page_views(writes.where((F.col("m_date") >= first)
                                   & (F.col("m_date") < first + F.lit(SECONDS_PER_DAY))))


def traffic(writes: DataFrame, days: DayRange | None = None) -> DataFrame:
    """Users (bucket 0), new users (1) and page views (5) from one read of the log.

    The plan is one line, with no branch that would re-read the log:

    1. the stored-log projection ``(day, fsa, fsid, location_path)``;
    2. one ``GROUPING SETS`` aggregate giving three grains: rows per
       ``(day, location_path)``, one row per ``(day, fsa, fsid)`` (a user seen
       on a day) and one per ``(fsa, fsid)`` with its first day; the grains
       are told apart by ``grouping_id()``, never by nullness;
    3. each grain row becomes one contribution ``(bucket, m_date,
       location_path, n)`` and one last aggregate sums them, together with a
       zero contribution of buckets 0 and 1 for every day of the range.

    The range's days come from a min/max over the ``m_date`` column only.
    Output ``bucket, m_date, location_path, count``.
    """
    spark = writes.sparkSession
    scoped = writes.select("seq", *LOG_KEY, "location_path")
    if days is not None:
        scoped = scoped.where(F.col("m_date") < F.lit(days[1]))
    base = stored_log(scoped).select(day_start("m_date").alias("day"), "fsa", "fsid", "location_path")
    grains = (base.groupingSets([["day", "location_path"], ["day", "fsa", "fsid"], ["fsa", "fsid"]],
                                "day", "location_path", "fsa", "fsid")
              .agg(F.grouping_id().alias("_grain"), F.count(F.lit(1)).alias("_rows"),
                   F.min("day").alias("_first_day")))
    grain = F.col("_grain")
    if days is not None:
        day_of_grain = F.when(grain == F.lit(_USER_GRAIN), F.col("_first_day")).otherwise(F.col("day"))
        grains = grains.where(day_of_grain >= F.lit(days[0]))
    no_path = F.lit(None).cast("string")

    def contribution(bucket: int, day: F.Column, path: F.Column, n: F.Column) -> F.Column:
        return F.struct(as_int(bucket).alias("bucket"), day.alias("m_date"),
                        path.alias("location_path"), n.cast("bigint").alias("n"))

    contributions = grains.select(F.inline(F.array(
        F.when(grain == F.lit(_PATH_GRAIN),
               contribution(5, F.col("day"), F.col("location_path"), F.col("_rows")))
        .when(grain == F.lit(_USER_DAY_GRAIN), contribution(0, F.col("day"), no_path, F.lit(1)))
        .otherwise(contribution(1, F.col("_first_day"), no_path, F.lit(1))))))
    spine = day_spine(spark, writes.select("m_date"), days)
    zeros = spine.select(F.inline(F.array(contribution(0, F.col("day"), no_path, F.lit(0)),
                                          contribution(1, F.col("day"), no_path, F.lit(0)))))
    return (contributions.unionByName(zeros)
            .groupBy("bucket", "m_date", "location_path")
            .agg(F.sum("n").cast("bigint").alias("count")))


# grouping_id() of each grain over (day, location_path, fsa, fsid): a 1 bit marks
# a column that is not grouped, the first column being the highest bit.
_PATH_GRAIN = 0b0011
_USER_DAY_GRAIN = 0b0100
_USER_GRAIN = 0b1100


def hits_per_day(writes: DataFrame, days: DayRange | None = None) -> DataFrame:
    """``m_date, hits``: stored rows (distinct keys) per day, 0 for an empty day."""
    scoped = filter_days(writes.select(*LOG_KEY), days)
    counts = (log_keys(scoped).groupBy(day_start("m_date").alias("day"))
              .agg(F.count(F.lit(1)).alias("hits")))
    return (zero_filled(writes.sparkSession, counts, "hits", days, writes)
            .select(F.col("day").alias("m_date"), "hits"))


def returning_per_day(writes: DataFrame, days: DayRange | None = None) -> DataFrame:
    """``m_date, returning``: users of the day also seen on an earlier day.

    Distinct ``(day, fsa, fsid)`` rows, then a window over each user's days
    (at most one row per day, so bounded however busy the user is).
    """
    spark = writes.sparkSession
    pairs = writes.select(*_USER_COLUMNS)
    history = pairs if days is None else filter_history(pairs, days[1])
    seen = daily_pairs(history)
    first = F.min("day").over(Window.partitionBy("fsa", "fsid"))
    flagged = seen.withColumn("_returning", (F.col("day") > first).cast("bigint"))
    if days is not None:
        flagged = flagged.where(F.col("day") >= F.lit(days[0]))
    counts = flagged.groupBy("day").agg(F.sum("_returning").cast("bigint").alias("returning"))
    return (zero_filled(spark, counts, "returning", days, pairs)
            .select(F.col("day").alias("m_date"), "returning"))


def dated_users(dated: DataFrame, day: int, date_col: str = "date") -> DataFrame:
    """One-shot user count of a day from a log whose ``date_col`` holds the day start.

    Gives no row when the day has no rows. Output ``date, users``.
    """
    rows = filter_date_equals(dated, day, date_col).select(
        F.col(date_col).alias("date"), "fsa", "fsid").distinct()
    return rows.groupBy("date").agg(F.count(F.lit(1)).alias("users"))


def user_days(writes: DataFrame) -> DataFrame:
    """The last day of each login and user: ``userid, fsa, fsid, date, ck_new``.

    One row per ``(userid, fsa, fsid)``, as a later day replaces an earlier one;
    ``ck_new`` is true while that day is the first of the ``(fsa, fsid)`` pair.
    """
    day = day_start("m_date")
    rows = writes.groupBy("userid", "fsa", "fsid").agg(F.max(day).alias("day"), F.min(day).alias("first"))
    first = F.min("first").over(Window.partitionBy("fsa", "fsid"))
    return rows.select("userid", "fsa", "fsid",
                       F.date_from_unix_date((F.col("day") / F.lit(SECONDS_PER_DAY)).cast("int"))
                       .alias("date"),
                       (F.col("day") == first).alias("ck_new"))


# ---------------------------------------------------------------- queries over a tables folder

def daily_users(spark: SparkSession, tables_dir: str, days: DayRange | None = None) -> DataFrame:
    """Distinct users per day with a zero row for empty days (user_daily_report)."""
    return users_per_day(visit_log(spark, tables_dir), days).select(
        as_int(0).alias("bucket"), F.col("day").alias("m_date"), "users")


def daily_new_users(spark: SparkSession, tables_dir: str, days: DayRange | None = None) -> DataFrame:
    """Users seen for the first time per day, zero rows included (newuser_daily_report)."""
    return new_users_per_day(visit_log(spark, tables_dir), days).select(
        as_int(1).alias("bucket"), F.col("day").alias("m_date"), "newusers")


def daily_page_views(spark: SparkSession, tables_dir: str, days: DayRange | None = None) -> DataFrame:
    """Stored hits per page path per day, paths compared exactly (page_view_report)."""
    return page_views(visit_log(spark, tables_dir), days)


def traffic_reports(spark: SparkSession, tables_dir: str, days: DayRange | None = None) -> DataFrame:
    """Daily users, new users and page views together, stacked by bucket."""
    return traffic(visit_log(spark, tables_dir), days)


def daily_hits(spark: SparkSession, tables_dir: str, days: DayRange | None = None) -> DataFrame:
    """Stored hits per day, zero for days in the span without any."""
    return hits_per_day(visit_log(spark, tables_dir), days)


def daily_returning_users(spark: SparkSession, tables_dir: str,
                          days: DayRange | None = None) -> DataFrame:
    """Users per day who were also seen on an earlier day."""
    return returning_per_day(visit_log(spark, tables_dir), days)


def distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct ``(fsa, fsid)`` user of the log."""
    return distinct_pairs(visit_log(spark, tables_dir, ["fsa", "fsid"]))


def unseen_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user with its first day: per day, the users never seen before."""
    return first_seen(visit_log(spark, tables_dir, _USER_COLUMNS)).select(
        F.col("first_day").alias("m_date"), "fsa", "fsid")


# Default day of the one-shot user count: 2025-02-10 00:00:00 UTC.
DEFAULT_USERS_ON_DATE = 1739145600


def users_on_date(spark: SparkSession, tables_dir: str, day: int = DEFAULT_USERS_ON_DATE) -> DataFrame:
    """One-shot distinct-user count of ``day`` (no row when the day is empty).

    The day becomes an ``m_date`` range that Parquet can skip row groups with,
    then the log is read as a day-valued table.
    """
    scoped = filter_days(visit_log(spark, tables_dir, _USER_COLUMNS), (day, day + SECONDS_PER_DAY))
    return dated_users(scoped.select(day_start("m_date").alias("date"), "fsa", "fsid"), day)


def user_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last day of each login and user, and whether the user was new then."""
    return user_days(visit_log(spark, tables_dir, ["m_date", "userid", "fsa", "fsid"]))


def backfill_first_day_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views of the earliest day with hits only."""
    return first_day_page_views(visit_log(spark, tables_dir, ["seq", *LOG_KEY, "location_path"]))


# ---------------------------------------------------------------- reference SQL (DuckDB)

DAILY_USERS_SQL = STORED_LOG_CTE + LOG_DAYS_CTE + """
, counts AS (
  SELECT day, count(*) AS users FROM (SELECT DISTINCT m_date - m_date % 86400 AS day, fsa, fsid FROM log) GROUP BY day
)
SELECT 0::INTEGER AS bucket, days.day AS m_date, coalesce(counts.users, 0)::BIGINT AS users
FROM days LEFT JOIN counts USING (day)
"""

DAILY_NEW_USERS_SQL = STORED_LOG_CTE + LOG_DAYS_CTE + """
, counts AS (
  SELECT first_day AS day, count(*) AS newusers FROM (
    SELECT fsa, fsid, min(m_date - m_date % 86400) AS first_day FROM log GROUP BY fsa, fsid
  ) GROUP BY first_day
)
SELECT 1::INTEGER AS bucket, days.day AS m_date, coalesce(counts.newusers, 0)::BIGINT AS newusers
FROM days LEFT JOIN counts USING (day)
"""

DAILY_PAGE_VIEWS_SQL = STORED_LOG_CTE + """
SELECT 5::INTEGER AS bucket, m_date - m_date % 86400 AS m_date, location_path, count(*) AS count
FROM log GROUP BY 2, 3
"""

BACKFILL_PAGE_VIEWS_SQL = DAILY_PAGE_VIEWS_SQL

BACKFILL_FIRST_DAY_PAGE_VIEWS_SQL = STORED_LOG_CTE + """
SELECT 5::INTEGER AS bucket, m_date - m_date % 86400 AS m_date, location_path, count(*) AS count
FROM log WHERE m_date - m_date % 86400 = (SELECT min(m_date - m_date % 86400) FROM log)
GROUP BY 2, 3
"""

TRAFFIC_REPORTS_SQL = STORED_LOG_CTE + LOG_DAYS_CTE + """
, users AS (
  SELECT day, count(*) AS n FROM (SELECT DISTINCT m_date - m_date % 86400 AS day, fsa, fsid FROM log) GROUP BY day
), firsts AS (
  SELECT first_day AS day, count(*) AS n FROM (
    SELECT fsa, fsid, min(m_date - m_date % 86400) AS first_day FROM log GROUP BY fsa, fsid
  ) GROUP BY first_day
)
SELECT 0::INTEGER AS bucket, days.day AS m_date, NULL::VARCHAR AS location_path,
       coalesce(users.n, 0)::BIGINT AS count FROM days LEFT JOIN users USING (day)
UNION ALL
SELECT 1::INTEGER, days.day, NULL::VARCHAR, coalesce(firsts.n, 0)::BIGINT FROM days LEFT JOIN firsts USING (day)
UNION ALL
SELECT 5::INTEGER, m_date - m_date % 86400, location_path, count(*) FROM log GROUP BY 2, 3
"""

DAILY_HITS_SQL = STORED_LOG_CTE + LOG_DAYS_CTE + """
, counts AS (SELECT m_date - m_date % 86400 AS day, count(*) AS hits FROM log GROUP BY 1)
SELECT days.day AS m_date, coalesce(counts.hits, 0)::BIGINT AS hits FROM days LEFT JOIN counts USING (day)
"""

DAILY_RETURNING_USERS_SQL = STORED_LOG_CTE + LOG_DAYS_CTE + """
, seen AS (SELECT DISTINCT m_date - m_date % 86400 AS day, fsa, fsid FROM log)
, counts AS (
  SELECT s.day, count(*) AS returning FROM seen s
  WHERE EXISTS (SELECT 1 FROM seen e WHERE e.fsa = s.fsa AND e.fsid = s.fsid AND e.day < s.day)
  GROUP BY s.day
)
SELECT days.day AS m_date, coalesce(counts.returning, 0)::BIGINT AS returning
FROM days LEFT JOIN counts USING (day)
"""

DISTINCT_USERS_SQL = """
SELECT DISTINCT fsa, fsid FROM visit_log
"""

UNSEEN_USERS_SQL = """
SELECT min(m_date - m_date % 86400) AS m_date, fsa, fsid FROM visit_log GROUP BY fsa, fsid
"""

USERS_ON_DATE_SQL = """
SELECT 1739145600::BIGINT AS date, count(*) AS users FROM (
  SELECT DISTINCT fsa, fsid FROM visit_log WHERE m_date - m_date % 86400 = 1739145600
) HAVING count(*) > 0
"""

USER_DAILY_SQL = """
WITH rows AS (SELECT DISTINCT m_date - m_date % 86400 AS day, userid, fsa, fsid FROM visit_log)
SELECT userid, fsa, fsid, DATE '1970-01-01' + (day // 86400)::INTEGER AS date,
       day = min(day) OVER (PARTITION BY fsa, fsid) AS ck_new
FROM rows QUALIFY row_number() OVER (PARTITION BY userid, fsa, fsid ORDER BY day DESC) = 1
"""
