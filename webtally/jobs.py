"""Batch jobs: compute reports from a tables folder and store them.

Each job is a function ``(spark, tables_dir, store_root, ...)`` and can also be
started from the command line::

    python -m webtally.jobs traffic --tables /data/tables --store /data/reports \\
        --days 2025-02-03:2025-02-10

Recomputed days are replaced whole, so a rerun gives the same tables and a day
that lost its rows loses its stale report rows too. Results that feed several
tables are checkpointed once (reliable checkpoint in ``spark.checkpoint.dir``)
so the log is read once and a lost executor does not re-read it.
"""

from __future__ import annotations

import argparse
import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from webtally.config import apply_cluster_settings
from webtally.operators import loaders
from webtally.operators.counting import day_spine, span_spine
from webtally.operators.log import recent_days, stored_log, stored_rows, with_day
from webtally.operators.sessions import session_overview
from webtally.plans import audience as aud
from webtally.plans import shop
from webtally.plans import traffic as trf
from webtally.plans import visits as vis
from webtally.plans.common import DayRange, visit_log
from webtally.plans.people import people
from webtally.schemas import DECLARED_TABLES, LOG, RECENT_LOG, SECONDS_PER_DAY, VISIT_LOG_COLUMNS
from webtally.sources.csv_exports import read_csv_lines
from webtally.sources.tables import Tables
from webtally.store import TableStore, work_root

TRAFFIC_TABLES = {0: "user_daily_report", 1: "newuser_daily_report", 5: "page_view_report"}

# Reports that can run alone: the plan, and the table that it replaces whole.
REPORTS = {
    "daily-users": (trf.daily_users, "user_daily_report"),
    "new-users": (trf.daily_new_users, "newuser_daily_report"),
    "user-daily": (trf.user_daily, "user_daily"),
    "total-countries": (aud.total_countries, "location_report_total"),
    "total-devices": (aud.total_devices, "device_report_total"),
    "total-browsers": (aud.total_browsers, "browser_report_total"),
    "total-languages": (aud.total_languages, "browser_language_report_total"),
    "browser-events": (aud.browser_events, "browser_events"),
    "visit-sessions": (vis.visit_sessions, "visit_sessions"),
    "session-lengths": (vis.session_lengths, "session_lengths"),
    "page-flow": (vis.page_flow, "page_flow"),
    "retention": (vis.visitor_retention, "visitor_retention"),
    "crawlers": (vis.crawler_share, "crawler_share"),
    "site-traffic": (vis.site_traffic, "site_traffic"),
    "active-visitors": (shop.active_visitors, "active_visitors"),
    "checkout-funnel": (shop.checkout_funnel, "checkout_funnel"),
    "campaigns": (shop.campaign_conversions, "campaign_conversions"),
}


def report_job(spark: SparkSession, report: str, tables_dir: str | Tables, store_root: str) -> None:
    """Compute one of ``REPORTS`` over the whole log and replace its table."""
    plan, table = REPORTS[report]
    TableStore(spark, store_root).write_report(table, plan(spark, tables_dir))


def _recomputed_days(report: DataFrame, days: DayRange | None) -> DataFrame:
    """The days of the range; without one, those from the first to the last of the recomputed ``report``."""
    if days is not None:
        return day_spine(report.sparkSession, report, days, name="m_date")
    return span_spine(report, "m_date", "m_date", "m_date")


def traffic_job(spark: SparkSession, tables_dir: str | Tables, store_root: str,
                days: DayRange | None = None) -> None:
    """Daily users, new users and page views from one read of the log, each to its table."""
    store = TableStore(spark, store_root)
    stacked = trf.traffic(visit_log(spark, tables_dir), days).checkpoint()
    spine = _recomputed_days(stacked, days)
    store.replace_days("user_daily_report", stacked.where("bucket = 0").select(
        "bucket", "m_date", F.col("count").alias("users")), spine)
    store.replace_days("newuser_daily_report", stacked.where("bucket = 1").select(
        "bucket", "m_date", F.col("count").alias("newusers")), spine)
    store.replace_days("page_view_report", stacked.where("bucket = 5").select(
        "bucket", "m_date", "location_path", "count"), spine)


def audience_job(spark: SparkSession, tables_dir: str | Tables, store_root: str,
                 days: DayRange | None = None) -> None:
    """The seven daily audience tables from one read of the log and one set of first hits."""
    store = TableStore(spark, store_root)
    stacked = aud.daily_audience(visit_log(spark, tables_dir), days).checkpoint()
    spine = _recomputed_days(stacked, days)
    for spec in aud.DAILY_BREAKDOWNS:
        store.replace_days(spec.table, aud.unstacked(stacked, spec, "m_date"), spine)


def total_audience_job(spark: SparkSession, tables_dir: str | Tables, store_root: str) -> None:
    """The four all-time breakdowns from one read of the log, each to ``<table>_total``, and ``browser_events``."""
    store = TableStore(spark, store_root)
    writes = visit_log(spark, tables_dir)
    stacked = aud.total_audience(writes).checkpoint()
    for spec in aud.TOTAL_BREAKDOWNS:
        store.write_report(f"{spec.table}_total", aud.unstacked(stacked, spec))
    store.write_report("browser_events", aud.hits_per_browser(writes))


def sessions_job(spark: SparkSession, tables_dir: str | Tables, store_root: str,
                 days: DayRange | None = None, timeout: int = 30) -> None:
    """The session overview, replacing the recomputed days."""
    store = TableStore(spark, store_root)
    within = None if days is None else (F.col("m_date") >= days[0]) & (F.col("m_date") < days[1])
    writes = visit_log(spark, tables_dir, ["m_date", "userid", "fsa", "fsid"], within)
    overview = session_overview(writes, timeout).checkpoint()
    store.replace_days("session_overview", overview, _recomputed_days(overview, days))


def backfill_page_views_job(spark: SparkSession, tables_dir: str | Tables, store_root: str,
                            days: DayRange | None = None, first_only: bool = False) -> DataFrame:
    """Recompute and store the page-view report for every day of the range; returns the table."""
    store = TableStore(spark, store_root)
    writes = visit_log(spark, tables_dir, ["seq", "m_date", "userid", "fsa", "fsid", "location_path"])
    rows = (trf.first_day_page_views(writes) if first_only else trf.page_views(writes, days)).checkpoint()
    store.replace_days("page_view_report", rows, _recomputed_days(rows, None if first_only else days))
    return store.read_report("page_view_report")


def backfill_page_views(spark: SparkSession, tables_dir: str | Tables, store_root: str | None = None,
                        days: DayRange | None = None) -> DataFrame:
    """Backfill every day of the log into a page-view table and return the stored table.

    Without ``store_root`` the table goes to a fresh folder under the
    session's ``spark.checkpoint.dir``.
    """
    root = store_root or f"{work_root(spark)}/backfill-{uuid.uuid4().hex[:12]}"
    return backfill_page_views_job(spark, tables_dir, root, days)


def users_on_date_job(spark: SparkSession, tables_dir: str | Tables, store_root: str, day: int,
                      table: str = "users_on_date") -> None:
    """One-shot user count of ``day``, upserted by date into a date-keyed table."""
    store = TableStore(spark, store_root)
    store.upsert_report(table, trf.users_on_date(spark, tables_dir, day), ["date"])


def log_upsert_job(spark: SparkSession, tables_dir: str | Tables, store_root: str,
                   table: str = LOG) -> None:
    """Apply the raw log's writes to the keyed, day-partitioned log table."""
    TableStore(spark, store_root).upsert_log(table, visit_log(spark, tables_dir))


def move_log(spark: SparkSession, tables_dir: str | Tables, store_root: str | None = None,
             fmt: str = "orc", options: Mapping[str, str] | None = None) -> DataFrame:
    """Move the visit log to a store of another format, as when the site changes its database; returns it from there.

    Writes are upserted by log key, so moving a log again changes nothing. Without ``store_root`` the store is
    a fresh folder under the session's ``spark.checkpoint.dir``.
    """
    store = TableStore(spark, store_root or f"{work_root(spark)}/moved-{uuid.uuid4().hex[:12]}", fmt, options)
    store.upsert_log(LOG, visit_log(spark, tables_dir))
    return store.read_log(LOG).select(*VISIT_LOG_COLUMNS)


def recent_log_job(spark: SparkSession, tables_dir: str | Tables, store_root: str,
                   table: str = RECENT_LOG, days: int = 2) -> None:
    """Write the recent log (newest ``days`` days), replacing its older content."""
    rows = stored_rows(recent_days(visit_log(spark, tables_dir), days)).select(*VISIT_LOG_COLUMNS)
    TableStore(spark, store_root).write_report(table, with_day(rows), partition_by="day")


def _lines(spark: SparkSession, path: str, raw: bool) -> DataFrame:
    """Numbered lines of an export: a Parquet table of them, or its ``raw`` CSV files."""
    return (read_csv_lines(spark, path) if raw else spark.read.parquet(path)).select("line_id", "line")


def load_accounts_job(spark: SparkSession, path: str, store_root: str, raw: bool = False) -> None:
    """Upsert an account export into ``fsa_user`` by login."""
    TableStore(spark, store_root).upsert_report(
        "fsa_user", loaders.load_accounts(_lines(spark, path, raw)), ["login"])


def load_sites_job(spark: SparkSession, path: str, store_root: str, raw: bool = False) -> None:
    """Upsert a site export into ``fsa_site`` by site id."""
    TableStore(spark, store_root).upsert_report(
        "fsa_site", loaders.load_sites(_lines(spark, path, raw)), ["idsite"])


def load_visits_job(spark: SparkSession, path: str, store_root: str, m_date: int,
                    table: str = LOG, raw: bool = False) -> None:
    """Upsert a visit export stamped ``m_date`` into the log table.

    Lines become writes ordered by their line id, after all stored writes of that
    time, so a corrected export replaces an earlier one. Columns the export
    lacks stay null.
    """
    store = TableStore(spark, store_root)
    stored = store.read_log(table, [m_date - m_date % SECONDS_PER_DAY]).where(F.col("m_date") == m_date)
    after = stored.agg(F.coalesce(F.max("seq") + 1, F.lit(0))).first()[0]
    rows = (loaders.split_lines(_lines(spark, path, raw), loaders.VISIT_CSV_FIELDS)
            .withColumn("m_date", F.lit(m_date).cast("bigint"))
            .withColumn("seq", F.col("line_id") + F.lit(after)))
    full = rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c)
                         for c in VISIT_LOG_COLUMNS])
    store.upsert_log(table, full)


def visit_actions(spark: SparkSession, tables_dir: str | Tables, store_root: str | None = None) -> DataFrame:
    """Fill the register of pages and the links from visits to pages: ``userid, fsa, fsid, idaction, name``.

    A page's id is the hash of its path, so it stays the same in every run, whatever else the log holds. Without
    ``store_root`` the tables go to a fresh folder under the session's ``spark.checkpoint.dir``.
    """
    store = TableStore(spark, store_root or f"{work_root(spark)}/actions-{uuid.uuid4().hex[:12]}")
    log = stored_log(visit_log(spark, tables_dir, ["seq", "m_date", "userid", "fsa", "fsid", "location_path"]))
    visits = (log.where("location_path IS NOT NULL")
              .select("userid", "fsa", "fsid", F.sha2("location_path", 256).alias("idaction"), F.col("location_path").alias("name")).distinct().checkpoint())
    store.upsert_report("fsa_log_action", visits.select("idaction", "name").distinct(), ["idaction"])
    store.upsert_report("fsa_log_link_visit_action", visits.drop("name"), ["userid", "fsa", "fsid", "idaction"])
    return store.read_report("fsa_log_link_visit_action").join(store.read_report("fsa_log_action"), "idaction").select(*visits.columns)


def reset_tables(spark: SparkSession, store_root: str, names: list[str] | None = None) -> list[str]:
    """Make each named declared table (default: all ten) an empty typed table."""
    store = TableStore(spark, store_root)
    names = list(DECLARED_TABLES) if names is None else names
    for name in names:
        schema, _key = DECLARED_TABLES[name]
        if name == LOG:
            store.reset_log(name)
        else:
            store.write_report(name, spark.createDataFrame([], schema))
    return names


# ---------------------------------------------------------------- command line

def _day(text: str) -> int:
    d = dt.date.fromisoformat(text)
    return int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp())


def _days(text: str | None) -> DayRange | None:
    if not text:
        return None
    start, end = text.split(":")
    return _day(start), _day(end)


def _options(given: list[str]) -> dict[str, str]:
    return dict(option.split("=", 1) for option in given)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="webtally.jobs", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["traffic", "audience", "totals", "sessions", "backfill",
                                        "log", "move-log", "recent", "actions", "people", "accounts", "sites", "visits", "reset",
                                        "users-on-date", *REPORTS])
    parser.add_argument("--tables", help="folder of input tables")
    parser.add_argument("--format", default="parquet", help="format of the input tables")
    parser.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", help="for the source of the input tables")
    parser.add_argument("--store-format", default="orc", help="move-log: format of the new store")
    parser.add_argument("--store-option", action="append", default=[], metavar="KEY=VALUE", help="move-log: for the new store")
    parser.add_argument("--input", help="an export: a Parquet table of its lines, or with --raw its CSV files")
    parser.add_argument("--raw", action="store_true", help="--input holds CSV files")
    parser.add_argument("--store", required=True, help="folder of stored tables")
    parser.add_argument("--days", help="half-open day range START:END (yyyy-mm-dd)")
    parser.add_argument("--day", help="one day (yyyy-mm-dd)")
    parser.add_argument("--load-time", type=int, help="epoch seconds stamped on loaded visits")
    parser.add_argument("--first-only", action="store_true")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"webtally-{args.job}").getOrCreate()
    apply_cluster_settings(spark)
    days = _days(args.days)
    tables = Tables(args.tables or "", args.format, _options(args.option))
    run = {
        "traffic": lambda: traffic_job(spark, tables, args.store, days),
        "audience": lambda: audience_job(spark, tables, args.store, days),
        "totals": lambda: total_audience_job(spark, tables, args.store),
        "sessions": lambda: sessions_job(spark, tables, args.store, days),
        "backfill": lambda: backfill_page_views_job(spark, tables, args.store, days,
                                                    args.first_only),
        "log": lambda: log_upsert_job(spark, tables, args.store),
        "move-log": lambda: move_log(spark, tables, args.store, args.store_format, _options(args.store_option)),
        "actions": lambda: visit_actions(spark, tables, args.store),
        "people": lambda: people(spark, tables, args.store),
        "recent": lambda: recent_log_job(spark, tables, args.store),
        "accounts": lambda: load_accounts_job(spark, args.input, args.store, args.raw),
        "sites": lambda: load_sites_job(spark, args.input, args.store, args.raw),
        "visits": lambda: load_visits_job(spark, args.input, args.store, args.load_time,
                                          raw=args.raw),
        "reset": lambda: reset_tables(spark, args.store),
        "users-on-date": lambda: users_on_date_job(spark, tables, args.store, _day(args.day)),
        **{name: lambda name=name: report_job(spark, name, tables, args.store) for name in REPORTS},
    }
    run[args.job]()


if __name__ == "__main__":
    main()
