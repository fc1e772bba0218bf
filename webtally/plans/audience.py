"""Audience breakdowns: visitors counted by one attribute of a chosen hit.

Each visitor counts once per group: daily reports use the visitor's first
stored hit of the day, all-time reports its first stored hit ever, and every
attribute comes from that one row. A breakdown therefore sums to the number of
distinct visitors; it is not a distinct count per attribute value.

The seven breakdowns come from one table of specs; ``audience_reports``
computes them all from one read of the log and one deduplicated set.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from webtally.functions.time import day_start
from webtally.operators.counting import filter_days
from webtally.operators.log import stored_log
from webtally.operators.visitors import at_first_second, daily_visitor_pairs, first_hits
from webtally.plans.common import (
    DAILY_FIRST_HITS_CTE, STORED_LOG_CTE, TOTAL_FIRST_HITS_CTE, DayRange, as_int, visit_log,
)
from webtally.schemas import LOG_KEY, VISIT_LOG_COLUMNS


@dataclass(frozen=True)
class Breakdown:
    """One audience report: its bucket, table, dimensions (log column, output name) and count name."""
    bucket: int
    table: str
    dims: tuple[tuple[str, str], ...]
    count: str

    @property
    def sources(self) -> list[str]:
        return [src for src, _ in self.dims]


COUNTRIES = Breakdown(2, "location_report", (("location_country_name", "location_country_name"),
                                             ("location_country_code", "location_country_code")),
                      "location_count")
DEVICES = Breakdown(3, "device_report", (("config_device", "config_device"),), "device_count")
BROWSERS = Breakdown(4, "browser_report", (("config_browser", "config_browser"),), "browser_count")
LANGUAGES = Breakdown(6, "browser_language_report",
                      (("location_browser_lan", "browser_language"),), "count")
CITIES = Breakdown(7, "city_report", (("location_city_name", "city_name"),), "count")
SYSTEMS = Breakdown(8, "os_report", (("location_os", "os_name"),), "count")
SCREENS = Breakdown(9, "system_screen_report", (("config_resolution", "screen"),), "count")

DAILY_BREAKDOWNS = (COUNTRIES, DEVICES, BROWSERS, LANGUAGES, CITIES, SYSTEMS, SCREENS)
TOTAL_BREAKDOWNS = (COUNTRIES, DEVICES, BROWSERS, LANGUAGES)
_CHOICE_COLUMNS = ["seq", "m_date", "userid", "fsa", "fsid"]


# ---------------------------------------------------------------- DataFrame level

def daily_breakdown(writes: DataFrame, spec: Breakdown, days: DayRange | None = None) -> DataFrame:
    """``bucket, m_date, <dims>, <count>`` from raw log writes."""
    kept = first_hits(filter_days(writes.select(*_CHOICE_COLUMNS, *spec.sources), days))
    return (kept.groupBy("day", *spec.sources).agg(F.count(F.lit(1)).alias(spec.count))
            .select(as_int(spec.bucket).alias("bucket"), F.col("day").alias("m_date"),
                    *[F.col(src).alias(out) for src, out in spec.dims], spec.count))


def total_breakdown(writes: DataFrame, spec: Breakdown) -> DataFrame:
    """``bucket, <dims>, <count>`` over all time from raw log writes."""
    kept = first_hits(writes.select(*_CHOICE_COLUMNS, *spec.sources), per_day=False)
    return (kept.groupBy(*spec.sources).agg(F.count(F.lit(1)).alias(spec.count))
            .select(as_int(spec.bucket).alias("bucket"),
                    *[F.col(src).alias(out) for src, out in spec.dims], spec.count))


def _stacked(spec: Breakdown) -> F.Column:
    code = F.col(spec.dims[1][0]) if len(spec.dims) > 1 else F.lit(None).cast("string")
    return F.struct(as_int(spec.bucket).alias("bucket"),
                    F.col(spec.dims[0][0]).alias("dimension"),
                    code.alias("dimension_code"))


def stacked_breakdowns(kept: DataFrame, specs: tuple[Breakdown, ...],
                       group: tuple[str, ...] = ("day",)) -> DataFrame:
    """All breakdowns of ``kept`` hits as ``<group>, bucket, dimension, dimension_code, count``.

    Each kept hit expands into one row per breakdown (a generator inside the
    stage), then one partial + final aggregate counts them all. The bucket is a
    column of the expanded row, so a null dimension is never mistaken for
    another breakdown.
    """
    expanded = kept.select(*group, F.inline(F.array(*[_stacked(s) for s in specs])))
    return (expanded.groupBy("bucket", *group, "dimension", "dimension_code")
            .agg(F.count(F.lit(1)).alias("count")))


def unstacked(stacked: DataFrame, spec: Breakdown, *group: str) -> DataFrame:
    """One breakdown of a stacked audience report, under its own column names."""
    dims = [F.col(source).alias(name) for source, (_, name) in
            zip(("dimension", "dimension_code"), spec.dims, strict=False)]
    return stacked.where(F.col("bucket") == spec.bucket).select(
        "bucket", *group, *dims, F.col("count").alias(spec.count))


def daily_audience(writes: DataFrame, days: DayRange | None = None) -> DataFrame:
    """The seven daily breakdowns stacked: ``bucket, m_date, dimension, dimension_code, count``."""
    dims = sorted({src for spec in DAILY_BREAKDOWNS for src in spec.sources})
    kept = first_hits(filter_days(writes.select(*_CHOICE_COLUMNS, *dims), days))
    return (stacked_breakdowns(kept, DAILY_BREAKDOWNS)
            .select("bucket", F.col("day").alias("m_date"), "dimension", "dimension_code", "count"))


def daily_audience_change(writes: DataFrame) -> DataFrame:
    """How ``daily_audience`` changes when the ``new`` ones of ``writes`` join the others; only what changes is counted.

    A visitor's first hit of a day can change only if a new write comes no later than the first second stored so far. Of such
    visitors, the writes of that second are compared without the new ones (``sign`` -1) and with them (1).
    """
    dims = sorted({src for spec in DAILY_BREAKDOWNS for src in spec.sources})
    visitor = Window.partitionBy("day", "fsa")
    seconds = (writes.select(*_CHOICE_COLUMNS, *dims, "new").withColumn("day", day_start("m_date"))
               .withColumn("_stored", F.min(F.when(~F.col("new"), F.col("m_date"))).over(visitor))
               .withColumn("_new", F.min(F.when(F.col("new"), F.col("m_date"))).over(visitor)))
    first = F.col("m_date") == F.when(F.col("new"), F.col("_new")).otherwise(F.col("_stored"))
    compared = seconds.where(first & (F.col("_stored").isNull() | (F.col("_new") <= F.col("_stored"))))
    signs = (F.when(F.col("new"), F.array(F.lit(1))).when(F.col("_stored") == F.col("_new"), F.array(F.lit(-1), F.lit(1)))
             .otherwise(F.array(F.lit(-1))))
    kept = first_hits(compared.select(*_CHOICE_COLUMNS, *dims, F.explode(signs).alias("sign")), among=["sign"])
    return (stacked_breakdowns(kept, DAILY_BREAKDOWNS, ("day", "sign"))
            .groupBy("bucket", F.col("day").alias("m_date"), "dimension", "dimension_code")
            .agg(F.sum(F.col("sign") * F.col("count")).alias("count")).where("count != 0"))


def total_audience(writes: DataFrame) -> DataFrame:
    """The four all-time breakdowns stacked: ``bucket, dimension, dimension_code, count``."""
    dims = sorted({src for spec in TOTAL_BREAKDOWNS for src in spec.sources})
    kept = first_hits(writes.select(*_CHOICE_COLUMNS, *dims), per_day=False)
    return (stacked_breakdowns(kept.withColumn("_all", F.lit(0)), TOTAL_BREAKDOWNS, ("_all",))
            .select("bucket", "dimension", "dimension_code", "count"))


def entry_pages(writes: DataFrame, days: DayRange | None = None) -> DataFrame:
    """Visitors per day by the path of their first hit: ``m_date, location_path, count``."""
    kept = first_hits(filter_days(writes.select(*_CHOICE_COLUMNS, "location_path"), days))
    return (kept.groupBy("day", "location_path").agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("day").alias("m_date"), "location_path", "count"))


def visitors_per_day(writes: DataFrame, days: DayRange | None = None) -> DataFrame:
    """Distinct visitors per day: ``m_date, visitors``."""
    pairs = daily_visitor_pairs(filter_days(writes.select("m_date", "fsa"), days))
    return pairs.groupBy(F.col("day").alias("m_date")).agg(F.count(F.lit(1)).alias("visitors"))


def hits_per_browser(writes: DataFrame) -> DataFrame:
    """Stored rows per browser, no visitor dedup: ``bucket, config_browser, browser_count``."""
    rows = stored_log(writes.select("seq", *LOG_KEY, "config_browser"))
    return (rows.groupBy("config_browser").agg(F.count(F.lit(1)).alias("browser_count"))
            .select(as_int(4).alias("bucket"), "config_browser", "browser_count"))


# ---------------------------------------------------------------- queries over a tables folder

def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_log(spark, tables_dir)


def daily_countries(spark: SparkSession, tables_dir: str, days: DayRange | None = None) -> DataFrame:
    """Visitors per day by country name and code (location_report)."""
    return daily_breakdown(_log(spark, tables_dir), COUNTRIES, days)


def daily_devices(spark: SparkSession, tables_dir: str, days: DayRange | None = None) -> DataFrame:
    """Visitors per day by device (device_report)."""
    return daily_breakdown(_log(spark, tables_dir), DEVICES, days)


def daily_browsers(spark: SparkSession, tables_dir: str, days: DayRange | None = None) -> DataFrame:
    """Visitors per day by browser (browser_report)."""
    return daily_breakdown(_log(spark, tables_dir), BROWSERS, days)


def daily_languages(spark: SparkSession, tables_dir: str, days: DayRange | None = None) -> DataFrame:
    """Visitors per day by browser language (browser_language_report)."""
    return daily_breakdown(_log(spark, tables_dir), LANGUAGES, days)


def daily_cities(spark: SparkSession, tables_dir: str, days: DayRange | None = None) -> DataFrame:
    """Visitors per day by city name alone; namesakes in different countries merge (city_report)."""
    return daily_breakdown(_log(spark, tables_dir), CITIES, days)


def daily_os(spark: SparkSession, tables_dir: str, days: DayRange | None = None) -> DataFrame:
    """Visitors per day by operating system (os_report)."""
    return daily_breakdown(_log(spark, tables_dir), SYSTEMS, days)


def daily_screens(spark: SparkSession, tables_dir: str, days: DayRange | None = None) -> DataFrame:
    """Visitors per day by screen resolution (system_screen_report)."""
    return daily_breakdown(_log(spark, tables_dir), SCREENS, days)


def audience_reports(spark: SparkSession, tables_dir: str, days: DayRange | None = None) -> DataFrame:
    """The seven daily breakdowns from one read of the log, stacked by bucket."""
    return daily_audience(_log(spark, tables_dir), days)


def total_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time visitors by country name and code (location_report_total)."""
    return total_breakdown(_log(spark, tables_dir), COUNTRIES)


def total_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time visitors by device (device_report_total)."""
    return total_breakdown(_log(spark, tables_dir), DEVICES)


def total_browsers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time visitors by browser (browser_report_total)."""
    return total_breakdown(_log(spark, tables_dir), BROWSERS)


def total_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time visitors by browser language (browser_language_report_total)."""
    return total_breakdown(_log(spark, tables_dir), LANGUAGES)


def total_audience_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four all-time breakdowns from one read of the log, stacked by bucket."""
    return total_audience(_log(spark, tables_dir))


def browser_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hit rows per browser over all time, without visitor dedup."""
    return hits_per_browser(_log(spark, tables_dir))


def daily_entry_pages(spark: SparkSession, tables_dir: str, days: DayRange | None = None) -> DataFrame:
    """Visitors per day by entry page (the path of their first hit that day)."""
    return entry_pages(_log(spark, tables_dir), days)


def daily_visitors(spark: SparkSession, tables_dir: str, days: DayRange | None = None) -> DataFrame:
    """Distinct visitors per day: the total each daily breakdown sums to."""
    return visitors_per_day(_log(spark, tables_dir), days)


def one_hit_per_visitor_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visitor's first stored hit of each day, all log columns."""
    return first_hits(at_first_second(_log(spark, tables_dir))).select(*VISIT_LOG_COLUMNS)


def one_hit_per_visitor_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visitor's first stored hit ever, all log columns."""
    return first_hits(at_first_second(_log(spark, tables_dir), per_day=False), per_day=False).select(*VISIT_LOG_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _daily_breakdown_sql(spec: Breakdown) -> str:
    dims = ", ".join(f"{src} AS {out}" for src, out in spec.dims)
    groups = ", ".join(spec.sources)
    return (STORED_LOG_CTE + DAILY_FIRST_HITS_CTE
            + f"SELECT {spec.bucket}::INTEGER AS bucket, day AS m_date, {dims}, "
              f"count(*) AS {spec.count} FROM kept GROUP BY day, {groups}")


def _total_breakdown_sql(spec: Breakdown) -> str:
    dims = ", ".join(f"{src} AS {out}" for src, out in spec.dims)
    groups = ", ".join(spec.sources)
    return (STORED_LOG_CTE + TOTAL_FIRST_HITS_CTE
            + f"SELECT {spec.bucket}::INTEGER AS bucket, {dims}, "
              f"count(*) AS {spec.count} FROM kept GROUP BY {groups}")


DAILY_COUNTRIES_SQL = _daily_breakdown_sql(COUNTRIES)
DAILY_DEVICES_SQL = _daily_breakdown_sql(DEVICES)
DAILY_BROWSERS_SQL = _daily_breakdown_sql(BROWSERS)
DAILY_LANGUAGES_SQL = _daily_breakdown_sql(LANGUAGES)
DAILY_CITIES_SQL = _daily_breakdown_sql(CITIES)
DAILY_OS_SQL = _daily_breakdown_sql(SYSTEMS)
DAILY_SCREENS_SQL = _daily_breakdown_sql(SCREENS)
TOTAL_COUNTRIES_SQL = _total_breakdown_sql(COUNTRIES)
TOTAL_DEVICES_SQL = _total_breakdown_sql(DEVICES)
TOTAL_BROWSERS_SQL = _total_breakdown_sql(BROWSERS)
TOTAL_LANGUAGES_SQL = _total_breakdown_sql(LANGUAGES)

AUDIENCE_REPORTS_SQL = STORED_LOG_CTE + DAILY_FIRST_HITS_CTE + """
SELECT bucket, day AS m_date, dimension, dimension_code, count(*) AS count FROM (
  SELECT 2::INTEGER AS bucket, day, location_country_name AS dimension, location_country_code AS dimension_code FROM kept
  UNION ALL SELECT 3, day, config_device, NULL FROM kept
  UNION ALL SELECT 4, day, config_browser, NULL FROM kept
  UNION ALL SELECT 6, day, location_browser_lan, NULL FROM kept
  UNION ALL SELECT 7, day, location_city_name, NULL FROM kept
  UNION ALL SELECT 8, day, location_os, NULL FROM kept
  UNION ALL SELECT 9, day, config_resolution, NULL FROM kept
) GROUP BY ALL
"""

DAILY_ENTRY_PAGES_SQL = STORED_LOG_CTE + DAILY_FIRST_HITS_CTE + """
SELECT day AS m_date, location_path, count(*) AS count FROM kept GROUP BY day, location_path
"""

DAILY_VISITORS_SQL = """
SELECT m_date - m_date % 86400 AS m_date, count(DISTINCT fsa) AS visitors
FROM visit_log GROUP BY 1
"""

BROWSER_EVENTS_SQL = STORED_LOG_CTE + """
SELECT 4::INTEGER AS bucket, config_browser, count(*) AS browser_count FROM log GROUP BY config_browser
"""

ONE_HIT_PER_VISITOR_DAILY_SQL = STORED_LOG_CTE + DAILY_FIRST_HITS_CTE + """
SELECT * EXCLUDE (day) FROM kept
"""

ONE_HIT_PER_VISITOR_TOTAL_SQL = STORED_LOG_CTE + TOTAL_FIRST_HITS_CTE + """
SELECT * FROM kept
"""

TOTAL_AUDIENCE_SQL = STORED_LOG_CTE + TOTAL_FIRST_HITS_CTE + """
SELECT bucket, dimension, dimension_code, count(*) AS count FROM (
  SELECT 2::INTEGER AS bucket, location_country_name AS dimension, location_country_code AS dimension_code FROM kept
  UNION ALL SELECT 3, config_device, NULL FROM kept
  UNION ALL SELECT 4, config_browser, NULL FROM kept
  UNION ALL SELECT 6, location_browser_lan, NULL FROM kept
) GROUP BY ALL
"""
