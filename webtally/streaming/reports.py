"""Reports kept current while log writes stream in.

A micro-batch changes only what its own visitors add to a report. So their stored hits of the days
that the batch touches are read beside the batch's own, and every report takes from them what differs without the batch
and with it. The difference is added to the stored counts. Late rows, replays and later
writes to a key need no rules of their own: a write that is already stored makes no difference.

What isn't bound to a day is kept by key in ``KEY_BUCKETS`` parts, of which a batch reads those of its own keys:
users by their first second, and visitors by all writes of their first second, from which another first hit follows if one of them is replaced.

Each report's table names the content of the log that it reflects. If that isn't the current one, as after a
failure between two tables, a batch job or a new set of reports, the report is computed anew from the whole log.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from webtally.functions.time import day_start
from webtally.operators.counting import span_spine
from webtally.operators.log import with_day
from webtally.operators.sessions import session_overview
from webtally.plans import audience as aud
from webtally.plans import traffic as trf
from webtally.plans.common import as_int
from webtally.schemas import LOG, LOG_KEY, VISIT_LOG_COLUMNS
from webtally.store import FILES_PER_PART, REPORT_DAY, TableStore, Version, days_frame, key_bucket, same_key
from webtally.streaming.jobs import keep_recent, run_batches, sorted_messages

FIRST_SEEN, FIRST_HITS = "first_seen", "first_hits"
# So many visitors are named in the search of the log, which then skips pages without them; more are joined only.
NAMED_VISITORS = 1000
# For more visitors than this, reports compare all writes of the batch's days: to pick theirs first would shuffle these writes once more.
JOINED_VISITORS = 100_000

T_ = TypeVar("T_")


@dataclass
class Change:
    """What a batch changes: the writes of its visitors in its days ``before`` it and ``after`` it."""

    store: TableStore
    batch: DataFrame
    before: DataFrame
    after: DataFrame
    days: list[int]
    #: The content of the log with the batch, and whether reports are computed anew from it.
    reflects: str
    anew: bool
    #: Whether ``before`` holds everybody's writes in these days, as after a batch of very many visitors.
    everybody: bool = False

    def writes(self) -> DataFrame:
        """The writes ``before`` the batch and its own ones, which are ``new``: both states of a report in one read."""
        new = self.batch.select(*self.before.columns).withColumn("new", F.lit(True))
        return new if self.anew else self.before.withColumn("new", F.lit(False)).unionByName(new)

    def stored(self, table: str, schema: T.StructType) -> DataFrame:
        """A report's rows of the touched days."""
        return self.store.spark.createDataFrame([], schema) if self.anew else self.store.read_report(table, schema, self.days)

    def put(self, table: str, rows: DataFrame, days: Sequence[int] | None = None) -> None:
        """Replace a report's touched days."""
        if self.anew:
            self.store.write_report(table, rows.withColumn(REPORT_DAY, day_start("m_date")), REPORT_DAY, self.reflects)
        else:
            self.store.replace_days(table, rows, self.days if days is None else days, reflects=self.reflects)

    def put_totals(self, table: str, stored: DataFrame, difference: DataFrame, count: str) -> None:
        """Add a difference to a report without days."""
        self.store.write_report(table, added(stored, difference, count), reflects=self.reflects)


def at_once(store: TableStore, write: Callable[[T_], object], tables: Sequence[T_]) -> None:
    """Write several small tables at the same time, as each alone leaves most of a cluster idle."""
    with ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(inheritable_thread_target(store.spark)(write), tables))


def difference(before: DataFrame, after: DataFrame, count: str = "count") -> DataFrame:
    """How ``count`` changes for each combination of the other columns, kept in as few parts as it needs."""
    return added(before.withColumn(count, -F.col(count)), after, count).checkpoint()


def added(one: DataFrame, other: DataFrame, count: str = "count") -> DataFrame:
    """The sums of two tables of counts, without those that are 0."""
    keys = [c for c in one.columns if c != count]
    return (one.unionByName(other).groupBy(*keys).agg(F.sum(count).cast("bigint").alias(count))
            .where(F.col(count) != 0).select(*one.columns))


def _put_by_day(change: Change, table: str, by_day: DataFrame, count: str, bucket: int) -> None:
    """Add a difference (``day`` and ``count``) to a table with one row per day, and a 0 for each day up to them that has none."""
    schema = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("m_date", T.LongType()), T.StructField(count, T.LongType())])
    stored = change.store.spark.createDataFrame([], schema) if change.anew else change.store.read_report(table, schema)
    changes = by_day.select(F.lit(bucket).alias("bucket"), F.col("day").alias("m_date"), count)
    every = stored.select("m_date").union(days_frame(change.store.spark, change.days))
    zeros = span_spine(every, "m_date", "m_date", "m_date").select(F.lit(bucket).alias("bucket"), "m_date", F.lit(0).cast("bigint").alias(count))
    rows = stored.unionByName(changes).unionByName(zeros).groupBy("bucket", "m_date").agg(F.sum(count).cast("bigint").alias(count)).checkpoint()
    same = rows.join(stored, ["bucket", "m_date", count], "left_anti") if not change.anew else rows
    change.put(table, same, [r[0] for r in same.select("m_date").collect()])


def _replaced(writes: DataFrame) -> DataFrame:
    """The rows that a batch adds to the stored log, with ``sign`` 1, and those that they replace, with -1.

    Of a key's writes, the one with the highest ``seq`` stands. A stored one comes before its replay, which changes nothing.
    """
    key = Window.partitionBy(*LOG_KEY).orderBy(F.desc("seq"), "new").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (writes.withColumn("_writes", F.count(F.lit(1)).over(key)).withColumn("_changed", F.first("new").over(key))
              .withColumn("_stored", F.count_if(~F.col("new")).over(key)))
    stood = ~F.col("new") & (F.col("_stored") == 1)
    return (ranked.where(F.col("_changed") & ((F.col("_writes") == 1) | stood))
            .withColumn("sign", F.when(F.col("new"), 1).otherwise(-1)).drop("_writes", "_changed", "_stored"))


def page_views(change: Change) -> None:
    """``page_view_report``."""
    changes = (_replaced(change.writes()).groupBy(day_start("m_date").alias("m_date"), "location_path")
               .agg(F.sum("sign").alias("count")))
    stored = change.stored("page_view_report", trf.page_views(change.after).schema)
    change.put("page_view_report", added(stored, changes.select(as_int(5).alias("bucket"), "m_date", "location_path", "count")))


def daily_users(change: Change) -> None:
    """``user_daily_report``."""
    users = change.writes().groupBy(day_start("m_date").alias("day"), "fsa", "fsid").agg(F.bool_and("new").alias("new"))
    _put_by_day(change, "user_daily_report", users.where("new").groupBy("day").agg(F.count("*").alias("users")), "users", 0)


def _of_keys(change: Change, table: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows of a table by key that belong to the keys of ``rows``."""
    if change.anew:
        return change.store.spark.createDataFrame([], rows.schema)
    buckets = [r[0] for r in rows.select(key_bucket(*key)).distinct().collect()]
    stored, keys = change.store.read_keyed(table, rows.schema, buckets), rows.select(*key).distinct()
    return stored.join(keys, same_key(stored, keys, key), "left_semi")


def _earliest(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """All rows of each key's first second, once; ``new`` if none of its copies is stored."""
    first = F.rank().over(Window.partitionBy(*key).orderBy("m_date"))
    rows = rows.withColumn("_rank", first).where("_rank = 1").drop("_rank")
    return rows.groupBy(*(c for c in rows.columns if c != "new")).agg(F.bool_and("new").alias("new"))


def _keep_earliest(change: Change, table: str, rows: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Add to a table by key what comes first in ``rows``; returns its rows of these keys before and after."""
    before = _earliest(_of_keys(change, table, rows, key).withColumn("new", F.lit(False)), key).checkpoint()
    after = _earliest(before.unionByName(rows.withColumn("new", F.lit(True))), key).checkpoint()
    files = change.store.append_keyed(table, after.where("new").drop("new"), key, change.reflects, change.anew)
    if files > FILES_PER_PART:
        whole = change.store.read_keyed(table, rows.schema).withColumn("new", F.lit(False))
        change.store.append_keyed(table, _earliest(whole, key).drop("new"), key, change.reflects, anew=True)
    return before.drop("new"), after.drop("new")


def new_users(change: Change) -> None:
    """``first_seen``, each user's first second, and ``newuser_daily_report``."""
    found = change.batch.groupBy("fsa", "fsid").agg(F.min("m_date").alias("m_date"))
    firsts = _keep_earliest(change, FIRST_SEEN, found, ["fsa", "fsid"])
    before, after = (rows.groupBy(day_start("m_date").alias("day")).agg(F.count("*").alias("newusers")) for rows in firsts)
    _put_by_day(change, "newuser_daily_report", difference(before, after, "newusers"), "newusers", 1)


def sessions(change: Change) -> None:
    """``session_overview`` of the batch's visitors on their days in it, open sessions included."""
    overview = session_overview(change.after)
    if not (change.anew or change.everybody):
        visitors = change.batch.select("fsa", day_start("m_date").alias("m_date")).distinct()
        stored = change.stored("session_overview", overview.schema)
        overview = stored.join(visitors, same_key(stored, visitors, ["fsa", "m_date"]), "left_anti").unionByName(overview)
    change.put("session_overview", overview)


def daily_audience(change: Change) -> None:
    """The seven daily audience tables."""
    changes = (aud.daily_audience(change.after) if change.anew else aud.daily_audience_change(change.writes())).checkpoint()

    def put(spec: aud.Breakdown) -> None:
        rows = aud.unstacked(changes, spec, "m_date")
        change.put(spec.table, added(change.stored(spec.table, rows.schema), rows, spec.count))

    at_once(change.store, put, aud.DAILY_BREAKDOWNS)


def total_audience(change: Change) -> None:
    """``first_hits``, all writes of each visitor's first second, and the four all-time audience tables."""
    columns = [*dict.fromkeys(["seq", "m_date", "userid", "fsa", "fsid", *(c for spec in aud.TOTAL_BREAKDOWNS for c in spec.sources)])]
    before, after = _keep_earliest(change, FIRST_HITS, change.batch.select(*columns), ["fsa"])
    changes = difference(aud.total_audience(before), aud.total_audience(after))

    def put(spec: aud.Breakdown) -> None:
        rows, table = aud.unstacked(changes, spec), f"{spec.table}_total"
        change.put_totals(table, change.stored(table, rows.schema), rows, spec.count)

    at_once(change.store, put, aud.TOTAL_BREAKDOWNS)


def browser_events(change: Change) -> None:
    """``browser_events``."""
    changes = _replaced(change.writes()).groupBy("config_browser").agg(F.sum("sign").alias("browser_count"))
    stored = change.stored("browser_events", aud.hits_per_browser(change.after).schema)
    change.put_totals("browser_events", stored, changes.select(as_int(4).alias("bucket"), "config_browser", "browser_count"), "browser_count")


#: What a stream can keep current, and the tables that it writes. Those by key come last, so that they are complete if the first is.
REPORTS: dict[str, tuple[Callable[[Change], None], tuple[str, ...]]] = {
    "page-views": (page_views, ("page_view_report",)),
    "daily-users": (daily_users, ("user_daily_report",)),
    "new-users": (new_users, ("newuser_daily_report", FIRST_SEEN)),
    "sessions": (sessions, ("session_overview",)),
    "daily-audience": (daily_audience, tuple(spec.table for spec in aud.DAILY_BREAKDOWNS)),
    "total-audience": (total_audience, (*(f"{spec.table}_total" for spec in aud.TOTAL_BREAKDOWNS), FIRST_HITS)),
    "browser-events": (browser_events, ("browser_events",)),
}
_TABLES = tuple(table for _, tables in REPORTS.values() for table in tables)
#: What reports compare of the stored writes that are like the batch's: how much of day, visitor, session and the rest of
#: the key must agree, and the columns. Reports that aren't named keep what they need by key.
_ALIKE = ("day", "fsa", "fsid", "m_date", "userid")
_KEY_AND_ORDER = ("seq", *LOG_KEY)
COMPARED: dict[str, tuple[int, tuple[str, ...]]] = {
    "page-views": (5, (*_KEY_AND_ORDER, "location_path")),
    "daily-users": (3, _KEY_AND_ORDER),
    "sessions": (2, _KEY_AND_ORDER),
    "daily-audience": (2, (*_KEY_AND_ORDER, *(column for spec in aud.DAILY_BREAKDOWNS for column in spec.sources))),
    "browser-events": (5, (*_KEY_AND_ORDER, "config_browser")),
}


def _visitors_writes(store: TableStore, batch: DataFrame, days: list[int], columns: Sequence[str] = VISIT_LOG_COLUMNS,
                     alike: Sequence[str] = ("fsa",), version: Version | None = None) -> DataFrame:
    """The stored writes in ``days`` that agree with one of a batch's in the columns ``alike``, the visitor among them."""
    keys = with_day(batch).select(*alike).distinct()
    stored = store.read_log(LOG, days, version=version)
    named = [r[0] for r in batch.select("fsa").distinct().limit(NAMED_VISITORS + 1).collect()]
    if len(named) <= NAMED_VISITORS and None not in named:
        stored = stored.where(F.col("fsa").isin(named))
    return stored.join(keys, same_key(stored, keys, alike), "left_semi").select(*columns)


def refresh(store: TableStore, writes: DataFrame, reports: Sequence[str] = tuple(REPORTS)) -> list[int]:
    """Add log writes to the stored log and bring ``reports`` up to date with it; returns the touched days.

    The batch itself is read once, to store it. Reports take the columns that they need from the files that it became.
    """
    earlier, content = store.current(LOG), store.content(LOG)
    current = [r for r in reports if content and all(store.reflects(table) == content for table in REPORTS[r][1])]
    days = store.append_log(LOG, writes)
    if not days:
        return days
    content = store.content(LOG)
    if current:
        batch = store.appended(LOG)
        compared = [*dict.fromkeys(column for r in current if r in COMPARED for column in COMPARED[r][1])]
        new = batch.select(*compared)
        before = new.limit(0)
        everybody = bool(compared) and batch.select("fsa").distinct().limit(JOINED_VISITORS + 1).count() > JOINED_VISITORS
        if everybody:
            before = store.read_log(LOG, days, version=earlier).select(*compared)
        elif compared:
            alike = _ALIKE[:min(COMPARED[r][0] for r in current if r in COMPARED)]
            before = _visitors_writes(store, batch, days, compared, alike, earlier)
            if sum(r in COMPARED for r in current) > 1:
                before = before.checkpoint()
        change = Change(store, batch.select(*VISIT_LOG_COLUMNS), before, before.unionByName(new), days, content, anew=False, everybody=everybody)
        for report in current:
            REPORTS[report][0](change)
    if stale := [r for r in reports if r not in current]:
        log = store.read_log(LOG).select(*VISIT_LOG_COLUMNS)
        change = Change(store, log, log.limit(0), log, store.days(LOG), content, anew=True)
        for report in stale:
            REPORTS[report][0](change)
    return days


def check_log(store: TableStore) -> None:
    """Stop if the store has reports but no log: they would lose the hits that they were computed from."""
    if not store.has(LOG) and any(store.has(table) for table in _TABLES):
        raise ValueError(f"{store.root} has reports but no stored log to keep them current from. Store the log first, with the job 'log'")


def stream_reports(writes: DataFrame, store: TableStore, checkpoint: str, reports: Sequence[str] = tuple(REPORTS),
                   trigger: dict | None = None) -> StreamingQuery:
    """Add a stream of log writes to the stored log and keep ``reports`` current."""
    check_log(store)
    return run_batches(writes, lambda batch, _: refresh(store, batch, reports), checkpoint,
                       "reports-" + "-".join(reports), trigger)


def stream_site(messages: DataFrame, store: TableStore, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """The whole site in one job: tracker messages to the logs and to quarantine, and every report kept current."""
    check_log(store)

    def keep(batch: DataFrame, _: int) -> None:
        with sorted_messages(store, batch) as writes:
            if refresh(store, writes):
                keep_recent(store, store.appended(LOG))

    return run_batches(messages, keep, checkpoint, "site", trigger)


def read_audience(store: TableStore, specs: Sequence[aud.Breakdown], suffix: str = "") -> DataFrame:
    """The audience tables of ``specs``, stacked: ``bucket``, ``m_date`` if they are by day, ``dimension, dimension_code, count``."""
    stacked = []
    for spec in specs:
        names = [F.col(name) for _, name in spec.dims]
        table = store.read_report(f"{spec.table}{suffix}")
        stacked.append(table.select(
            "bucket", *(["m_date"] if "m_date" in table.columns else []), names[0].alias("dimension"),
            (names[1] if len(names) > 1 else F.lit(None).cast("string")).alias("dimension_code"), F.col(spec.count).alias("count")))
    return reduce(DataFrame.union, stacked)


def read_daily_reports(store: TableStore) -> DataFrame:
    """The ten daily traffic and audience tables, stacked: ``bucket, m_date, dimension, dimension_code, count``."""
    no_value = F.lit(None).cast("string")
    traffic = [("user_daily_report", no_value, "users"), ("newuser_daily_report", no_value, "newusers"),
               ("page_view_report", F.col("location_path"), "count")]
    stacked = [store.read_report(table).select("bucket", "m_date", value.alias("dimension"), no_value.alias("dimension_code"), F.col(count).alias("count"))
               for table, value, count in traffic]
    return reduce(DataFrame.union, stacked, read_audience(store, aud.DAILY_BREAKDOWNS))
