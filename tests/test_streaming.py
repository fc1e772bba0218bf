"""Streaming jobs end equal to the batch reports, also across a restart and a replay."""

from __future__ import annotations

import pytest

from golden import DAY0, ROWS, golden_log
from support import rows_of
from webtally.operators import sessions
from webtally.plans import audience, traffic
from webtally.store import TableStore
from webtally.streaming import reports

TRIGGER = {"availableNow": True}


def _deliver(spark, landing, rows):
    golden_log(spark, rows).coalesce(1).write.mode("append").parquet(landing)


# Late rows first, then earlier ones, then a replay of the first batch.
BATCHES = [ROWS[8:], ROWS[:4], ROWS[4:8], ROWS[8:]]


def _same(a, b):
    assert rows_of(a.toPandas()) == rows_of(b.toPandas())


# Later writes: one replaces row 2's path and browser, one changes visitor a's first hit.
REWRITES = [(12, 10, "-1", "a", "s1", "/pay", "Opera"), (13, 0, "-1", "a", "s1", "/x", "Opera")]


def _expected(spark, rows):
    """Each table and what batch plans give for it."""
    log = golden_log(spark, rows)
    counts = [("user_daily_report", traffic.users_per_day(log), "users", 0), ("newuser_daily_report", traffic.new_users_per_day(log), "newusers", 1)]
    tables = {table: counted.selectExpr(f"{bucket} AS bucket", "day AS m_date", name) for table, counted, name, bucket in counts}
    tables |= {"page_view_report": traffic.page_views(log), "session_overview": sessions.session_overview(log), "browser_events": audience.hits_per_browser(log)}
    tables |= {spec.table: audience.daily_breakdown(log, spec) for spec in audience.DAILY_BREAKDOWNS}
    return tables | {f"{spec.table}_total": audience.total_breakdown(log, spec) for spec in audience.TOTAL_BREAKDOWNS}


def test_a_batch_reads_only_its_visitors(spark, scratch):
    store = TableStore(spark, scratch)
    reports.refresh(store, golden_log(spark))
    batch = golden_log(spark, REWRITES)
    before = reports._visitors_writes(store, batch, [DAY0])
    assert {r["fsa"] for r in before.collect()} == {"a"}
    assert "EqualTo(fsa,a)" in before._jdf.queryExecution().toString().replace("In(fsa, [a])", "EqualTo(fsa,a)")
    change = reports.Change(store, batch, before, before.unionByName(batch), [DAY0], "", anew=False)
    users = reports._of_keys(change, reports.FIRST_SEEN, batch.select("fsa", "fsid", "m_date"), ["fsa", "fsid"])
    assert len({f.split("key_bucket=")[1].split("/")[0] for f in users.inputFiles()}) == 1


def test_reports_kept_by_key_do_not_read_the_log(spark, scratch, monkeypatch):
    store, kept = TableStore(spark, scratch), ["new-users", "total-audience"]
    reports.refresh(store, golden_log(spark, ROWS[:8]), kept)
    monkeypatch.setattr(reports, "_visitors_writes", None)
    reports.refresh(store, golden_log(spark, ROWS[8:] + REWRITES), kept)
    expected = _expected(spark, ROWS + REWRITES)
    for table in ("newuser_daily_report", "browser_report_total"):
        _same(store.read_report(table), expected[table])


def test_page_views_compare_only_writes_of_the_same_key(spark, scratch):
    store = TableStore(spark, scratch)
    reports.refresh(store, golden_log(spark), ["page-views"])
    before = reports._visitors_writes(store, golden_log(spark, REWRITES), [DAY0], alike=reports._ALIKE)
    keys = {(DAY0 + second, fsid) for _, second, _, _, fsid, *_ in REWRITES}
    found = {(r["m_date"], r["fsid"]) for r in before.collect()}
    assert found and found <= keys


def test_a_batch_of_very_many_visitors_is_compared_with_its_whole_days(spark, scratch, monkeypatch):
    store, kept = TableStore(spark, scratch), list(reports.COMPARED)
    reports.refresh(store, golden_log(spark, ROWS[4:]), kept)
    monkeypatch.setattr(reports, "JOINED_VISITORS", 0)
    monkeypatch.setattr(reports, "_visitors_writes", None)
    reports.refresh(store, golden_log(spark, ROWS[:6] + REWRITES), kept)
    expected = _expected(spark, ROWS + REWRITES)
    for table in (table for report in kept for table in reports.REPORTS[report][1]):
        _same(store.read_report(table), expected[table])
