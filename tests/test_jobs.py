"""Batch jobs: stored tables, reruns and day ranges."""

from __future__ import annotations

import pytest

from golden import DAY, DAY0, ROWS, write_tables
from webtally import jobs
from webtally.store import TableStore


def _by_day(rows, value):
    return sorted(((r["m_date"] - DAY0) // DAY, r[value]) for r in rows)


def test_traffic_job_replaces_only_the_given_days(spark, scratch):
    tables = write_tables(spark, f"{scratch}/tables")
    store_root = f"{scratch}/store"
    jobs.traffic_job(spark, tables, store_root)
    store = TableStore(spark, store_root)
    assert _by_day(store.read_report("user_daily_report").collect(), "users") == [
        (0, 5), (1, 2), (2, 0), (3, 1)]
    # Day 1 loses its hits; recomputing days 1..2 only must clear day 1's page views.
    write_tables(spark, f"{scratch}/tables2", [r for r in ROWS if not DAY <= r[1] < 2 * DAY])
    jobs.traffic_job(spark, f"{scratch}/tables2", store_root, (DAY0 + DAY, DAY0 + 3 * DAY))
    assert _by_day(store.read_report("user_daily_report").collect(), "users") == [
        (0, 5), (1, 0), (2, 0), (3, 1)]
    views = {((r["m_date"] - DAY0) // DAY, r["location_path"])
             for r in store.read_report("page_view_report").collect()}
    assert views == {(0, "/cart"), (0, "/home"), (3, "/home")}


def test_audience_job_writes_seven_tables_and_reruns_identically(spark, scratch):
    tables = write_tables(spark, f"{scratch}/tables")
    jobs.audience_job(spark, tables, f"{scratch}/store")
    store = TableStore(spark, f"{scratch}/store")
    first = {t: sorted(store.read_report(t).collect(), key=str) for t in (
        "location_report", "device_report", "browser_report", "browser_language_report",
        "city_report", "os_report", "system_screen_report")}
    jobs.audience_job(spark, tables, f"{scratch}/store")
    assert {t: sorted(store.read_report(t).collect(), key=str) for t in first} == first
    browsers = {((r["m_date"] - DAY0) // DAY, r["config_browser"]): r["browser_count"]
                for r in first["browser_report"]}
    assert browsers[(0, "Safari")] == 1 and browsers[(0, None)] == 1
    assert store.read_report("browser_report").columns == [
        "bucket", "m_date", "config_browser", "browser_count"]


def test_command_line_runs_a_job(spark, scratch):
    tables = write_tables(spark, f"{scratch}/tables")
    jobs.main(["sessions", "--tables", tables, "--store", f"{scratch}/store"])
    rows = TableStore(spark, f"{scratch}/store").read_report("session_overview").collect()
    assert len(rows) == 6


def test_total_audience_job_writes_each_table(spark, scratch):
    jobs.total_audience_job(spark, write_tables(spark, f"{scratch}/tables"), f"{scratch}/store")
    store = TableStore(spark, f"{scratch}/store")
    browsers = store.read_report("browser_report_total").collect()
    assert {r["config_browser"]: r["browser_count"] for r in browsers} == {"Chrome": 1, None: 1, "Safari": 1}
    assert [tuple(r) for r in store.read_report("location_report_total").collect()] == [(2, None, None, 3)]


@pytest.mark.parametrize(("report", "rows"), [("daily-users", 4), ("user-daily", 6), ("visit-sessions", 8)])
def test_report_job_replaces_its_table(spark, scratch, report, rows):
    tables = write_tables(spark, f"{scratch}/tables")
    for _ in range(2):
        jobs.main([report, "--tables", tables, "--store", f"{scratch}/store"])
    assert TableStore(spark, f"{scratch}/store").read_report(jobs.REPORTS[report][1]).count() == rows


def test_corrected_visit_export_replaces_the_earlier_one(spark, scratch):
    # Made-up export lines: the correction is shorter, so its lines have lower numbers.
    def export(name, lines):
        spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{scratch}/{name}")
        jobs.main(["visits", "--raw", "--input", f"{scratch}/{name}", "--store", f"{scratch}/store", "--load-time", str(DAY0)])

    rest = ",x" * 14
    export("first", [f"u1,a,s1,old{rest}", f"u2,a,s1,old{rest}", f"u3,a,s1,old{rest}"])
    export("second", [f"u3,a,s1,new{rest}"])
    log = TableStore(spark, f"{scratch}/store").read_log("fsa_log_visit").collect()
    assert {r["userid"]: r["idsite"] for r in log} == {"u1": "old", "u2": "old", "u3": "new"}
