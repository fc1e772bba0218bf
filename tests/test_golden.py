"""Reports on the hand-made golden log against answers derived by hand."""

from __future__ import annotations

from golden import DAY, DAY0, ROWS, golden_log, write_tables
from webtally.operators import sessions, visits
from webtally.operators.log import merge_writes
from webtally.plans import audience, traffic
from webtally.schemas import VISIT_LOG_SCHEMA


def _by_day(rows, value):
    return {(r["m_date"] - DAY0) // DAY: r[value] for r in rows}


def test_daily_users_and_new_users(spark, scratch):
    folder = write_tables(spark, scratch)
    assert _by_day(traffic.daily_users(spark, folder).collect(), "users") == {0: 5, 1: 2, 2: 0, 3: 1}
    assert _by_day(traffic.daily_new_users(spark, folder).collect(), "newusers") == {
        0: 5, 1: 1, 2: 0, 3: 0}


def test_page_views(spark, scratch):
    folder = write_tables(spark, scratch)
    got = {((r["m_date"] - DAY0) // DAY, r["location_path"]): r["count"]
           for r in traffic.daily_page_views(spark, folder).collect()}
    assert got == {(0, "/cart"): 3, (0, "/home"): 5, (1, "/cart"): 1, (1, "/home"): 1,
                   (3, "/home"): 1}


def _sessions(spark, split_ties):
    out = sessions.session_overview(golden_log(spark), 30, split_ties).collect()
    return {((r["m_date"] - DAY0) // DAY, r["fsa"]): (r["duration"], r["nb_session"]) for r in out}




def test_session_overview(spark):
    assert _sessions(spark, True) == {(0, "a"): (40, 2), (0, "b"): (15, 2), (0, "c"): (0, 1),
                                      (1, "a"): (0, 1), (1, "c"): (0, 1), (3, "b"): (0, 1)}
    assert _sessions(spark, False) == {(0, "a"): (40, 2), (0, "b"): (15, 1), (0, "c"): (0, 1),
                                       (1, "a"): (0, 1), (1, "c"): (0, 1), (3, "b"): (0, 1)}


def test_hit_gaps_do_not_cross_midnight(spark):
    gaps = {r["seq"]: r["gap"] for r in sessions.hit_gaps(golden_log(spark)).collect()}
    assert gaps == {1: None, 2: 10, 3: 30, 4: 31, 5: None, 6: 0, 7: 15, 8: None, 9: None,
                    10: None, 11: None}


def test_daily_browsers_use_first_hit(spark, scratch):
    folder = write_tables(spark, scratch)
    got = {((r["m_date"] - DAY0) // DAY, r["config_browser"]): r["browser_count"]
           for r in audience.daily_browsers(spark, folder).collect()}
    assert got == {(0, "Chrome"): 1, (0, None): 1, (0, "Safari"): 1, (1, "Chrome"): 1,
                   (1, "Firefox"): 1, (3, "Safari"): 1}


def test_entry_pages(spark, scratch):
    folder = write_tables(spark, scratch)
    got = {((r["m_date"] - DAY0) // DAY, r["location_path"]): r["count"]
           for r in audience.daily_entry_pages(spark, folder).collect()}
    assert got == {(0, "/home"): 3, (1, "/cart"): 1, (1, "/home"): 1, (3, "/home"): 1}


def test_all_time_browsers_and_browser_rows(spark, scratch):
    folder = write_tables(spark, scratch)
    total = {r["config_browser"]: r["browser_count"]
             for r in audience.total_browsers(spark, folder).collect()}
    assert total == {"Chrome": 1, None: 1, "Safari": 1}
    rows = {r["config_browser"]: r["browser_count"]
            for r in audience.browser_events(spark, folder).collect()}
    assert rows == {"Chrome": 5, "Firefox": 3, None: 1, "Safari": 2}


def test_upsert_replaces_the_row_of_its_key(spark):
    log = golden_log(spark)
    again = [r for r in ROWS if r[0] == 2][0]
    rewrite = golden_log(spark, [(12, *again[1:5], "/pay", again[6])])
    merged = merge_writes(log, rewrite).collect()
    assert len(merged) == 11
    paths = {r["m_date"] - DAY0: r["location_path"] for r in merged if r["fsa"] == "a"}
    assert paths[10] == "/pay"
    assert VISIT_LOG_SCHEMA.fieldNames() == log.columns


def test_sessions_and_steps_when_hits_share_seconds(spark):
    # One visitor: three hits in second 0, one in 20, two in 30, one in 61; a lone hit after midnight.
    hits = [(0, "/a"), (0, "/b"), (0, "/c"), (20, "/d"), (30, None), (30, "/f"), (61, "/g"), (DAY, "/h")]
    log = golden_log(spark, [(i, at, "-1", "v", f"s{i}", path, None) for i, (at, path) in enumerate(hits)])
    got = sorted((r["seq"], r["started"] - DAY0, r["ended"] - DAY0, r["hits"], r["entry_path"], r["exit_path"])
                 for r in visits.visit_sessions(log).collect())
    assert got == [(0, 0, 0, 1, "/a", "/a"), (1, 0, 0, 1, "/b", "/b"), (2, 0, 30, 3, "/c", None),
                   (5, 30, 30, 1, "/f", "/f"), (6, 61, 61, 1, "/g", "/g"), (7, DAY, DAY, 1, "/h", "/h")]
    steps = {(r["from_path"], r["to_path"]): r["count"] for r in visits.page_flow(log).collect()}
    assert steps == dict.fromkeys([("/a", "/b"), ("/b", "/c"), ("/c", "/d"), ("/d", None), (None, "/f"), ("/f", "/g")], 1)
