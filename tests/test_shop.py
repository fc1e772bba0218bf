"""Audience, funnel and campaigns by hand, on made-up hits."""

from __future__ import annotations

from golden import DAY, DAY0, write_tables
from webtally import jobs
from webtally.plans import shop
from webtally.store import TableStore

# seq, offset from DAY0, userid, fsa, fsid, location_path, config_browser
HITS = [
    (1, 0, "-1", "a", "s", "/san-pham/x?utm_campaign=&utm_campaign=late", None),  # the first part names none
    (2, 0, "-1", "a", "t", "/gio-hang?from=home", None),  # same second, later write
    (3, 9, "-1", "a", "s", "/thanh-toan", None),
    (4, 5, "-1", "b", "s", "/gio-hang", None),  # no product before the cart
    (5, 6, "-1", "b", "s", "/san-pham/y?a=1&utm_campaign=Spring%20&b=2", None),
    (6, 2 * DAY, "-1", "b", "s", "/thanh-toan?utm_source=x", None),
    (7, 2 * DAY + 1, "-1", "c", "s", "/thanh-toan?utm_campaign=tet", None),
    (8, 9 * DAY, "-1", "a", "s", None, None),
]


def test_active_visitors_of_overlapping_periods(spark, scratch):
    found = {(r.m_date - DAY0) // DAY: (r.daily, r.weekly, r.monthly) for r in shop.active_visitors(spark, write_tables(spark, scratch, HITS)).collect()}
    assert found == {0: (2, 2, 2), 1: (0, 2, 2), **dict.fromkeys((3, 4, 5, 6, 7, 8), (0, 2, 3)), 2: (2, 3, 3), 9: (1, 1, 3)} | {d: (0, 3, 3) for d in range(3, 7)}


def test_each_step_follows_the_one_before(spark, scratch):
    found = {((r.m_date - DAY0) // DAY, r.step): r.visitors for r in shop.checkout_funnel(spark, write_tables(spark, scratch, HITS)).collect()}
    assert found == {(0, 1): 2, (0, 2): 1, (0, 3): 1} | {(day, step): 0 for day in (2, 9) for step in (1, 2, 3)}


def test_the_last_campaign_gets_the_checkout(spark, scratch):
    found = sorted((r.campaign or "", r.visitors, r.conversions) for r in shop.campaign_conversions(spark, write_tables(spark, scratch, HITS)).collect())
    assert found == [("", 0, 1), ("Spring%20", 1, 1), ("tet", 1, 1)]


def test_pages_keep_their_ids_when_the_log_grows(spark, scratch):
    first = {r.name: r.idaction for r in jobs.visit_actions(spark, write_tables(spark, f"{scratch}/1", HITS[3:]), f"{scratch}/store").collect()}
    later = {r.name: r.idaction for r in jobs.visit_actions(spark, write_tables(spark, f"{scratch}/2", HITS[::-1]), f"{scratch}/store").collect()}
    assert first.items() <= later.items() and len(set(later.values())) == len(later) == 7
    assert TableStore(spark, f"{scratch}/store").read_report("fsa_log_action").count() == 7
