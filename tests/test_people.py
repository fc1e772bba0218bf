"""Visitors joined to people by logins, on made-up logs."""

from __future__ import annotations

import random

from golden import DAY0, write_tables
from webtally.operators.people import person_of_visitor
from webtally.plans.people import people
from webtally.store import TableStore


def smallest_reached(ties: list[tuple[str, str]]) -> dict[str, str]:
    """Brute force: passes the smallest visitor along logins until nothing changes."""
    found = {fsa: fsa for fsa, _ in ties}
    while True:
        low: dict[str, str] = {}
        for fsa, userid in ties:
            low[userid] = min(low.get(userid, found[fsa]), found[fsa])
        after = {fsa: min(low[u] for f, u in ties if f == fsa) for fsa in found}
        if after == found:
            return found
        found = after


def test_people_equal_brute_force(spark):
    chance = random.Random(3)
    for visitors, logins, n in ((40, 30, 45), (60, 50, 70), (12, 2, 14)):
        ties = sorted({(f"v{chance.randrange(visitors):02}", f"u{chance.randrange(logins)}") for _ in range(n)})
        rows = person_of_visitor(spark.createDataFrame(ties, "fsa string, userid string")).collect()
        assert {r.fsa: r.person for r in rows} == smallest_reached(ties) and len(rows) == len({f for f, _ in ties})


def test_a_long_chain_in_any_order_is_one_person(spark):
    names = [f"v{i:03}" for i in range(300)]
    random.Random(5).shuffle(names)
    ties = [(name, f"u{i + end}") for i, name in enumerate(names) for end in (0, 1)]
    assert {r.person for r in person_of_visitor(spark.createDataFrame(ties, "fsa string, userid string")).collect()} == {"v000"}


def test_logins_join_visitors_but_are_none(spark, scratch):
    hits = [  # seq, offset, userid, fsa, fsid, location_path, config_browser
        (1, 5, "ann", "d", "s", "/", None), (2, 9, "ann", "b", "s", "/", None), (3, 9, "ann", "b", "s", "/again", None),
        (4, 1, "bob", "b", "s", "/", None), (5, 7, "-1", "b", "s", "/", None), (6, 3, "-1", "ann", "s", "/", None),
        (7, 4, "", "c", "s", "/", None), (8, 2, "", "e", "s", "/", None), (9, 8, "eve", "e", "s", "/", None),
    ]
    found = people(spark, write_tables(spark, scratch, hits), f"{scratch}/store")
    assert sorted((r.person, r.visitors, r.logins, r.first_seen - DAY0, r.last_seen - DAY0, r.hits) for r in found.collect()) == [
        ("ann", 1, 0, 3, 3, 1), ("b", 2, 2, 1, 9, 4), ("c", 1, 0, 4, 4, 1), ("e", 1, 1, 2, 8, 2)]
    stored = TableStore(spark, f"{scratch}/store").read_report("visitor_people")
    assert {(r.fsa, r.person) for r in stored.collect()} == {("ann", "ann"), ("b", "b"), ("d", "b"), ("c", "c"), ("e", "e")}


def test_an_empty_log_has_no_people(spark, scratch):
    assert people(spark, write_tables(spark, scratch, []), f"{scratch}/store").count() == 0
