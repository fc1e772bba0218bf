"""Properties that hold on any log, checked on real tables and on random small logs."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from support import tables_dir
from webtally.operators import sessions
from webtally.operators.visitors import first_hits
from webtally.plans import audience, traffic
from webtally.schemas import VISIT_LOG_COLUMNS, VISIT_LOG_SCHEMA

SF = "sf0.01"


def test_breakdowns_sum_to_daily_visitors(spark):
    path = tables_dir(SF)
    visitors = {r["m_date"]: r["visitors"] for r in audience.daily_visitors(spark, path).collect()}
    stacked = audience.audience_reports(spark, path)
    sums = stacked.groupBy("bucket", "m_date").agg(F.sum("count").alias("n")).collect()
    assert sums and all(visitors[r["m_date"]] == r["n"] for r in sums)
    assert len({r["bucket"] for r in sums}) == 7


def test_new_users_bounded_by_users_and_sum_to_pairs(spark):
    path = tables_dir(SF)
    users = {r["m_date"]: r["users"] for r in traffic.daily_users(spark, path).collect()}
    new = {r["m_date"]: r["newusers"] for r in traffic.daily_new_users(spark, path).collect()}
    assert users.keys() == new.keys()
    assert all(new[d] <= users[d] for d in users)
    assert sum(new.values()) == traffic.distinct_users(spark, path).count()
    unseen = traffic.unseen_users(spark, path).groupBy("m_date").count().collect()
    assert all(new[r["m_date"]] == r["count"] for r in unseen)
    returning = {r["m_date"]: r["returning"]
                 for r in traffic.daily_returning_users(spark, path).collect()}
    assert all(returning[d] + new[d] == users[d] for d in users)


def test_repartitioning_changes_nothing(spark):
    log = spark.read.parquet(f"{tables_dir(SF)}/visit_log.parquet")
    a = sessions.session_overview(log).collect()
    b = sessions.session_overview(log.repartition(13, "seq")).collect()
    assert sorted(a) == sorted(b)
    c = first_hits(log).select(*VISIT_LOG_COLUMNS).collect()
    d = first_hits(log.repartition(5)).select(*VISIT_LOG_COLUMNS).collect()
    assert sorted(c, key=lambda r: r["seq"]) == sorted(d, key=lambda r: r["seq"])


def _brute_sessions(rows, timeout=30, split_ties=True):
    """Stored rows (one per key, latest seq), then the per-row rule, in plain Python."""
    latest = {}
    for seq, m_date, userid, fsa, fsid in rows:
        key = (m_date, userid, fsa, fsid)
        if key not in latest or seq > latest[key]:
            latest[key] = seq
    groups = defaultdict(list)
    for (m_date, _userid, fsa, _fsid), seq in latest.items():
        groups[(m_date - m_date % 86400, fsa)].append((m_date, seq))
    out = {}
    for (day, fsa), hits in groups.items():
        hits.sort()
        duration = starts = 0
        for i, (m, _s) in enumerate(hits):
            gap = None if i == 0 else m - hits[i - 1][0]
            d = gap if gap is not None and gap <= timeout else 0
            duration += d
            starts += (d == 0) if split_ties else (gap is None or gap > timeout)
        out[(fsa, day)] = (duration, int(starts))
    return out


_hit = st.tuples(st.integers(1, 40), st.integers(0, 3 * 86400 // 400),
                 st.sampled_from(["-1", "u1"]), st.sampled_from(["a", "b", "c"]),
                 st.sampled_from(["s1", "s2"]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_hit, min_size=1, max_size=40), st.booleans())
def test_sessions_equal_brute_force(spark, hits, split_ties):
    # Times are spread over three days in steps of 400 s around dense clusters.
    rows = [(seq, 1704067200 + t * 400 // 7, u, f, s) for seq, t, u, f, s in hits]
    full = [tuple(dict(zip(("seq", "m_date", "userid", "fsa", "fsid"), r)).get(c)
                  for c in VISIT_LOG_COLUMNS) for r in rows]
    df = spark.createDataFrame(full, VISIT_LOG_SCHEMA)
    got = {(r["fsa"], r["m_date"]): (r["duration"], r["nb_session"])
           for r in sessions.session_overview(df, 30, split_ties).collect()}
    assert got == _brute_sessions(rows, 30, split_ties)
