"""Keyed tables: upserts are idempotent, replaced days lose stale rows, resets empty a table."""

from __future__ import annotations

import os

import pytest

from golden import DAY, DAY0, ROWS, golden_log, write_tables
from webtally import jobs
from webtally.schemas import DECLARED_TABLES, LOG
from webtally.store import TableStore


def test_upsert_log_twice_equals_once(spark, scratch):
    store = TableStore(spark, scratch)
    log = golden_log(spark)
    store.upsert_log("log", log)
    once = sorted(store.read_log("log").collect())
    store.upsert_log("log", log)
    assert sorted(store.read_log("log").collect()) == once
    assert len(once) == len(ROWS)


def test_upsert_log_later_write_wins_and_days_prune(spark, scratch):
    store = TableStore(spark, scratch)
    store.upsert_log("log", golden_log(spark))
    row = [r for r in ROWS if r[0] == 2][0]
    touched = store.upsert_log("log", golden_log(spark, [(12, *row[1:5], "/pay", row[6])]))
    assert touched == [DAY0]
    day0 = store.read_log("log", [DAY0]).collect()
    assert len(day0) == 8 and {r["location_path"] for r in day0 if r["m_date"] == DAY0 + 10} == {"/pay"}


def test_backfill_rerun_gives_the_same_table(spark, scratch):
    folder = write_tables(spark, f"{scratch}/tables")
    first = sorted(jobs.backfill_page_views_job(spark, folder, f"{scratch}/store").collect())
    again = sorted(jobs.backfill_page_views_job(spark, folder, f"{scratch}/store").collect())
    assert first == again and len(first) == 5


def test_replace_days_drops_stale_rows(spark, scratch):
    store = TableStore(spark, scratch)
    old = spark.createDataFrame([(5, DAY0, "/gone", 3), (5, DAY0 + DAY, "/kept", 1)],
                                "bucket int, m_date bigint, location_path string, count bigint")
    store.write_report("page_view_report", old)
    new = spark.createDataFrame([], old.schema)
    store.replace_days("page_view_report", new, spark.createDataFrame([(DAY0,)], "m_date bigint"))
    assert [r["location_path"] for r in store.read_report("page_view_report").collect()] == ["/kept"]


def test_upsert_report_matches_null_keys(spark, scratch):
    store = TableStore(spark, scratch)
    schema = "bucket int, config_browser string, browser_count bigint"
    store.write_report("browser_events", spark.createDataFrame([(4, None, 1), (4, "x", 2)], schema))
    store.upsert_report("browser_events", spark.createDataFrame([(4, None, 7)], schema),
                        ["config_browser"])
    got = {r["config_browser"]: r["browser_count"] for r in store.read_report("browser_events").collect()}
    assert got == {None: 7, "x": 2}


def test_reset_tables_gives_empty_typed_tables(spark, scratch):
    folder = write_tables(spark, f"{scratch}/tables")
    jobs.log_upsert_job(spark, folder, f"{scratch}/store")
    names = jobs.reset_tables(spark, f"{scratch}/store")
    store = TableStore(spark, f"{scratch}/store")
    assert set(names) == set(DECLARED_TABLES) and len(names) == 10
    assert store.read_log("fsa_log_visit").count() == 0
    for name in names:
        if name != "fsa_log_visit":
            table = store.read_report(name)
            assert table.count() == 0 and table.schema == DECLARED_TABLES[name][0]


def test_cluster_settings_respect_submitted_values(spark):
    from webtally.config import apply_cluster_settings, shuffle_partitions

    assert shuffle_partitions(10**9) == 200 and shuffle_partitions(10**14) == 10**14 // 2**28
    before = spark.conf.get("spark.sql.shuffle.partitions")
    apply_cluster_settings(spark)
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_superseded_and_half_written_versions(spark, scratch):
    store = TableStore(spark, scratch)
    schema = "bucket int, config_browser string, browser_count bigint"
    for n in range(6):
        store.write_report("browser_events", spark.createDataFrame([(4, "x", n)], schema))
    assert len(os.listdir(f"{scratch}/browser_events")) == 4  # of the older ones, those this store wrote are gone
    os.makedirs(f"{scratch}/browser_events/v00000007-dead-")
    assert [r["browser_count"] for r in store.read_report("browser_events").collect()] == [5]


def test_a_writer_that_stops_halfway_leaves_all_days_as_they_were(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    store.upsert_log("log", golden_log(spark))
    store.replace_days("views", golden_log(spark).select("m_date", "location_path"), [DAY0])
    before = sorted(store.read_log("log").collect()), sorted(store.read_report("views").collect(), key=str)

    def stop(*_):
        raise OSError("the writer stopped here, after all rows were written")

    monkeypatch.setattr(type(store._files), "put", stop)
    for write in (lambda: store.upsert_log("log", golden_log(spark, [(20, 1, "-1", "z", "z1", "/new", "Opera")])),
                  lambda: store.replace_days("views", golden_log(spark, []).select("m_date", "location_path"), [DAY0, DAY0 + DAY])):
        with pytest.raises(OSError, match="stopped here"):
            write()
    later = TableStore(spark, scratch)
    assert (sorted(later.read_log("log").collect()), sorted(later.read_report("views").collect(), key=str)) == before


def test_replaced_days_are_removed_once_no_recent_version_lists_them(spark, scratch):
    store = TableStore(spark, scratch)
    for n in range(7):
        days = [DAY0, DAY0 + DAY] if n == 0 else [DAY0]
        store.replace_days("views", spark.createDataFrame([(d, n) for d in days], "m_date bigint, n int"), days)
    assert {(r["m_date"], r["n"]) for r in store.read_report("views").collect()} == {(DAY0, 6), (DAY0 + DAY, 0)}
    assert len(os.listdir(f"{scratch}/views")) == 5  # four recent versions, and the first one for its second day


def test_a_batch_is_read_back_from_its_own_files(spark, scratch):
    store = TableStore(spark, scratch)
    store.append_log(LOG, golden_log(spark, ROWS[:8]))
    days = store.append_log(LOG, golden_log(spark, ROWS[8:]))
    brought = store.appended(LOG).collect()
    assert sorted(r["seq"] for r in brought) == sorted(r[0] for r in ROWS[8:])
    assert days == sorted({r["day"] for r in brought})
    content = store.content(LOG)
    assert store.append_log(LOG, golden_log(spark, ROWS).limit(0)) == []
    assert store.content(LOG) == content
