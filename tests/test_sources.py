"""Reading tables of other formats, moving the log to one, and messages of a topic with several partitions. All rows are made up."""

from __future__ import annotations

import datetime as dt

from golden import DAY, DAY0, golden_log
from support import rows_of
from webtally import jobs
from webtally.operators.sessions import session_overview
from webtally.plans.common import visit_log
from webtally.schemas import VISIT_LOG_COLUMNS, VISIT_LOG_SCHEMA
from webtally.sources import Tables
from webtally.store import TableStore

TS = dt.datetime(2025, 2, 3, 0, 0, 5, tzinfo=dt.timezone.utc)
KAFKA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def test_a_job_reads_other_formats_and_pushes_its_filter(spark, scratch):
    tables = Tables(f"{scratch}/tables", "orc", {"mergeSchema": "false"})
    golden_log(spark).write.orc(tables.path("visit_log"))
    days = (DAY0 + DAY, DAY0 + 2 * DAY)
    jobs.sessions_job(spark, tables, f"{scratch}/store", days)
    expected = session_overview(golden_log(spark)).where(f"m_date = {DAY0 + DAY}")
    assert rows_of(TableStore(spark, f"{scratch}/store").read_report("session_overview").toPandas()) == rows_of(expected.toPandas())
    plan = visit_log(spark, tables, ["fsa"], f"m_date >= {days[0]}")._jdf.queryExecution().toString()
    assert f"GreaterThanOrEqual(m_date,{days[0]})" in plan.split("PushedFilters: ")[1] and "ReadSchema: struct<m_date:bigint,fsa:string>" in plan


def test_a_moved_log_comes_back_unharmed(spark, scratch):
    odd = ["", " a ", "a,\"b\"\\", "line\r\nbreak\n", "null", "007", "2025-02-03", "日本 \U0001f600", "x" * 100_000, None]
    rows = [tuple({"seq": 2**62 + i, "m_date": DAY0 + i, "userid": "-1", "fsa": "a", "fsid": "s", "location_path": text, "idsite": text}.get(c) for c in VISIT_LOG_COLUMNS) for i, text in enumerate(odd)]
    tables = f"{scratch}/tables"
    spark.createDataFrame(rows + rows[:3], VISIT_LOG_SCHEMA).write.parquet(f"{tables}/visit_log.parquet")
    for _ in range(2):
        moved = jobs.move_log(spark, tables, f"{scratch}/store", "orc", {"compression": "zlib"})
        assert moved.schema == VISIT_LOG_SCHEMA and sorted(map(tuple, moved.collect())) == rows
    assert moved.inputFiles() and all(".orc" in f for f in moved.inputFiles())
