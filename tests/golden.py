"""A hand-made eleven-hit visit log with answers derived by hand.

Day 0 is 2024-01-01 UTC. The rows cover gaps of 10, 30 and 31 seconds, two
hits in one second, the last second of a day and midnight, an empty day, a
null browser and a visitor who changes browser and cookie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webtally.schemas import VISIT_LOG_COLUMNS, VISIT_LOG_SCHEMA

DAY0 = 1704067200
DAY = 86400

# seq, offset from DAY0, userid, fsa, fsid, location_path, config_browser
ROWS = [
    (1, 0, "-1", "a", "s1", "/home", "Chrome"),
    (2, 10, "-1", "a", "s1", "/cart", "Chrome"),
    (3, 40, "-1", "a", "s1", "/home", "Firefox"),
    (4, 71, "-1", "a", "s2", "/home", "Firefox"),
    (5, 100, "u1", "b", "s1", "/home", "Safari"),
    (6, 100, "u1", "b", "s2", "/cart", "Chrome"),
    (7, 115, "u1", "b", "s2", "/cart", "Chrome"),
    (8, 86399, "-1", "c", "s1", "/home", None),
    (9, 86400, "-1", "c", "s1", "/cart", "Chrome"),
    (10, 86500, "-1", "a", "s3", "/home", "Firefox"),
    (11, 259200, "u1", "b", "s1", "/home", "Safari"),
]


def visit_rows(rows=ROWS) -> list[tuple]:
    out = []
    for seq, offset, userid, fsa, fsid, path, browser in rows:
        values = dict.fromkeys(VISIT_LOG_COLUMNS)
        values.update(seq=seq, m_date=DAY0 + offset, userid=userid, fsa=fsa, fsid=fsid,
                      location_path=path, config_browser=browser)
        out.append(tuple(values[c] for c in VISIT_LOG_COLUMNS))
    return out


def golden_log(spark: SparkSession, rows=ROWS) -> DataFrame:
    return spark.createDataFrame(visit_rows(rows), VISIT_LOG_SCHEMA)


def write_tables(spark: SparkSession, folder: str, rows=ROWS) -> str:
    golden_log(spark, rows).coalesce(1).write.parquet(f"{folder}/visit_log.parquet")
    return folder
