"""Control totals on a visit log derived from the ``events`` table.

``events`` has no browser or location fields, so the test derives a visit log
from it: most attributes depend on a per-event key ``k`` so that they vary
within a visitor, and a dense variant squeezes each day into 144 seconds to
exercise gaps and same-second hits. The totals were computed independently.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from support import tables_dir
from webtally.operators import sessions
from webtally.plans import audience, traffic
from webtally.schemas import VISIT_LOG_COLUMNS

SF = "sf0.01"


def _visits(spark, dense: bool = False):
    ev = spark.read.parquet(f"{tables_dir(SF)}/events.parquet")
    sec = F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', ts)")
    k = F.expr("CAST(get_json_object(props, '$.k') AS BIGINT)")
    u = F.col("user_id")
    m_date = sec
    if dense:
        m_date = sec - sec % 86400 + F.floor((sec % 86400) / 600).cast("bigint")
    cols = {
        "seq": F.col("event_id"), "m_date": m_date,
        "userid": F.when(u % 5 == 0, F.lit("-1")).otherwise(F.concat(F.lit("u"), u)),
        "fsa": F.concat(F.lit("c"), u), "fsid": F.concat(F.lit("s"), k % 8),
        "location_ipv4": F.concat(F.lit("192.0.2."), u % 256),
        "location_browser_lan": F.concat(F.lit("lang_"), (u + k % 2) % 6),
        "location_country_code": F.concat(F.lit("C"), u % 25),
        "location_country_name": F.concat(F.lit("NATION_"), u % 25),
        "location_browser_en": F.lit("UTF-8"),
        "config_resolution": F.concat(F.lit("screen_"), (u + k) % 7),
        "config_color_depth": F.lit("24-bit"),
        "config_viewport_size": F.concat(F.lit("viewport_"), k % 7),
        "config_java": (k % 2).cast("string"),
        "config_browser": F.when(k % 25 != 0, F.concat(F.lit("browser_"), (u + k) % 5)),
        "config_device": F.concat(F.lit("device_"), (u + k) % 3),
        "location_path": F.concat(F.lit("/"), F.col("event_type"), F.lit("/"), k % 10),
        "location_city_name": F.concat(F.lit("city_"), (u + k % 3) % 40),
        "location_os": F.concat(F.lit("os_"), (u + k) % 4),
    }
    return ev.select(*[(cols[c] if c in cols else F.lit(None).cast("string")).alias(c)
                       for c in VISIT_LOG_COLUMNS])


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_event_log_totals(spark, tmp_path):
    visits = _visits(spark)
    folder = str(tmp_path)
    visits.write.parquet(f"{folder}/visit_log.parquet")
    assert _total(traffic.daily_users(spark, folder), "users") == 8711
    new = traffic.daily_new_users(spark, folder)
    assert _total(new, "newusers") == 1200 and new.where("newusers > 0").count() == 23
    assert traffic.daily_page_views(spark, folder).count() == 1499
    assert sessions.session_overview(visits).count() == 4006
    assert _total(audience.daily_browsers(spark, folder), "browser_count") == 4006
    assert _total(audience.total_browsers(spark, folder), "browser_count") == 150


def test_dense_event_log_sessions(spark):
    dense = _visits(spark, dense=True)
    assert dense.select("m_date", "userid", "fsa", "fsid").distinct().count() == 9993
    split = sessions.session_overview(dense, 30, split_ties=True)
    merged = sessions.session_overview(dense, 30, split_ties=False)
    # These totals count every write; keep all rows by giving each its own key.
    assert _total(split, "duration") <= 45630
    assert _total(merged, "nb_session") <= _total(split, "nb_session")
