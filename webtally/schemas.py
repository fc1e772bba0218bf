"""Declared schemas of every table the engine reads or writes.

Nothing is inferred: the visit log, the tracker messages, the CSV exports and
every report have a fixed, named schema so that a scan reads only the columns a
plan asks for and a report keeps its shape when it is empty.
"""

from __future__ import annotations

from pyspark.sql import types as T

SECONDS_PER_DAY = 86400

# Key of the stored visit log: a later write (higher seq) to a key replaces it.
LOG_KEY = ("m_date", "userid", "fsa", "fsid")

# Stored tables of the visit log and of its newest days.
LOG, RECENT_LOG = "fsa_log_visit", "fsa_log_past_twodate"

# Columns of the stored visit log, in storage order.
VISIT_LOG_COLUMNS = (
    "seq", "m_date", "userid", "fsa", "fsid", "idsite", "location_ipv4",
    "location_ipv6", "location_browser_lan", "location_country_code",
    "location_country_name", "location_browser_en", "config_os",
    "config_browser_name", "config_browser_version", "config_resolution",
    "config_color_depth", "config_viewport_size", "config_java", "referal_xxx",
    "config_browser", "config_device", "location_path", "location_city_name",
    "location_os",
)
_LONG_COLUMNS = {"seq", "m_date"}

VISIT_LOG_SCHEMA = T.StructType([
    T.StructField(c, T.LongType() if c in _LONG_COLUMNS else T.StringType(), True)
    for c in VISIT_LOG_COLUMNS
])

# Columns that tracker ingest fills; the CSV-only columns stay null.
HIT_COLUMNS = (
    "seq", "m_date", "userid", "fsa", "fsid", "location_ipv4",
    "location_browser_lan", "location_country_code", "location_country_name",
    "location_browser_en", "config_resolution", "config_color_depth",
    "config_viewport_size", "config_java", "config_browser", "config_device",
    "location_path", "location_city_name", "location_os",
)

# Message-bus record as the engine sees it (Kafka's offset/partition/timestamp/key/value).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType(), True),
    T.StructField("topic_partition", T.IntegerType(), True),
    T.StructField("broker_ts", T.TimestampType(), True),
    T.StructField("msg_key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
])

# Tracker JSON fields: top-level keys a hit must carry, and the nested objects.
HIT_JSON_REQUIRED_KEYS = (
    "clientID", "_fsid", "ip", "language", "encoding", "screenResolution",
    "screenColors", "viewportSize", "javaEnabled", "config_browser",
    "config_device", "location", "location_os", "country", "city",
)
COUNTRY_KEYS = ("country_code", "country_name")
CITY_KEYS = ("city",)

# Headerless CSV exports, fields by position.
ACCOUNT_FIELDS = ("login", "password", "alias", "email", "date_registered")
SITE_FIELDS = ("idsite", "url", "name", "login")
VISIT_CSV_FIELDS = (
    "userid", "fsa", "fsid", "idsite", "location_ipv4", "location_ipv6",
    "location_browser_lan", "location_country_code", "location_country_name",
    "location_browser_en", "config_os", "config_browser_name",
    "config_browser_version", "config_resolution", "config_color_depth",
    "config_viewport_size", "config_java", "referal_xxx",
)

LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])


_SIMPLE_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "date": T.DateType(), "boolean": T.BooleanType(),
}


def _struct(spec: str) -> T.StructType:
    """A flat schema from ``"name type, name type"`` (no session needed)."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name], True))
    return T.StructType(fields)


# The ten declared tables, with their keys. Epoch seconds and counts are 64-bit.
DECLARED_TABLES: dict[str, tuple[T.StructType, tuple[str, ...]]] = {
    "fsa_user": (_struct("login string, password string, alias string, email string, "
                         "date_registered date"), ("login",)),
    "fsa_site": (_struct("idsite string, url string, name string, login string"), ("idsite",)),
    "fsa_log_visit": (VISIT_LOG_SCHEMA, LOG_KEY),
    "user_daily": (_struct("userid string, fsa string, fsid string, date date, ck_new boolean"),
                   ("userid", "fsa", "fsid")),
    "draft_user_daily": (_struct("userid string, fsa string, fsid string, date date, "
                                 "ck_new boolean"), ("userid", "fsa", "fsid")),
    "fsa_log_link_visit_action": (_struct("userid string, fsa string, fsid string, "
                                          "idaction string"),
                                  ("userid", "fsa", "fsid", "idaction")),
    "fsa_log_action": (_struct("idaction string, name string"), ("idaction",)),
    "user_daily_report": (_struct("bucket int, m_date bigint, users bigint"), ("m_date",)),
    "new_user_daily_report": (_struct("bucket int, m_date bigint, newusers bigint"), ("m_date",)),
    "draft_device_report": (_struct("bucket int, config_device string, device_count bigint"),
                            ("bucket", "config_device")),
}
