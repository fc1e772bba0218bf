"""Loading the headerless CSV exports (accounts, sites, visits)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webtally.operators import loaders
from webtally.sources.tables import read_table

# Load stamp used when the caller gives none: 2025-03-01 00:00:00 UTC.
DEFAULT_LOAD_TIME = 1740787200


def load_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account lines to the account table (last line per login wins)."""
    return loaders.load_accounts(read_table(spark, tables_dir, "account_lines", ["line_id", "line"]))


def load_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site lines to the site table (last line per site id wins)."""
    return loaders.load_sites(read_table(spark, tables_dir, "site_lines", ["line_id", "line"]))


def load_visits(spark: SparkSession, tables_dir: str, m_date: int = DEFAULT_LOAD_TIME) -> DataFrame:
    """Visit lines to visit-log rows stamped ``m_date`` (last line per user wins)."""
    return loaders.load_visits(
        read_table(spark, tables_dir, "visit_csv_lines", ["line_id", "line"]), m_date)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _split_sql(table: str, n_fields: int) -> str:
    """Lines of ``table`` split into fields f1..fn (empty and short lines dropped)."""
    fields = ", ".join(
        f"CASE WHEN starts_with(raw[{i}], '\"') THEN "
        f"replace(regexp_extract(raw[{i}], '^\"([^\"]*(?:\"\"[^\"]*)*)\"?(.*)$', 1), '\"\"', '\"') "
        f"|| regexp_extract(raw[{i}], '^\"([^\"]*(?:\"\"[^\"]*)*)\"?(.*)$', 2) "
        f"ELSE raw[{i}] END AS f{i}"
        for i in range(1, n_fields + 1))
    return f"""WITH split AS (
  SELECT line_id, regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"?[^,]*|[^,]*)', 1) AS raw
  FROM {table} WHERE line IS NOT NULL AND line <> ''
), fields AS (
  SELECT line_id, {fields} FROM split WHERE len(raw) >= {n_fields}
)
"""


LOAD_ACCOUNTS_SQL = _split_sql("account_lines", 5) + """
SELECT f1 AS login, f2 AS password, f3 AS alias, f4 AS email,
       CASE WHEN regexp_matches(f5, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(f5, '%Y-%m-%d')::DATE END
         AS date_registered
FROM fields WHERE f1 <> ''
QUALIFY row_number() OVER (PARTITION BY f1 ORDER BY line_id DESC) = 1
"""

LOAD_SITES_SQL = _split_sql("site_lines", 4) + """
SELECT f1 AS idsite, f2 AS url, f3 AS name, f4 AS login
FROM fields WHERE f1 <> ''
QUALIFY row_number() OVER (PARTITION BY f1 ORDER BY line_id DESC) = 1
"""

LOAD_VISITS_SQL = _split_sql("visit_csv_lines", 18) + """
SELECT 1740787200::BIGINT AS m_date, f1 AS userid, f2 AS fsa, f3 AS fsid, f4 AS idsite,
       f5 AS location_ipv4, f6 AS location_ipv6, f7 AS location_browser_lan,
       f8 AS location_country_code, f9 AS location_country_name, f10 AS location_browser_en,
       f11 AS config_os, f12 AS config_browser_name, f13 AS config_browser_version,
       f14 AS config_resolution, f15 AS config_color_depth, f16 AS config_viewport_size,
       f17 AS config_java, f18 AS referal_xxx
FROM fields
QUALIFY row_number() OVER (PARTITION BY f1, f2, f3 ORDER BY line_id DESC) = 1
"""
