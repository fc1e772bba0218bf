"""Physical plans: pruned scans, pushed filters, no Python, shuffles where expected."""

from __future__ import annotations

import re

from support import tables_dir
from webtally.plans import audience, sessions, traffic

SF = "sf0.01"
DAYS = (1738800000, 1739059200)  # 2025-02-06 .. 2025-02-09


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_no_python_in_any_plan(spark):
    path = tables_dir(SF)
    for df in (audience.audience_reports(spark, path), traffic.traffic_reports(spark, path),
               sessions.session_overview(spark, path), sessions.hit_gaps(spark, path)):
        text = _formatted(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scans_read_only_needed_columns_and_push_day_range(spark):
    text = _formatted(audience.daily_browsers(spark, tables_dir(SF), DAYS))
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read_schema and "location_path" not in read_schema[0] and "config_browser" in read_schema[0]
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "GreaterThanOrEqual(m_date" in pushed[0] and "LessThan(m_date" in pushed[0]


def _tree(text: str) -> list[str]:
    return text.split("\n\n")[0].splitlines()


def _scans(text: str) -> int:
    return sum(1 for line in text.splitlines() if re.match(r"^\(\d+\) Scan parquet", line))


def test_first_hits_limit_rows_before_the_shuffle(spark):
    text = _formatted(audience.total_browsers(spark, tables_dir(SF)))
    assert re.search(r"rank\(m_date#\d+L\), 1, Partial", text)
    tree = _tree(text)
    first_exchange = next(i for i, line in enumerate(tree) if "Exchange" in line)
    # The partial limit sits below (is an input of) the first shuffle.
    assert any("WindowGroupLimit" in line for line in tree[first_exchange + 1:])


def test_sessions_window_runs_on_per_second_rows(spark):
    text = _formatted(sessions.session_overview(spark, tables_dir(SF)))
    tree = _tree(text)
    window = next(i for i, line in enumerate(tree) if "Window" in line)
    # Below the window there is a per-second aggregate, so its groups are bounded.
    assert any("HashAggregate" in line for line in tree[window + 1:])
    assert "WindowGroupLimit" not in text


def test_audience_reports_read_the_log_once(spark):
    text = _formatted(audience.audience_reports(spark, tables_dir(SF)))
    assert _scans(text) == 1
    assert "Generate" in text


def test_traffic_reports_read_the_log_once(spark):
    text = _formatted(traffic.traffic_reports(spark, tables_dir(SF)))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    # One full read for all three reports, plus the day range from m_date alone.
    assert len(schemas) == 2 and sum("location_path" in line for line in schemas) == 1
    assert any(line.strip() == "ReadSchema: struct<m_date:bigint>" for line in schemas)
    assert "Expand" in text


def test_messages_are_parsed_once(spark):
    from webtally.plans import ingest

    text = _formatted(ingest.normalize_hits(spark, tables_dir(SF)))
    assert "Generate" in text and "Filter" not in _tree(text)[1:3]


_REDUCERS = ("HashAggregate", "SortAggregate", "ObjectHashAggregate", "WindowGroupLimit")
_PASS_THROUGH = ("Project", "Filter", "Sort", "Generate", "Expand")


def _unreduced_shuffles(text: str) -> list[str]:
    """Shuffles whose input is not reduced map-side (ignoring projections and sorts)."""
    tree = _tree(text)
    bad = []
    for i, line in enumerate(tree):
        if "Exchange" not in line or "BroadcastExchange" in line or "ReusedExchange" in line:
            continue
        for child in tree[i + 1:]:
            name = child.split("+- ")[-1].split(" (")[0].strip(": ")
            if name.startswith(_PASS_THROUGH):
                continue
            if not name.startswith(_REDUCERS):
                bad.append(f"{line.strip()} <- {name}")
            break
    return bad


def test_every_shuffle_is_reduced_map_side(spark):
    from webtally.plans import log

    path = tables_dir(SF)
    for df in (log.log_upsert(spark, path), log.log_key_collisions(spark, path),
               audience.audience_reports(spark, path), audience.total_browsers(spark, path),
               sessions.session_overview(spark, path), sessions.daily_hits_by_visitor(spark, path),
               traffic.traffic_reports(spark, path), traffic.daily_new_users(spark, path),
               traffic.distinct_users(spark, path), traffic.user_daily(spark, path)):
        assert _unreduced_shuffles(_formatted(df)) == []


def test_whole_rows_are_not_sorted_before_their_shuffle(spark):
    from webtally.plans import log

    path = tables_dir(SF)
    assert "WindowGroupLimit" not in _formatted(log.recent_log(spark, path))
    for query in (audience.one_hit_per_visitor_daily, audience.one_hit_per_visitor_total):
        tree = _tree(_formatted(query(spark, path)))
        join = next(i for i, line in enumerate(tree) if "Join" in line)
        # Only rows that the join with the first seconds lets through are sorted by the limit.
        assert not any("WindowGroupLimit" in line for line in tree[join + 1:])


def test_a_merge_by_day_shuffles_rows_once(spark):
    from golden import ROWS, golden_log
    from support import rows_of
    from webtally.operators.log import merge_days, merge_writes, with_day

    stored, late = with_day(golden_log(spark)), with_day(golden_log(spark, [(12, *ROWS[1][1:]), (12, *ROWS[1][1:])]))
    merged = merge_days(stored, late)
    assert rows_of(merged.toPandas()) == rows_of(merge_writes(stored, late).toPandas())
    assert sum("Exchange" in line for line in _tree(_formatted(merge_days(stored, late)))) == 1
