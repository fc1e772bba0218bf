"""How the shop's audience grows, where buyers drop out, and which campaigns bring them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from webtally.functions.time import day_start
from webtally.operators.counting import day_spine
from webtally.operators.log import stored_log
from webtally.operators.visitors import daily_visitor_pairs
from webtally.plans.common import LOG_DAYS_CTE, STORED_LOG_CTE, visit_log
from webtally.schemas import LOG_KEY, SECONDS_PER_DAY

# Days of each count of active visitors.
PERIODS = {"daily": 1, "weekly": 7, "monthly": 28}
PRODUCTS, CART, CHECKOUT = "/san-pham/", "/gio-hang", "/thanh-toan"
# The first part of a path's query that names a campaign.
_CAMPAIGN = r"^[^?]*+\?(?:(?!utm_campaign=)[^&]*+&)*+utm_campaign=([^&]*+)"


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored log's rows with their day, place in time and path."""
    rows = stored_log(visit_log(spark, tables_dir, ["seq", *LOG_KEY, "location_path"]))
    return rows.select("fsa", day_start("m_date").alias("day"), F.struct("m_date", "seq").alias("at"), "location_path")


def active_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors of each day and of the 7 and 28 days that end with it: ``m_date, daily, weekly, monthly``.

    A visitor's day counts until the visitor comes again or the period ends. So each adds 1 to the day
    and takes it off a later one, and the sums up to a day are its visitors; no period is gone through day by day.
    """
    writes = visit_log(spark, tables_dir, ["m_date", "fsa"])
    again = F.lead("day").over(Window.partitionBy("fsa").orderBy("day"))

    def step(day: Column, **counts: int) -> Column:
        return F.struct(day.alias("m_date"), *(F.lit(counts.get(name, 0)).alias(name) for name in PERIODS))

    ends = [step(F.least("again", F.col("day") + days * SECONDS_PER_DAY), **{name: -1}) for name, days in PERIODS.items()]
    steps = daily_visitor_pairs(writes).withColumn("again", again).select(F.inline(F.array(step(F.col("day"), **dict.fromkeys(PERIODS, 1)), *ends)))
    days = day_spine(spark, writes.select("m_date"), None, "m_date").withColumn("in_log", F.lit(True))
    per_day = steps.groupBy("m_date").agg(*(F.sum(name).alias(name) for name in PERIODS)).join(days, "m_date", "full")
    upto = Window.orderBy("m_date")  # one row per day
    return (per_day.select("m_date", "in_log", *(F.sum(F.coalesce(name, F.lit(0))).over(upto).cast("bigint").alias(name) for name in PERIODS))
            .where("in_log").drop("in_log"))


def checkout_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors of each day that saw a product, then the cart, then the checkout: ``m_date, step, visitors``.

    Each step takes the first row that follows the step before, found by an aggregate, so a visitor with very many hits needs no sorting.
    """
    log, page = _log(spark, tables_dir), F.substring_index("location_path", "?", 1)
    step = F.when(page.startswith(PRODUCTS), 1).when(page == CART, 2).when(page == CHECKOUT, 3)
    rows = log.select("day", "fsa", "at", step.alias("step")).where("step IS NOT NULL").checkpoint()
    reached = rows.where("step = 1").groupBy("day", "fsa").agg(F.min("at").alias("reached"))
    counts = [reached.select("day", F.lit(1).alias("step"))]
    for n in (2, 3):
        later = rows.where(F.col("step") == n).join(reached, ["day", "fsa"]).where("at > reached")
        reached = later.groupBy("day", "fsa").agg(F.min("at").alias("reached"))
        counts.append(reached.select("day", F.lit(n).alias("step")))
    days = log.select("day").distinct().select("day", F.explode(F.array(*map(F.lit, (1, 2, 3)))).alias("step"))
    found = counts[0].union(counts[1]).union(counts[2]).groupBy("day", "step").agg(F.count("*").alias("visitors"))
    return days.join(found, ["day", "step"], "left").select(F.col("day").alias("m_date"), "step", F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors"))


def campaign_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkouts credited to the campaign that last brought the visitor: ``campaign, visitors, conversions``.

    The last campaign is looked for within the day, and else taken from the last day that had one, so a
    busy visitor's rows are sorted day by day. Checkouts that no campaign brought are a row without a campaign.
    """
    campaign = F.nullif(F.regexp_extract("location_path", _CAMPAIGN, 1), F.lit(""))
    rows = _log(spark, tables_dir).select("fsa", "day", "at", campaign.alias("campaign"), F.coalesce(F.substring_index("location_path", "?", 1) == CHECKOUT, F.lit(False)).alias("bought"))
    rows = rows.where("bought OR campaign IS NOT NULL")
    of_day = rows.groupBy("fsa", "day").agg(F.max_by("campaign", F.when(F.col("campaign").isNotNull(), F.col("at"))).alias("last"))
    earlier = Window.partitionBy("fsa").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = of_day.select("fsa", "day", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    upto = Window.partitionBy("fsa", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    credited = (rows.withColumn("within", F.last("campaign", ignorenulls=True).over(upto)).where("bought").join(before, ["fsa", "day"])
                .groupBy(F.coalesce("within", "before").alias("campaign")).agg(F.count("*").alias("conversions")))
    visitors = rows.where("campaign IS NOT NULL").select("campaign", "fsa").distinct().groupBy("campaign").agg(F.count("*").alias("visitors"))
    return credited.join(visitors, "campaign", "full").select("campaign", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("visitors", "conversions")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ACTIVE_VISITORS_SQL = STORED_LOG_CTE + LOG_DAYS_CTE + """
, seen AS (SELECT DISTINCT fsa, m_date - m_date % 86400 AS day FROM log)
SELECT days.day AS m_date, count(DISTINCT CASE WHEN seen.day = days.day THEN fsa END) AS daily,
       count(DISTINCT CASE WHEN seen.day > days.day - 7 * 86400 THEN fsa END) AS weekly, count(DISTINCT fsa) AS monthly
FROM days LEFT JOIN seen ON seen.day <= days.day AND seen.day > days.day - 28 * 86400
GROUP BY days.day
"""

CHECKOUT_FUNNEL_SQL = STORED_LOG_CTE + """
, steps AS (
  SELECT m_date - m_date % 86400 AS day, fsa, m_date, seq,
         CASE WHEN starts_with(split_part(location_path, '?', 1), '/san-pham/') THEN '1'
              WHEN split_part(location_path, '?', 1) = '/gio-hang' THEN '2'
              WHEN split_part(location_path, '?', 1) = '/thanh-toan' THEN '3' ELSE '' END AS step
  FROM log
), walks AS (SELECT day, fsa, string_agg(step, '' ORDER BY m_date, seq) AS walk FROM steps GROUP BY day, fsa)
SELECT day AS m_date, step, count(*) FILTER (regexp_matches(walk, ['1', '1.*2', '1.*2.*3'][step])) AS visitors
FROM walks, (VALUES (1), (2), (3)) AS t(step) GROUP BY day, step
"""

CAMPAIGN_CONVERSIONS_SQL = STORED_LOG_CTE + """
, named AS (
  SELECT fsa, m_date, seq, split_part(location_path, '?', 1) = '/thanh-toan' AS bought,
         nullif(list_filter(string_split(substr(location_path, nullif(instr(location_path, '?'), 0) + 1), '&'),
                            lambda part: starts_with(part, 'utm_campaign='))[1][14:], '') AS campaign
  FROM log
), credited AS (
  SELECT bought, last_value(campaign IGNORE NULLS) OVER (PARTITION BY fsa ORDER BY m_date, seq ROWS UNBOUNDED PRECEDING) AS campaign FROM named
), found AS (
  SELECT campaign, count(DISTINCT fsa) AS visitors, 0 AS conversions FROM named WHERE campaign IS NOT NULL GROUP BY campaign
  UNION ALL SELECT campaign, 0, count(*) FROM credited WHERE bought GROUP BY campaign
)
SELECT campaign, sum(visitors)::BIGINT AS visitors, sum(conversions)::BIGINT AS conversions FROM found GROUP BY campaign
"""
