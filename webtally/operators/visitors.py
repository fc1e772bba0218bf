"""Visitors and users.

A visitor is one ``fsa``; a user is one exact ``(fsa, fsid)`` pair, so a
visitor with a fresh cookie is a new user. Distinctness uses ``distinct`` and
grouping, which treat nulls as equal (``count_distinct`` of a pair would drop
pairs holding a null).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from webtally.functions.time import day_start


def first_hits(writes: DataFrame, per_day: bool = True, among: Sequence[str] = ()) -> DataFrame:
    """One whole row per visitor (and UTC day): its first stored hit.

    ``writes`` are raw log writes. The kept hit is the stored-log row (latest
    write of its key) with the smallest ``(m_date, seq)``. Only rows at the
    group's first second can be that hit, and every write of a key shares its
    second, so the plan is:

    1. ``rank() == 1`` by ``m_date`` within the group: all rows at the first
       second. Spark runs a partial rank limit before the shuffle, so a heavy
       visitor ships only its per-partition first-second rows.
    2. the latest write per key among them (the key is ``(userid, fsid)``
       inside one group and second);
    3. the smallest ``seq`` among those.

    All three windows share the group partitioning: one shuffle in total.
    Adds ``day`` when ``per_day``. Rows that differ in the columns ``among`` are taken as different logs.
    """
    df = writes.withColumn("day", day_start("m_date")) if per_day else writes
    group = ["day", "fsa", *among] if per_day else ["fsa", *among]
    first_second = (df.withColumn("_r", F.rank().over(
        Window.partitionBy(*group).orderBy("m_date")))
        .where(F.col("_r") == 1).drop("_r"))
    latest = (first_second.withColumn("_mx", F.max("seq").over(
        Window.partitionBy(*group, "userid", "fsid")))
        .where(F.col("seq") == F.col("_mx")).drop("_mx"))
    return (latest.withColumn("_rn", F.row_number().over(
        Window.partitionBy(*group).orderBy("seq")))
        .where(F.col("_rn") == 1).drop("_rn"))


def at_first_second(writes: DataFrame, per_day: bool = True) -> DataFrame:
    """The writes at each visitor's first second (of each UTC day), for ``first_hits`` of whole rows.

    The first seconds come from two columns, so no task has to sort the whole rows of its input, and a visitor's rows
    are spread over tasks by their second.
    """
    second = F.coalesce("m_date", F.lit(-(1 << 63)))  # no second comes first, as when sorting
    firsts = (writes.groupBy(F.col("fsa").alias("_fsa"), (day_start("m_date") if per_day else F.lit(0)).alias("_day"))
              .agg(F.min(second).alias("_second")).drop("_day"))
    return writes.join(firsts, F.col("fsa").eqNullSafe(F.col("_fsa")) & (second == F.col("_second")), "left_semi")


def daily_pairs(writes: DataFrame) -> DataFrame:
    """Distinct ``(day, fsa, fsid)``: the users seen on each day."""
    return writes.select(day_start("m_date").alias("day"), "fsa", "fsid").distinct()


def distinct_users(writes: DataFrame) -> DataFrame:
    """Every distinct ``(fsa, fsid)`` pair."""
    return writes.select("fsa", "fsid").distinct()


def first_seen(writes: DataFrame) -> DataFrame:
    """Each user's first day: ``fsa, fsid, first_day`` (a partial + final min)."""
    return (writes.groupBy("fsa", "fsid")
            .agg(F.min(day_start("m_date")).alias("first_day")))


def daily_visitor_pairs(writes: DataFrame) -> DataFrame:
    """Distinct ``(day, fsa)``: the visitors seen on each day."""
    return writes.select(day_start("m_date").alias("day"), "fsa").distinct()
