"""The visit log as a keyed table built from its writes.

The log's key is ``(m_date, userid, fsa, fsid)``. Rows of the raw log are
writes; the stored log keeps, per key, the write with the highest ``seq``.
Writes with equal ``seq`` are one write replayed and are identical.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from webtally.functions.time import day_start
from webtally.schemas import LOG_KEY, SECONDS_PER_DAY

# Tasks that share the rows of one day.
DAY_PARTS = 32


def with_day(df: DataFrame, m_date: str = "m_date", name: str = "day") -> DataFrame:
    """Add the start of each row's UTC day."""
    return df.withColumn(name, day_start(m_date))


def stored_log(writes: DataFrame, key: Sequence[str] = LOG_KEY,
               order: str = "seq") -> DataFrame:
    """Keep, for each key, the write with the highest ``order`` (keyed upsert).

    ``row_number() == 1`` is planned as a partial per-partition limit before the
    shuffle on the key, so replays are dropped map-side.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order).desc())
    return (writes.withColumn("_write_rank", F.row_number().over(w))
            .where(F.col("_write_rank") == 1).drop("_write_rank"))


def stored_rows(writes: DataFrame, key: Sequence[str] = LOG_KEY, order: str = "seq") -> DataFrame:
    """``stored_log`` for whole rows, which takes little memory and no disk before the shuffle.

    It counts the writes of a key as they come. A filter on ``row_number`` would make Spark sort every input
    partition before the shuffle too, which takes the memory of all its rows and drops only the few replays.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (writes.withColumn("_write_rank", F.count(F.lit(1)).over(w))
            .where(F.col("_write_rank") == 1).drop("_write_rank"))


def log_keys(writes: DataFrame) -> DataFrame:
    """Distinct log keys (one per stored row), as a hash aggregate."""
    return writes.select(*LOG_KEY).distinct()


def key_collisions(writes: DataFrame) -> DataFrame:
    """Keys written with two or more distinct ``seq`` values.

    Replays share a ``seq`` and count once, so the writes are deduplicated on
    ``(key, seq)`` first. Both steps aggregate partially before their shuffle,
    so even a huge group of copies of one write collapses map-side.
    """
    distinct_writes = writes.select(*LOG_KEY, "seq").distinct()
    return (distinct_writes.groupBy(*LOG_KEY)
            .agg(F.count(F.lit(1)).alias("writes"),
                 F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"))
            .where(F.col("writes") >= 2))


def recent_days(log: DataFrame, days: int = 2) -> DataFrame:
    """Rows of the newest ``days`` UTC days present in the log.

    The newest day is a scalar subquery (a global max), so no row passes
    through the driver and no join is needed.
    """
    newest = log.agg(F.max(day_start("m_date"))).scalar()
    cutoff = newest - F.lit((days - 1) * SECONDS_PER_DAY)
    return log.where(day_start("m_date") >= cutoff)


def merge_writes(existing: DataFrame, incoming: DataFrame,
                 key: Sequence[str] = LOG_KEY, order: str = "seq") -> DataFrame:
    """Upsert ``incoming`` into ``existing``: per key the highest ``order`` wins."""
    return stored_log(existing.unionByName(incoming), key, order)


def merge_days(existing: DataFrame, incoming: DataFrame, key: Sequence[str] = LOG_KEY) -> DataFrame:
    """``merge_writes`` of rows with their ``day``, for a key that holds ``m_date``; each day ends in at most ``DAY_PARTS`` tasks.

    So the rows are shuffled once, both for the merge and for writing them by day.
    """
    part = F.pmod(F.xxhash64(*key), F.lit(DAY_PARTS))
    rows = existing.unionByName(incoming).withColumn("_part", part).repartition("day", "_part")
    return stored_rows(rows, ["day", "_part", *key]).drop("_part")
