"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.llm.scratch import stored


def _to_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours are linked to the smallest node around it instead."""
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(lowest, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are linked to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    lowest = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(lowest, "u").filter("v != m").select("v", "m")
    return lowest.union(moved).toDF("a", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """`id`, `component`: for every node of `links` (`a`, `b`) but each component's smallest, that smallest node.

    Alternates two local steps that pull all nodes of a component to its smallest one; the number of
    rounds grows with the logarithm of the longest chain. Only two numbers a round reach the driver.
    """
    links = stored(links.filter("a != b").select("a", "b").distinct())
    before = None
    while True:
        links = stored(_smaller_to_smallest(_to_smallest_neighbour(links)))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.toDF("id", "component")
        before = state
