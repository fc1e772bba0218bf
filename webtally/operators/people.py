"""People behind visitor ids: visitors that share a login, directly or through others, are one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _to_ends(steps: DataFrame) -> DataFrame:
    """``steps`` (``fsa, person``) followed to their ends: each ``person`` has a step of its own, down or to itself."""
    while True:
        after = steps.select(F.col("fsa").alias("person"), F.col("person").alias("after"))
        steps = steps.join(after, "person").select("fsa", F.col("after").alias("person"), (F.col("after") < F.col("person")).alias("moved")).checkpoint()
        moved = not steps.where("moved").isEmpty()
        steps = steps.drop("moved")
        if not moved:
            return steps


def person_of_visitor(ties: DataFrame) -> DataFrame:
    """``fsa, person``: each visitor of ``ties`` (``fsa, userid``) with the smallest visitor it is joined to.

    In each round a person takes over the smallest person it shares a login with, and logins left with one
    person drop out, so the table of ties shrinks quickly and long chains need few rounds. A login's visitors
    are never paired with each other, only with the smallest of them, however many share it.
    """
    people = ties.select("fsa", F.col("fsa").alias("person")).distinct()
    while True:
        shared = ties.groupBy("userid").agg(F.min("fsa").alias("low"), F.max("fsa").alias("high")).where("low < high")
        ties = ties.join(shared.select("userid", "low"), "userid").checkpoint()
        if ties.isEmpty():
            return people
        steps = _to_ends(ties.groupBy("fsa").agg(F.min("low").alias("person")))
        joined = steps.select(F.col("fsa").alias("person"), F.col("person").alias("joined"))
        people = people.join(joined, "person", "left").select("fsa", F.coalesce("joined", "person").alias("person")).checkpoint()
        ties = ties.join(steps, "fsa").select(F.col("person").alias("fsa"), "userid").distinct()
