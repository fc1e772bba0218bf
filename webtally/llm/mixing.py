"""Mixing of documents to target shares of tokens by source, language and topic.

Documents that agree in all three form a cell. Iterative proportional fitting scales the cells' tokens to
one set of target shares after the other until all hold. Documents are then drawn in proportion to their
cell's scale: some not at all, and those of parts that are to grow more than once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.llm.scratch import written


def tempered_shares(cells: DataFrame, column: str, power: float) -> DataFrame:
    """`column`, `share`: target shares that follow the present ones raised to `power`, so that large parts shrink."""
    present = cells.groupBy(column).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("size"))
    return present.join(F.broadcast(present.agg(F.sum("size").alias("all")))).select(column, (F.col("size") / F.col("all")).alias("share"))


def raked(cells: DataFrame, shares: dict[str, DataFrame], near: float = 1e-3, rounds: int = 50) -> DataFrame:
    """`cells` with `weight`: their tokens, scaled until each column of `shares` has its target shares within `near`.

    Targets that no weights can meet together are met as well as `rounds` rounds allow.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    now = cells.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(rounds):
        for i, (column, share) in enumerate(shares.items()):
            sums = now.groupBy(column).agg(F.sum("weight").alias("sum")).join(share, column)
            scale = sums.select(column, F.when(F.col("sum") > 0, F.col("share") * total / F.col("sum")).otherwise(1.0).alias("scale"))
            now = now.join(scale, column).withColumn("weight", F.col("weight") * F.col("scale")).withColumn(f"off{i}", F.abs(F.col("scale") - 1)).drop("scale")
        now = written(now)
        off = now.agg(F.max(F.greatest(*(F.col(f"off{i}") for i in range(len(shares))), F.lit(0.0)))).first()[0] or 0
        now = now.drop(*(f"off{i}" for i in range(len(shares))))
        if off < near:
            break
    return now


def _draw_scale(cells: DataFrame, keep: float) -> float:
    """The factor on weight per token with which the share `keep` of all wanted tokens is expected to be drawn once or more."""
    cells, ratio = cells.filter("weight > 0"), F.col("weight") / F.col("tokens")
    low, high = 1e-6, 1e6
    for _ in range(3):
        tried = [low * (high / low) ** (i / 40) for i in range(41)]
        drawn = cells.agg(*(F.sum(F.col("tokens") * F.least(ratio * c, F.lit(1.0))) / F.sum("tokens") for c in tried)).first()
        above = next((i for i, share in enumerate(drawn) if (share or 0) >= keep), 40)
        low, high = tried[max(above - 1, 0)], tried[above]
    return high


def mixed(docs: DataFrame, columns: dict[str, Column], tokens: Column, id_col: str = "doc_id", shares: dict[str, DataFrame] | None = None, keep: float = 0.9, power: float = 0.7, seed: int = 0) -> DataFrame:
    """`docs` with one column more, `mix`: the values of `columns`, `tokens`, `weight`, `probability`, whether the document is `drawn` and its `copies`.

    columns: what is mixed, such as source, language and topic; nulls are a value of their own. shares: for each,
    a table of that column and its target `share` (0 or none: not wanted), by default the present shares raised to `power`. weight: how
    many times a document counts in the target mix. copies: how many times it is drawn; only with each document
    repeated so often do the drawn ones have the target shares. keep: the share of tokens to draw at least once. The
    nearer it is to 1, and the further the targets are from the present shares, the more often small parts are repeated.
    probability: that of being drawn at all.
    A document's draw depends on its id and `seed` alone, so repeated rows share it. Documents have one token at least.
    A column of `docs` named `mix` is replaced.
    """
    named = [F.coalesce(value.cast("string"), F.lit("(none)")).alias(name) for name, value in columns.items()]
    rows = docs.withColumn("mix", F.struct(*named, F.greatest(tokens.cast("long"), F.lit(1)).alias("tokens")))
    cells = written(rows.groupBy(*(F.col(f"mix.{c}").alias(c) for c in columns)).agg(F.sum("mix.tokens").alias("tokens")))
    shares = shares or {c: written(tempered_shares(cells, c, power)) for c in columns}
    weighted = raked(cells, shares)
    scale = _draw_scale(weighted, keep)
    ratio = F.col("weight") / F.col("tokens")
    factors = written(weighted.select(*(F.col(c).alias(f"_{c}") for c in columns), ratio.alias("_weight"), (ratio * scale).alias("_expected")))
    chance = F.xxhash64(F.lit(seed), F.col(id_col)) / F.lit(2.0**64) + 0.5
    expected = F.coalesce("_expected", F.lit(0.0))  # a value without a target share is not wanted
    copies = F.floor(expected) + (chance < expected - F.floor(expected)).cast("long")
    mix = F.struct(*(F.col(f"mix.{c}") for c in columns), "mix.tokens", F.coalesce("_weight", F.lit(0.0)).alias("weight"), F.least(expected, F.lit(1.0)).alias("probability"), (copies > 0).alias("drawn"), copies.alias("copies"))
    same = reduce(lambda a, b: a & b, [F.col(f"mix.{c}") == F.col(f"_{c}") for c in columns])
    return rows.join(factors, same, "left").withColumn("mix", mix).drop("_weight", "_expected", *(f"_{c}" for c in columns))
