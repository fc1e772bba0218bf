"""Exact search for the largest inner products, by branch and bound over columns.

Vectors are held by dimension. A query adds up products a few dimensions at a time, its largest
components first. The mass that a candidate and the query have left bounds what the rest can add, so
candidates that can no longer be among the best are dropped before the next dimensions are read.

The longest vectors are searched first. What each query finds there is a first bound, with which it only
goes on to blocks whose vectors are long enough to beat it. Among vectors of equal length that are no blocks
fewer, but in each of them candidates are dropped sooner.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtally.llm.scratch import written

#: Queries and candidates that meet in one task at a time.
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 4096
DIMENSIONS = 16


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 1024) -> DataFrame:
    """`id`, `vector` with each component x as floor(scale * x). Vectors that are null or hold a null, NaN or infinite component are left out."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.filter(F.col(vector_col).isNotNull() & finite).select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"))


def best_in_block(query: np.ndarray, columns: np.ndarray, mass: np.ndarray, ids: np.ndarray, left: np.ndarray, k: int, bound: float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Ids and products of the `k` best of the candidates `left`, of which those below `bound` may be missing. columns: one row per dimension; mass: each candidate's squared length."""
    order = np.argsort(-np.abs(query))
    total, rest = np.zeros(len(left), np.int64), mass[left]
    query_rest = float((query.astype(float) ** 2).sum())
    slack = 1e-9 * (1 + np.sqrt(query_rest * mass.max(initial=0)))
    for at in range(0, len(order), DIMENSIONS):
        part = order[at : at + DIMENSIONS]
        values = columns[part[:, None], left]
        total = total + query[part] @ values
        rest = rest - (values.astype(float) ** 2).sum(axis=0)
        query_rest -= float((query[part].astype(float) ** 2).sum())
        if len(left) > k or bound > -np.inf:
            most = np.sqrt(np.maximum(rest, 0) * max(query_rest, 0)) + slack
            able = total + most >= max(bound, np.partition(total - most, -k)[-k] if len(left) > k else -np.inf)
            left, total, rest = left[able], total[able], rest[able]
    best = np.lexsort((ids[left], -total))[:k]
    return ids[left[best]], total[best]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    found = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(found, vectors, strict=True):
        row[: len(vector)] = vector
    return found


def _length_class(mass: Column) -> Column:
    """Classes of squared lengths, four to each doubling; a 64-bit vector's has at most some 600."""
    return F.floor(4 * F.log2(1 + mass)).cast("int")


def meeting_blocks(queries: dict[int, int], candidates: dict[int, int]) -> tuple[list[tuple[int, int, int, int]], list[tuple[int, int, int, int]]]:
    """For each class of queries, and of candidates: the class, its first block, how many it has, and how many blocks of the other side it meets.

    queries, candidates: rows in each class. Queries meet the candidates of their own class and above. Their blocks are
    numbered upwards and those of candidates downwards, so what a class meets are always the first blocks.
    """
    sides = {c: n // QUERY_BLOCK + 1 for c, n in queries.items()}, {c: n // CANDIDATE_BLOCK + 1 for c, n in candidates.items()}
    found = []
    for own, other, sign in ((*sides, 1), (*sides[::-1], -1)):
        first, rows = 0, []
        for c in sorted(own, key=lambda c: sign * c):
            rows.append((c, first, own[c], sum(n for x, n in other.items() if sign * x >= sign * c)))
            first += own[c]
        found.append(rows)
    return found[0], found[1]


def _searched(met: DataFrame, k: int) -> DataFrame:
    """`query_id`, `id`, `score`: the best candidates of each query within each block `q`, `c` of `met`."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        width = int(rows["vector"].map(len).max())
        asks = rows["asks"].to_numpy()
        ids, matrix = rows["id"].to_numpy(), _matrix(rows["vector"], width)
        own, columns = ids[~asks], np.ascontiguousarray(matrix[~asks].T)
        mass = (columns.astype(float) ** 2).sum(axis=0)
        found = []
        for query_id, query, bound in zip(ids[asks], matrix[asks], rows["bound"].to_numpy()[asks], strict=True):
            best, scores = best_in_block(query, columns, mass, own, np.flatnonzero(own != query_id), k, bound)
            found.append(pd.DataFrame({"query_id": query_id, "id": best, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")

    return met.groupBy("q", "c").applyInPandas(search, "query_id long, id long, score long")


def top_products(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The `k` candidates with the largest inner product for each query: `query_id`, `rank`, `id`, `score`.

    Both tables hold `id` and `vector` (whole numbers), as `quantised` makes them. A query's own id is no
    candidate for it, and rows without an id take no part. Ties go to the smaller id; rows that repeat both id and vector count once. A shorter vector
    counts as if zeros followed. Queries meet all candidates that can be among their best, in blocks of bounded size.
    """
    mass = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    queries, candidates = (
        x.filter("id IS NOT NULL").select("id", "vector").distinct().withColumn("mass", mass).withColumn("key", F.xxhash64("id", "vector")) for x in (queries, candidates)
    )
    place = F.struct("mass", "key")
    last = candidates.select(place.alias("place")).orderBy(F.desc("place")).limit(CANDIDATE_BLOCK).agg(F.min("place").alias("place")).first().place
    longest = F.lit(True) if last is None else place >= F.struct(F.lit(last.mass), F.lit(last.key))

    def dealt(rows: DataFrame, own: str, blocks: Column, other: str, others: Column, bound: Column) -> DataFrame:
        met = F.explode(F.sequence(F.lit(0).cast("long"), others.cast("long") - 1))
        return rows.filter(others > 0).select("id", "vector", bound.cast("double").alias("bound"), blocks.cast("long").alias(own), met.alias(other), F.lit(own == "q").alias("asks"))

    no_bound, query_blocks = F.lit(float("-inf")), F.lit(queries.count() // QUERY_BLOCK + 1)
    first = dealt(queries, "q", F.pmod("key", query_blocks), "c", F.lit(1), no_bound).unionByName(dealt(candidates.filter(longest), "c", F.lit(0), "q", query_blocks, no_bound))
    first = written(_searched(first, k))

    bounds = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("bound"))
    queries = queries.join(bounds, F.col("id") == F.col("query_id"), "left").withColumn("bound", F.coalesce("bound", no_bound))
    needed = F.when((F.col("bound") > 0) & (F.col("mass") > 0), F.col("bound") * F.col("bound") / F.col("mass") * (1 - 1e-9)).otherwise(0.0)
    queries = queries.withColumn("class", _length_class(needed))
    candidates = candidates.filter(~longest).withColumn("class", _length_class(F.col("mass")))
    sides = meeting_blocks(*({r["class"]: r["count"] for r in x.groupBy("class").count().collect()} for x in (queries, candidates)))
    placed = [x.join(F.broadcast(x.sparkSession.createDataFrame(side, "class int, first long, blocks long, met long")), "class") for x, side in zip((queries, candidates), sides, strict=True)]
    block = F.col("first") + F.pmod("key", "blocks")
    rest = dealt(placed[0], "q", block, "c", F.col("met"), F.col("bound")).unionByName(dealt(placed[1], "c", block, "q", F.col("met"), no_bound))

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = first.union(_searched(rest, k)).withColumn("rank", F.row_number().over(order))
    return found.filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
