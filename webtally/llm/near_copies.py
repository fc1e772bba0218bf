"""Near-copies of documents: bottom-k sketches find candidates, full shingle sets confirm them.

A document is the set of its distinct word shingles, each hashed by one hash function. The smallest
hashes are its sketch: the same shingles tend to be smallest in similar documents. Runs of
neighbouring sketch values are the keys of inverted lists. If four fifths of a union of two sets are
shared, some run of three neighbours must be shared as well, unless the sketch is cut off before it
(for 48 values and a similarity of 0.8, in about 3 of 100 million pairs).

* Documents with equal sets form one class; only its smallest id goes on.
* Short lists give pairs. The sketch of each pair's union estimates its similarity, and pairs near or
  above the threshold are confirmed on their full sets.
* Long lists, as of large groups of copies or a passage that many documents quote, never become
  pairs. Their members' full sets meet in blocks of bounded size, which return no more links than
  they have members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.llm.components import components
from webtally.llm.scratch import stored
from webtally.llm.words import mixed, shingles

RUN = 3
#: Longest list whose pairs are written out.
SHORT_LIST = 32
#: Most members, and most shingles of all members, of one side of a block.
BLOCK_MEMBERS, BLOCK_SHINGLES = 2000, 4_000_000


def _sketches(docs: DataFrame, words: int, k: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), words) for t in batch.column("text")]
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"),
                "n": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                "sketch": pa.array([s[:k].view(np.int64) for s in sets], pa.list_(pa.int64())),
            })

    return docs.mapInArrow(read, "id long, n long, digest binary, sketch array<long>")


def _runs(sketch: Column, n: Column, length: int) -> Column:
    """Keys of the runs of neighbouring sketch values, each with the value that it begins with."""
    last = F.greatest(F.size(sketch) - length + 1, F.lit(1))
    return F.transform(
        F.sequence(F.lit(1), last),
        lambda i: F.struct(F.xxhash64(F.slice(sketch, i, length)).alias("key"), F.element_at(sketch, i).alias("low")),
    )


def _full_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "shingles": [shingles(t, words).tobytes() for t in batch["text"]]})

    return docs.join(ids, "id", "left_semi").dropDuplicates(["id"]).mapInPandas(read, "id long, shingles binary")


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a))


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = _shared(a, b)
    return 100 * both >= percent * (len(a) + len(b) - both)


def _in_common(rows: list[np.ndarray]) -> np.ndarray:
    """How many values each two of `rows` share; each row has a value once."""
    values = np.concatenate(rows)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    distinct, at, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count > 1
    column = np.cumsum(shared) - 1
    total = np.zeros((len(rows), len(rows)), np.float32)
    held = shared[at]
    owner, at = owner[held], column[at[held]]
    order = np.argsort(at, kind="stable")
    owner, at = owner[order], at[order]
    for start in range(0, int(shared.sum()), 2048):
        low, high = np.searchsorted(at, [start, start + 2048])
        part = np.zeros((len(rows), 2048), np.float32)
        part[owner[low:high], at[low:high] - start] = 1
        total += part @ part.T
    return total


def _links_in_block(sets: list[np.ndarray], side: np.ndarray, low: int, k: int, percent: int) -> list[tuple[int, int]]:
    """Links that join up all alike members of one block of a long list, as positions in `sets`.

    side: which of the block's two halves a member is from; where there are two, only pairs across count.
    low: the value with which the list's run begins. A pair that shares an earlier run is left to that list.
    """
    n = np.array([len(s) for s in sets])
    sketches = [s[:k] for s in sets]
    earlier = []
    for s in sketches:
        runs = np.zeros(max(len(s) - RUN + 1, 0), np.uint64)
        for i in range(RUN if len(runs) else 0):
            runs = mixed(runs + s[i : i + len(runs)])
        earlier.append(runs[s[: len(runs)].view(np.int64) < low])
    least = np.minimum(np.minimum.outer(n, n), k)
    wanted = (5 * _in_common(sketches) >= 2 * least) & (_in_common(earlier) == 0)
    wanted &= 100 * np.minimum.outer(n, n) >= percent * np.maximum.outer(n, n)
    if side.any() and not side.all():
        wanted &= side[:, None] != side[None, :]
    group = list(range(len(sets)))

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    links = []
    for i, j in zip(*np.nonzero(np.triu(wanted, 1)), strict=True):
        a, b = root(i), root(j)
        if a != b and _alike(sets[i], sets[j], percent):
            group[b] = a
            links.append((i, j))
    return links


def _long_list_links(members: DataFrame, sets: DataFrame, k: int, percent: int) -> DataFrame:
    """Links among the members (`key`, `low`, `id`, `blocks`) of each long list."""
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    spread = members.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    spread = spread.select("key", "low", "id", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), (F.col("block") > F.col("other")).cast("int").alias("side"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["id"].to_numpy()
        found = _links_in_block([np.frombuffer(s, np.uint64) for s in rows["shingles"]], rows["side"].to_numpy(), int(rows["low"].iloc[0]), k, percent)
        return pd.DataFrame({"a": [ids[i] for i, _ in found], "b": [ids[j] for _, j in found]}, dtype="int64")

    return spread.join(sets, "id").groupBy("key", "i", "j").applyInPandas(link, "a long, b long")


def _short_list_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Each pair (`a` < `b`) that meets in a short list and is near enough in size."""
    lists = members.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("id", "n"))).alias("m"))
    pairs = F.flatten(F.transform("m", lambda x, i: F.transform(F.slice("m", i + 2, SHORT_LIST), lambda y: F.struct(x.id.alias("a"), y.id.alias("b"), x.n.alias("na"), y.n.alias("nb")))))
    near = F.filter(pairs, lambda p: 100 * F.least(p.na, p.nb) >= percent * F.greatest(p.na, p.nb))
    return lists.select(F.explode(near).alias("p")).select("p.*").distinct()


def _likely(pairs: DataFrame, sketches: DataFrame, k: int) -> DataFrame:
    """Pairs whose union's sketch is at least two fifths shared, almost seven deviations below a similarity of 0.8."""
    sides = [sketches.select(F.col("id").alias(x), F.col("sketch").alias(f"s{x}")) for x in "ab"]
    union = F.slice(F.array_sort(F.array_union("sa", "sb")), 1, k)
    shared = F.size(F.array_intersect(union, F.array_intersect("sa", "sb")))
    return pairs.join(sides[0], "a").join(sides[1], "b").filter(5 * shared >= 2 * F.size(union)).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    sides = [sets.select(F.col("id").alias(x), F.col("shingles").alias(f"s{x}")) for x in "ab"]

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.loc[[_alike(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent) for x, y in zip(batch["sa"], batch["sb"], strict=True)], ["a", "b"]]

    return pairs.join(sides[0], "a").join(sides[1], "b").mapInPandas(confirm, "a long, b long")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80, k: int = 48) -> DataFrame:
    """One row per document: `id_col`, `n_shingles`, `component_id`, `kept`.

    Two documents are linked if they share at least `percent` of the union of their shingle sets.
    component_id: the smallest id that links lead to, the document's own included; kept: whether that
    is its own. Texts with fewer than `words` words are one shingle. Null and empty texts have none and
    are linked with nothing. A row without an id is kept and in no component. Rows that repeat an id
    with one text are copies of one document; each gets a row. Other columns are left out.
    `percent` may be 75 or more: below that, candidates could be missed.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must be from 75 to 100")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(_sketches(texts, words, k))
    classes = sketches.filter("n > 0 AND id IS NOT NULL").groupBy("digest").agg(F.min("id").alias("first"))
    firsts = stored(sketches.join(classes.select("digest", F.col("first").alias("id")), ["digest", "id"], "left_semi").dropDuplicates(["digest", "id"]).select("id", "n", "sketch"))

    runs = _runs(F.col("sketch"), F.col("n"), RUN)
    short = F.when(F.col("n") <= 5, _runs(F.col("sketch"), F.col("n"), RUN - 1)).otherwise(F.array())
    keys = firsts.select("id", "n", F.explode(F.concat(runs, short)).alias("run")).select("id", "n", "run.*")
    sizes = keys.groupBy("key").agg(F.count("*").alias("members"), F.sum("n").alias("total")).filter("members > 1")
    lists = stored(keys.join(sizes, "key"))
    blocks = F.greatest(F.ceil(F.col("members") / BLOCK_MEMBERS), F.ceil(F.col("total") / BLOCK_SHINGLES))
    long_lists = lists.filter(F.col("members") > SHORT_LIST).select("key", "low", "id", blocks.alias("blocks"))
    pairs = stored(_likely(_short_list_pairs(lists.filter(F.col("members") <= SHORT_LIST), percent), firsts, k))

    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).union(long_lists.select("id")).distinct()
    sets = stored(_full_sets(texts, wanted, words))
    links = _confirmed(pairs, sets, percent).union(_long_list_links(long_lists, sets, k, percent))
    lowest = components(links).withColumnRenamed("id", "first")

    of_class = classes.join(lowest, "first", "left").select("digest", F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (
        sketches.select("id", "n", "digest")
        .join(of_class, "digest", "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
    )
