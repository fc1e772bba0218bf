"""Exact ranked search for words, with signatures that rule out most documents.

A document's signature is a Bloom filter of its terms. The signatures of documents of about one size are stored
by bit position, so that one slice tells which of them have a bit. The slices of a term's bits, joined
by AND, tell where it may occur, and never miss a place. How often it may occur is told in the same way,
as a term that occurs l times is entered for each level up to l. Weighted and added up, such slices bound every
document's score from above. Those that can't reach the best scores found so far are left out; all others are
scored on their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from webtally.llm.scratch import written
from webtally.llm.words import mixed, slices, span_hashes

#: Letters and digits of ASCII, and all bytes of other characters.
_TERM = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
#: Numbers of occurrences that are told apart.
LEVELS = np.array([1, 2, 3, 4, 6, 8, 12, *(1 << i for i in range(4, 32))])
#: Bits that a term sets, and bits of a signature for each term.
HASHES, BITS_A_TERM = 8, 16
#: Bytes of text hashed at a time; documents in a shard at most, and bits of all its signatures.
_STRETCH, SHARD, SHARD_BITS = 1 << 20, 512, 1 << 22
#: Terms of the queries that are searched for together, but for the last query's.
TERMS_TOGETHER = 8192
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SHARDS = "digests binary, copies array<long>, lengths array<long>, positions long, slices binary, terms array<long>, documents array<long>"


def _stretches(texts: list[str]) -> Iterator[list[tuple[int, bytes]]]:
    held, size = [], 0
    for i, text in enumerate(texts):
        for part in slices(text.encode("utf-8", "surrogatepass").lower()):
            held.append((i, part))
            size += len(part)
            if size >= _STRETCH:
                yield held
                held, size = [], 0
    if held:
        yield held


def term_counts(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text, the hashes of its distinct terms and how often each occurs. A-Z count as small letters."""
    found, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for held in _stretches(texts):
        codes = np.frombuffer(b"\0".join(part for _, part in held), np.uint8)
        inside = np.concatenate(([False], _TERM[codes], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        found.append(span_hashes(codes, edges[::2], edges[1::2]))
        bounds = np.cumsum([len(part) + 1 for _, part in held])
        owners.append(np.array([i for i, _ in held])[np.searchsorted(bounds, edges[::2], "right")])
    hashes, owner = np.concatenate(found), np.concatenate(owners)
    ends = np.searchsorted(owner, np.arange(len(texts) + 1))
    return [np.unique(hashes[a:b], return_counts=True) for a, b in zip(ends, ends[1:], strict=False)]


def _positions(terms: np.ndarray, level: np.ndarray | int, size: int) -> np.ndarray:
    """The bits, a column each, that `terms` set for a level in signatures of `size` bits (a power of 2)."""
    own = mixed(terms + np.asarray(level, np.uint64) * _STEP)
    return (mixed(own[:, None] + np.arange(HASHES, dtype=np.uint64) * _STEP) & np.uint64(size - 1)).astype(np.int64)


def _shards(digests: np.ndarray, copies: np.ndarray, counts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[dict]:
    """Documents of about one size together, with their sliced signatures."""
    entries = np.array([int(np.searchsorted(LEVELS, times, "right").sum()) for _, times in counts])
    sizes = 1 << np.ceil(np.log2(np.maximum(BITS_A_TERM * entries, 64))).astype(np.int64)
    for size in np.unique(sizes[entries > 0]):
        same = np.flatnonzero((sizes == size) & (entries > 0))
        most = int(min(SHARD, max(SHARD_BITS // size, 1)))
        for members in (same[i : i + most] for i in range(0, len(same), most)):
            bits = np.zeros((size, len(members)), bool)
            for column, i in enumerate(members):
                terms, times = counts[i]
                levels = np.searchsorted(LEVELS, times, "right")
                level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
                bits[_positions(np.repeat(terms, levels), LEVELS[level], size).ravel(), column] = True
            yield {"digests": digests[members].tobytes(), "copies": copies[members], "lengths": [int(counts[i][1].sum()) for i in members], "positions": int(size), "slices": np.packbits(bits, axis=1).tobytes()}


def signatures(docs: DataFrame) -> DataFrame:
    """Shards of sliced signatures of `docs` (`digest`, `text`), and in how many documents each term occurs."""
    spec = pa.schema([(n, {"binary": pa.binary(), "long": pa.int64()}.get(k, pa.list_(pa.int64()))) for n, k in (f.split() for f in _SHARDS.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 4 * SHARD) for b in batches for i in range(0, b.num_rows, 4 * SHARD)):
            digests = np.frombuffer(b"".join(batch.column("digest").to_pylist()), "V16")
            _, first, copies = np.unique(digests.view("S16"), return_index=True, return_counts=True)  # equal texts are read once
            counts = term_counts(batch.column("text").take(pa.array(first)).to_pylist())
            terms, owner = np.concatenate([t for t, _ in counts]), np.repeat(copies, [len(t) for t, _ in counts])
            distinct, at = np.unique(terms, return_inverse=True)
            documents = np.bincount(at, owner, len(distinct)).astype(np.int64)
            yield pa.RecordBatch.from_pylist([{"terms": distinct.view(np.int64), "documents": documents}], spec)
            for shard in _shards(digests[first], copies, counts):
                yield pa.RecordBatch.from_pylist([shard], spec)

    return docs.mapInArrow(read, _SHARDS)


def saturation(times: np.ndarray | int, length: np.ndarray, documents: int, occurrences: int) -> np.ndarray:
    """How much a term that occurs `times` times adds to the score of a document with `length` terms, before its weight."""
    long = 100 - 75 + 75 * length * documents // occurrences
    return 1_000_000_000 * times // (1000 * times + 8 * long)


@dataclass
class Asked:
    """Queries that are searched for together. An entry is a term of a query; entries lie query by query, from `starts`."""

    queries: np.ndarray
    least: np.ndarray
    starts: np.ndarray
    entry: np.ndarray
    times: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, rows: list[Row]) -> Asked:
        entries = [e for row in rows for e in row["terms"]]
        terms, first, entry = np.unique(np.array([e["term"] for e in entries], np.int64).view(np.uint64), return_index=True, return_inverse=True)
        sizes = [len(row["terms"]) for row in rows]
        return cls(
            np.array([row["query"] for row in rows]), np.array([row["least"] for row in rows]), np.cumsum(sizes) - sizes,
            entry, np.array([e["times"] for e in entries]), terms, np.array([e["weight"] for e in entries])[first],
        )

    def bounds(self, shard: dict, documents: int, occurrences: int) -> np.ndarray:
        """For each query (row) and each document of a shard, a score that it can't exceed."""
        lengths, size = np.array(shard["lengths"]), shard["positions"]
        planes = np.frombuffer(shard["slices"], np.uint8).reshape(size, -1)
        most = np.zeros((len(self.terms), len(lengths)), np.int64)
        able, held = np.arange(len(self.terms)), np.uint8(255)
        for level, upto in zip(LEVELS[:-1], LEVELS[1:] - 1, strict=True):
            held = np.bitwise_and.reduce(planes[_positions(self.terms[able], level, size)], axis=1) & held
            some = held.any(axis=1)
            able, held = able[some], held[some]
            if not len(able):
                break
            score = self.weights[able][:, None] * saturation(upto, lengths, documents, occurrences)
            most[able] = np.where(np.unpackbits(held, axis=1, count=len(lengths)).view(bool), score, most[able])
        return np.add.reduceat(most[self.entry] * self.times[:, None], self.starts, axis=0)


def _together(queries: DataFrame) -> Iterator[Asked]:
    """The queries, read a few at a time: the driver and the tasks hold no more of them than TERMS_TOGETHER and one query's terms."""
    rows, size = [], 0
    for row in queries.toLocalIterator():
        rows.append(row)
        size += len(row["terms"])
        if size >= TERMS_TOGETHER:
            yield Asked.of(rows)
            rows, size = [], 0
    if rows:
        yield Asked.of(rows)


_FOUND = "query long, digest binary, copies long"


def _likeliest(index: DataFrame, asked: Asked, k: int, documents: int, occurrences: int) -> DataFrame:
    """The `k` documents with the highest bounds for each query, in each task."""
    sent = index.sparkSession.sparkContext.broadcast(asked)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(sent.value.queries)
        best, digests, copies = np.zeros((n, 0), np.int64), np.zeros((n, 0), "V16"), np.zeros((n, 0), np.int64)
        for shard in (s for b in batches for i in range(b.num_rows) for s in b.slice(i, 1).to_pylist()):
            bounds = sent.value.bounds(shard, documents, occurrences)
            row = lambda values, shape=bounds.shape: np.broadcast_to(values, shape)
            best, digests, copies = (np.concatenate(x, axis=1) for x in ((best, bounds), (digests, row(np.frombuffer(shard["digests"], "V16"))), (copies, row(np.array(shard["copies"])))))
            top = np.argsort(-best, axis=1, kind="stable")[:, :k]
            best, digests, copies = (np.take_along_axis(x, top, axis=1) for x in (best, digests, copies))
        at, column = np.nonzero(best)
        yield pa.RecordBatch.from_arrays([pa.array(sent.value.queries[at], pa.int64()), pa.array([d.tobytes() for d in digests[at, column]], pa.binary()), pa.array(copies[at, column], pa.int64())], ["query", "digest", "copies"])

    return index.mapInArrow(search, _FOUND)


def _not_excluded(index: DataFrame, asked: Asked, documents: int, occurrences: int) -> DataFrame:
    """All documents whose bound for a query is above 0 and not below the query's `least` score."""
    sent = index.sparkSession.sparkContext.broadcast(asked)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (s for b in batches for i in range(b.num_rows) for s in b.slice(i, 1).to_pylist()):
            bounds = sent.value.bounds(shard, documents, occurrences)
            at, column = np.nonzero(bounds >= np.maximum(sent.value.least, 1)[:, None])
            digests = np.frombuffer(shard["digests"], "V16")
            yield pa.RecordBatch.from_arrays([pa.array(sent.value.queries[at], pa.int64()), pa.array([d.tobytes() for d in digests[column]], pa.binary()), pa.array(np.array(shard["copies"])[column], pa.int64())], ["query", "digest", "copies"])

    return index.mapInArrow(search, _FOUND)


def _scored(pairs: DataFrame, docs: DataFrame, queries: DataFrame, documents: int, occurrences: int) -> DataFrame:
    """`pairs` (`query`, `digest`, `copies`) with the exact `score` of each, where it is above 0."""
    pairs = written(pairs.groupBy("query", "digest").agg(F.sum("copies").alias("copies")))
    texts = docs.join(pairs.select("digest").distinct(), "digest", "left_semi").groupBy("digest").agg(F.first("text").alias("text"))
    rows = pairs.join(texts, "digest").join(queries.select("query", "terms"), "query")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            found = []
            for (terms, times), asked in zip(term_counts(batch.column("text").to_pylist()), batch.column("terms"), strict=True):
                wanted, entry_times, weights = (np.asarray(asked.values.field(n)) for n in ("term", "times", "weight"))
                at = np.minimum(np.searchsorted(terms, wanted.view(np.uint64)), max(len(terms) - 1, 0))
                here = terms[at] == wanted.view(np.uint64) if len(terms) else np.zeros(len(wanted), bool)
                found.append(int((weights[here] * entry_times[here] * saturation(times[at[here]], times.sum(), documents, occurrences)).sum()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("query", "digest", "copies")), pa.array(found, pa.int64())], ["query", "digest", "copies", "score"])

    return rows.select("query", "digest", "copies", "text", "terms").mapInArrow(score, f"{_FOUND}, score long").filter("score > 0")


def weighted_queries(items: DataFrame, index: DataFrame, documents: int) -> DataFrame:
    """`query`, `item`, `terms`: for each of `items` (`item`, `text`) its terms that any document has, with `times` and `weight`."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = term_counts(batch.column("text").to_pylist())
            ends = np.cumsum([0, *(len(t) for t, _ in counts)])
            terms, times = (np.concatenate([np.empty(0, np.int64), *x]) for x in ([t.view(np.int64) for t, _ in counts], [n for _, n in counts]))
            yield pa.RecordBatch.from_arrays([batch.column("item"), *(pa.ListArray.from_arrays(ends, x) for x in (terms, times))], ["item", "terms", "times"])

    asked = written(items.mapInArrow(read, "item long, terms array<long>, times array<long>").withColumn("query", F.monotonically_increasing_id()))
    entries = asked.select("query", "item", F.inline(F.arrays_zip("terms", "times"))).withColumnRenamed("terms", "term")
    everywhere = index.select(F.inline(F.arrays_zip("terms", "documents"))).withColumnRenamed("terms", "term")
    held = everywhere.join(entries.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("documents").alias("documents"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("documents") + 1)))
    return entries.join(held, "term").groupBy("query", "item").agg(F.collect_list(F.struct("term", "times", weight.alias("weight"))).alias("terms"))


def ranked(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The `k` documents that score highest for each item: `item_col`, `rank` (from 1), `id_col`, `score`.

    Terms are runs of letters and digits. A term counts the more, the fewer documents have it; the more often it
    occurs in a document, but ever less so; and the shorter the document is. Scores are whole numbers above 0, and of
    equal ones the smaller id comes first. Null and empty texts have no terms: such documents count for nothing and are
    never found, such items find nothing. Each row of `docs` is a document, so repeated rows take a rank each. Rows that
    repeat an item with one text count once; with different texts, each is ranked for itself. Other columns are left out.
    """
    docs = docs.filter(F.col(text_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.unhex(F.md5(text_col)).alias("digest"), F.col(text_col).alias("text"))
    index = written(signatures(docs.select("digest", "text")))
    shards = index.filter("digests IS NOT NULL")
    totals = shards.select(F.inline(F.arrays_zip("copies", "lengths"))).agg(F.sum("copies").alias("documents"), F.sum(F.col("copies") * F.col("lengths")).alias("occurrences")).first()
    documents, occurrences = totals["documents"] or 0, totals["occurrences"] or 0
    items = items.filter(F.col(item_text_col).isNotNull()).select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).distinct()
    queries = written(weighted_queries(items, index, documents).withColumn("least", F.lit(0).cast("long")))

    def searched(asked: DataFrame, search: object) -> DataFrame:
        nothing = docs.sparkSession.createDataFrame([], _FOUND)
        return reduce(DataFrame.union, [search(block) for block in _together(asked)], nothing)

    # the score that `k` documents reach at least
    first = _scored(searched(queries, lambda block: _likeliest(shards, block, k, documents, occurrences)), docs.select("digest", "text"), queries, documents, occurrences)
    upto = F.sum("copies").over(Window.partitionBy("query").orderBy(F.desc("score")))
    reached = first.withColumn("upto", upto).filter(F.col("upto") >= k).groupBy("query").agg(F.max("score").alias("least"))
    bounded = written(queries.drop("least").join(reached, "query", "left").fillna(0, ["least"]))

    found = written(_scored(searched(bounded, lambda block: _not_excluded(shards, block, documents, occurrences)), docs.select("digest", "text"), queries, documents, occurrences))
    # of equal texts, only the first `k` can be among the best
    place = F.row_number().over(Window.partitionBy("digest").orderBy("id"))
    ids = docs.select("id", "digest").join(found.select("digest").distinct(), "digest", "left_semi").withColumn("place", place).filter(F.col("place") <= k)
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id")).alias("rank")
    rows = found.join(ids, "digest").select("query", "id", "score", best).filter(F.col("rank") <= k)
    return rows.join(queries.select("query", "item"), "query").select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
