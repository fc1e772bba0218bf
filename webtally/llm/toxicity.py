"""Toxicity by a chain of linear classifiers, one for each category.

Each category's model sees a text's words and word beginnings, and how probable the chain has found the
categories before it. In training, those probabilities come from models that haven't seen the text
(out-of-fold), so later models learn how far earlier ones can be trusted on new texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.llm.learning import fit_ridge, labelled_sample, sigmoid
from webtally.llm.words import span_hashes

#: Bytes of the word beginnings that count as features beside whole words.
BEGINNINGS = (4, 5, 6)
_LETTER = np.isin(np.arange(256), [*range(97, 123), *range(128, 256)])
_SLICE = 1 << 20


def features(text: str | None) -> np.ndarray:
    """The distinct hashes of a text's words and of their beginnings; letters A-Z count as small."""
    data, found = (text or "").encode("utf-8", "surrogatepass").lower(), [np.empty(0, np.uint64)]
    at = 0
    while at < len(data):
        end = data.rfind(b" ", at, at + _SLICE) if len(data) - at > _SLICE else len(data)
        end = end if end > at else min(at + _SLICE, len(data))
        codes = np.frombuffer(data, np.uint8, end - at, at)
        edges = np.flatnonzero(np.diff(np.concatenate(([False], _LETTER[codes], [False])).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        longer = [ends - starts > size for size in BEGINNINGS]
        starts, ends = (np.concatenate(x) for x in ([starts, *(starts[w] for w in longer)], [ends, *(starts[w] + size for w, size in zip(longer, BEGINNINGS, strict=True))]))
        kind = np.concatenate([np.zeros(len(edges) // 2, np.uint64), *(np.ones(int(w.sum()), np.uint64) for w in longer)])
        found.append(span_hashes(codes, starts, ends) ^ kind if len(starts) else found[0])
        at = end
    return np.unique(np.concatenate(found))


def telling_features(sample: DataFrame, category: str, most: int) -> np.ndarray:
    """The `most` features whose share of texts differs most, for its chance deviation, between texts in `category` and others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inside = batch.column("category").to_numpy(zero_copy_only=False).astype(float)
            found = [features(t.as_py()) for t in batch.column("text")]
            distinct, at = np.unique(np.concatenate(found), return_inverse=True) if found else (np.empty(0, np.uint64), np.empty(0, int))
            owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_pydict({"feature": distinct.view(np.int64), "n": np.bincount(at, minlength=len(distinct)).astype(float), "inside": np.bincount(at, inside[owner], len(distinct))})

    rows = sample.select("text", F.col(category).alias("category"))
    total = rows.agg(F.count("*").alias("n"), F.sum("category").alias("inside")).first()
    if not total["inside"] or total["inside"] == total["n"]:
        return np.empty(0, np.uint64)
    rate = float(total["inside"]) / total["n"]
    apart = F.abs(F.col("inside") - rate * F.col("n")) / F.sqrt(F.col("n") * rate * (1 - rate))
    counts = rows.mapInArrow(count, "feature long, n double, inside double").groupBy("feature").agg(F.sum("n").alias("n"), F.sum("inside").alias("inside"))
    best = counts.filter("n >= 5").orderBy(F.desc(apart), "feature").limit(most).select("feature").toPandas()
    return best["feature"].to_numpy(np.int64).view(np.uint64)


@dataclass
class Chain:
    """Fitted models: for each category an intercept and weights of `features`, then of the earlier categories' probabilities."""

    categories: list[str]
    features: np.ndarray
    weights: list[np.ndarray]
    bases: list[float]

    def places(self, text: str | None) -> np.ndarray:
        """Which of the chain's features a text has."""
        own = features(text)
        at = np.minimum(np.searchsorted(self.features, own), len(self.features) - 1)
        return at[self.features[at] == own] if len(self.features) else np.empty(0, np.int64)

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        places = [self.places(t) for t in texts]
        row, at = np.repeat(np.arange(len(texts)), [len(p) for p in places]), np.concatenate([*places, np.empty(0, np.int64)])
        found = np.zeros((len(texts), len(self.categories)))
        for i, (weights, base) in enumerate(zip(self.weights, self.bases, strict=True)):
            found[:, i] = sigmoid(np.bincount(row, weights[at], len(texts)) + found[:, :i] @ weights[len(self.features) :] + base)
        return found


def fit_chain(sample: DataFrame, categories: list[str], most_features: int = 360, folds: int = 3, ridge: float = 1e-5) -> Chain:
    """Fits the chain on `sample` (`text` and a 0 or 1 column per category), which must be small: its features' places go to the driver."""
    chosen = np.unique(np.concatenate([telling_features(sample, c, most_features // len(categories)) for c in categories]))
    chain = Chain(categories, chosen, [], [])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([chain.places(t.as_py()) for t in batch.column("text")], pa.list_(pa.int64())), *(batch.column(c) for c in categories)], ["places", *categories])

    rows = sample.select("text", *(F.col(c).cast("double").alias(c) for c in categories)).mapInArrow(place, ", ".join(["places array<long>", *(f"`{c}` double" for c in categories)])).toPandas()
    n = len(rows)
    x, fold = np.zeros((n, len(chosen))), np.arange(n) % folds
    for row, places in zip(x, rows["places"], strict=True):
        row[places] = 1
    for category in categories:
        y, unseen = rows[category].to_numpy(), np.zeros(n)
        for i in range(folds):
            weights = fit_ridge(x[fold != i], y[fold != i], ridge)
            unseen[fold == i] = sigmoid(x[fold == i] @ weights[:-1] + weights[-1])
        *weights, base = fit_ridge(x, y, ridge)
        chain.weights.append(np.array(weights))
        chain.bases.append(base)
        x = np.column_stack([x, unseen])
    return chain


def toxicity_scores(docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id", text_col: str = "text", most: int = 12_000, carried: list[str] | None = None) -> DataFrame:
    """One row per row of `docs`: its columns `carried` (by default `id_col`) and the probability of each of `categories`, judged in that order.

    labels: `id_col` and a 0 or 1 column for each category; at most `most` rows are learnt from, and none in
    which a category is null. A category that no or every sampled label has gets that share everywhere.
    Null texts count as empty.
    """
    carried = carried or [id_col]
    known = labels.select(id_col, *categories).dropna(subset=categories)
    sample = labelled_sample(docs.select(id_col, F.col(text_col).alias("text")), known, id_col, most)
    chain = docs.sparkSession.sparkContext.broadcast(fit_chain(sample, categories))
    rows = docs.select(*carried, F.col(text_col).alias("_text"))
    schema = docs.select(*carried).schema
    for category in categories:
        schema = schema.add(category, "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = chain.value.probabilities(batch.column("_text").to_pylist())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), *map(pa.array, found.T)], [*carried, *categories])

    return rows.mapInArrow(score, schema)
