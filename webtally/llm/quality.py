"""Text quality by a sparse ensemble of rules over statistics of a text.

Small boosted trees find where the statistics of good and bad texts part. Every path from a tree's root is
a rule, a conjunction of bounds. Logistic regression with a lasso penalty keeps the few rules that matter,
and they are compiled into one column expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add, and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.llm.learning import Sparse, fit_lasso, labelled_sample, sigmoid
from webtally.llm.words import word_hashes

STATISTICS = ["characters", "letters", "capitals", "digits", "marks", "symbols", "spaces", "lines", "word_length", "distinct_words", "repeated_symbols"]
#: A rule: for each bound the statistic, whether it must be above the bound (else at most), and the bound.
Rule = tuple[tuple[str, bool, float], ...]
_KINDS = {"capitals": range(65, 91), "small": [*range(97, 123), *range(128, 256)], "digits": range(48, 58), "marks": b".,;:'\"()-?", "symbols": b"!#$%&*+/<=>@[\\]^_`{|}~", "spaces": b" \t", "lines": b"\n"}


def text_statistics(text: str | None) -> list[float]:
    """STATISTICS of one text: shares of its bytes, but for the logarithm of their number, the mean word length and the share of distinct words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return [0.0] * len(STATISTICS)
    codes = np.frombuffer(data, np.uint8)
    counts = np.bincount(codes, minlength=256)
    share = {kind: counts[list(of)].sum() / len(data) for kind, of in _KINDS.items()}
    words = word_hashes(text)
    symbol = np.isin(codes, list(_KINDS["symbols"]))
    repeated = np.count_nonzero(symbol[1:] & (codes[1:] == codes[:-1])) / len(data)
    solid = len(data) * (1 - share["spaces"] - share["lines"])
    return [float(np.log10(len(data))), share["capitals"] + share["small"], share["capitals"], share["digits"], share["marks"], share["symbols"], share["spaces"], share["lines"], solid / max(len(words), 1), len(np.unique(words)) / max(len(words), 1), repeated]


def with_statistics(docs: DataFrame, text_col: str, kept: list[str]) -> DataFrame:
    """The columns `kept` of `docs` and a column for each of STATISTICS."""
    rows = docs.select(*kept, F.col(text_col).alias("_text"))
    schema = docs.select(*kept).schema
    for name in STATISTICS:
        schema = schema.add(name, "double")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([text_statistics(t.as_py()) for t in batch.column("_text")]).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, found.T)], [*kept, *STATISTICS])

    return rows.mapInArrow(read, schema)


def _grow(x: np.ndarray, rest: np.ndarray, rows: np.ndarray, path: Rule, depth: int, least: int, out: list[tuple[Rule, float]]) -> None:
    """Adds the leaves below `path` with their mean of `rest`, splitting where squared error falls most."""
    best = (1e-9, None)
    total = rest[rows].sum()
    for j in range(x.shape[1]) if depth else ():
        values = x[rows, j]
        for bound in np.unique(np.quantile(values, np.linspace(0.02, 0.98, 25))):
            above = values > bound
            n = int(above.sum())
            if least <= n <= len(values) - least:
                up = rest[rows][above].sum()
                gain = up**2 / n + (total - up) ** 2 / (len(values) - n) - total**2 / len(values)
                best = max(best, (gain, (j, float(bound))), key=lambda b: b[0])
    if best[1] is None:
        out.append((path, float(rest[rows].mean())))
        return
    j, bound = best[1]
    for up in (False, True):
        _grow(x, rest, rows[(x[rows, j] > bound) == up], (*path, (STATISTICS[j], up, bound)), depth - 1, least, out)


def holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    return np.all([(x[:, STATISTICS.index(name)] > bound) == up for name, up, bound in rule], axis=0)


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 12, depth: int = 3, lasso: float = 5e-4) -> tuple[list[tuple[Rule, float]], float]:
    """Weighted rules and an intercept. x: a row of STATISTICS per text; y: whether it is good."""
    margin, rules = np.zeros(len(y)), {}
    for _ in range(trees if len(np.unique(y)) > 1 else 0):
        leaves: list[tuple[Rule, float]] = []
        _grow(x, y - sigmoid(margin), np.arange(len(y)), (), depth, max(len(y) // 500, 5), leaves)
        for path, mean in leaves:
            if path:
                margin += 2 * mean * holds(path, x)
                rules.update({path[:i]: None for i in range(1, len(path) + 1)})
    held = np.array([holds(rule, x) for rule in rules]).reshape(len(rules), len(y))
    at, row = np.nonzero(held)
    weights, base = fit_lasso(Sparse(row, at, np.ones(len(at)), (len(y), len(rules))), y, lasso)
    return [(rule, float(w)) for rule, w in zip(rules, weights, strict=True) if w], base


def compiled(rules: list[tuple[Rule, float]], base: float) -> Column:
    """The probability that a text is good, from its columns of STATISTICS."""
    terms = [F.when(reduce(and_, [F.col(n) > b if up else F.col(n) <= b for n, up, b in rule]), w).otherwise(0.0) for rule, w in rules]
    return 1 / (1 + F.exp(-reduce(add, terms, F.lit(float(base)))))


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most: int = 20_000, least_score: float = 0.7) -> DataFrame:
    """One row per row of `docs`: `id_col`, `score` (0 to 1, higher is better) and `predicted` (1 from `least_score`).

    labels: `id_col` and `label_col` (1 good, 0 bad); at most `most` of them are learnt from. Rows without a
    label are left out there, and with no labels at all every score is 0.5. Scores depend on the text alone.
    Null texts count as empty, which have a score as well. Other columns are left out.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("double").alias("_good"))
    sample = with_statistics(labelled_sample(docs.select(id_col, text_col), known, id_col, most), text_col, ["_good"]).toPandas()
    rules, base = fit_rules(sample[STATISTICS].to_numpy(), sample["_good"].to_numpy())
    score = compiled(rules, base).alias("score")
    return with_statistics(docs, text_col, [id_col]).select(id_col, score).withColumn("predicted", (F.col("score") >= least_score).cast("int"))
