"""Whitening of embeddings: their leading directions, uncorrelated and each of variance 1.

The covariance comes from exact whole-number cross-products. A task packs each bit of a dimension's shifted
values, over all rows of a batch, into machine words. The bits that two such planes have in common, counted and
weighted by the planes' places, add up to the product of their dimensions. One dimension more, always 1, gives
the sums and the number of vectors in the same way. So products, however large the mean, lose nothing
before the mean is taken off, and only their table (dimensions by dimensions) reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.llm.scratch import written
from webtally.llm.top_products import quantised

#: Scaled components beyond this count as this; up to it, doubles hold every whole number.
LARGEST = 1 << 52


def cross_products(rows: np.ndarray) -> np.ndarray:
    """The exact products of each two columns of `rows` (whole numbers), as Python's unbounded numbers."""
    low = rows.min(axis=0)
    shifted = (rows - low).T
    bits = np.array([max(int(top).bit_length(), 1) for top in shifted.max(axis=1)])
    starts = np.cumsum(bits) - bits
    place = np.arange(bits.sum()) - np.repeat(starts, bits)
    planes = np.packbits(shifted[np.repeat(np.arange(len(bits)), bits)] >> place[:, None] & 1, axis=1)
    words = np.pad(planes, ((0, 0), (0, -planes.shape[1] % 8))).view(np.uint64)
    common = np.zeros((len(words), len(words)), np.int64)
    for i, plane in enumerate(words):
        common[i, i:] = common[i:, i] = np.bitwise_count(words[i:] & plane).sum(axis=1, dtype=np.int64)
    weight = np.array([1 << int(p) for p in place], object)
    found = np.add.reduceat(np.add.reduceat(common * weight[:, None], starts, axis=0) * weight, starts, axis=1)
    low, sums = low.astype(object), shifted.sum(axis=1, dtype=np.int64).astype(object)
    return found + np.outer(low, sums) + np.outer(sums, low) + len(rows) * np.outer(low, low)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def product_table(vectors: DataFrame, width: int) -> np.ndarray:
    """The cross-products over all rows of `vector` (`width` whole numbers); the last row and column hold the sums and the number of rows."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(0), width)
                total += cross_products(np.column_stack([rows, np.ones(len(rows), np.int64)]))
        i, j = np.triu_indices(width + 1)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(map(str, total[i, j]), pa.string())], ["i", "j", "product"])

    parts = vectors.select("vector").mapInArrow(add_up, "i long, j long, product string")
    found = np.zeros((width + 1, width + 1), object)
    for i, j, product in parts.groupBy("i", "j").agg(F.sum(F.col("product").cast("decimal(38,0)"))).collect():
        found[i, j] = found[j, i] = int(product)
    return found


@dataclass
class Whitening:
    """A fitted whitening: for each component its direction (a column), scaled to variance 1, and its share of all variance."""

    scale: int
    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    #: The largest entry by which the covariance of the whitened vectors differs from the identity.
    identity_error: float

    @classmethod
    def of_products(cls, products: np.ndarray, scale: int, components: int) -> Whitening:
        n, sums, width = int(products[-1, -1]), products[:-1, -1], len(products) - 1
        centred = n * products[:-1, :-1] - np.outer(sums, sums)
        covariance = (centred / max(n, 1) ** 2).astype(float)
        values, vectors = np.linalg.eigh(covariance) if width else (np.zeros(0), np.zeros((0, 0)))
        told = np.flatnonzero(values > 1e-12 * values.max(initial=0))[::-1][:components]
        vectors = vectors[:, told] * np.where(np.take_along_axis(vectors, np.abs(vectors).argmax(axis=0)[None], 0)[0] < 0, -1, 1)[told] if width else vectors
        directions = vectors / np.sqrt(values[told])
        error = np.abs(directions.T @ covariance @ directions - np.eye(len(told))).max(initial=0)
        return cls(scale, n, sums, directions, values[told] / max(np.trace(covariance), 1e-300), float(error))

    def apply(self, vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
        """`id_col`, `deviation` and `whitened` (a number per component) for each of `vectors` that has only finite components.

        deviation: the sum of (n * x - S)**2 over the dimensions, where x is a scaled component and S its sum over the
        n vectors of the fit; null where it doesn't fit 64 bits. A shorter vector counts as if zeros
        followed; of a longer one, the surplus is left out.
        """
        n, width = self.n, len(self.sums)
        near = np.array([round(s / n) for s in self.sums], np.int64) if n else np.zeros(width, np.int64)
        rest = np.array([s - n * int(c) for s, c in zip(self.sums, near, strict=True)], np.int64)
        directions = self.directions

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                away = _matrix(batch.column(1), width) - near
                centred = away - rest / max(n, 1)
                fits = ((n * centred) ** 2).sum(axis=1) < 1.001 * 2**63
                exact = ((n * np.where(fits[:, None], away, 0) - rest) ** 2).astype(np.uint64).sum(axis=1)
                fits &= exact < 2**63
                found = pa.ListArray.from_arrays(np.arange(len(away) + 1) * directions.shape[1], (centred @ directions).ravel())
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.where(fits, exact, 0).astype(np.int64), mask=~fits), found], ["id", "deviation", "whitened"])

        rows = _of_width(quantised(vectors, id_col, vector_col, self.scale), width)
        return rows.mapInArrow(project, "id long, deviation long, whitened array<double>").withColumnRenamed("id", id_col)


def _of_width(rows: DataFrame, width: int) -> DataFrame:
    bounded = F.transform("vector", lambda x: F.greatest(F.least(x, F.lit(LARGEST)), F.lit(-LARGEST)))
    return rows.select("id", F.slice(F.concat(bounded, F.array_repeat(F.lit(0).cast("long"), width)), 1, width).alias("vector"))


def fit_whitening(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 64, components: int = 16) -> Whitening:
    """Fits the first `components` principal components of `vectors`, whose components c count as floor(scale * c).

    Vectors that are null or hold a null, NaN or infinite component take no part, and equal ones count once. Directions
    without variance are no components, so equal vectors, a single one or none have no components at all.
    """
    rows = quantised(vectors, id_col, vector_col, scale)
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    # only the products of distinct vectors are read on; the written table spares a second shuffle if a task is repeated
    distinct = written(_of_width(rows, width).select("vector").distinct())
    return Whitening.of_products(product_table(distinct, width), scale, components)
