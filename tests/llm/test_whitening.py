"""Whitening against numpy, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from webtally.llm.whitening import cross_products, fit_whitening

VECTORS = "vec_id long, embedding array<double>, id string, vector string"  # the last two clash with names that operators use


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "x") for i, v in vectors], VECTORS)


def test_bit_planes_give_exact_products():
    pick = np.random.default_rng(1)
    rows = pick.integers(-(2**45), 2**45, (71, 4))
    rows[:, 1], rows[:, 2] = pick.integers(-3, 9, 71), 5
    assert (cross_products(rows) == rows.astype(object).T @ rows.astype(object)).all()
    assert cross_products(rows[:1])[2, 2] == 25


def test_whitened_vectors_equal_numpy(spark):
    pick = np.random.default_rng(2)
    vectors = (pick.normal(size=(400, 20)) @ pick.normal(size=(20, 20)) + 30).tolist()
    rows = [*enumerate(vectors), *((500 + i, vectors[3]) for i in range(50)), (600, None), (601, [None] * 20), (602, [float("nan")] * 20), (None, vectors[4])]
    df = table(spark, rows)
    fit = fit_whitening(df, "vec_id", "embedding")
    found = {r.vec_id: r for r in fit.apply(df, "vec_id", "embedding").collect()}
    assert found.keys() == {*range(400), *range(500, 550), None}
    x = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000  # repeated vectors count once
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov((x - 1_000_000).T.astype(float), bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    wanted = (x - sums / n) @ directions[:, :16] / np.sqrt(values[:16])
    white = np.array([found[i].whitened for i in range(n)])
    assert np.abs(np.abs(white) - np.abs(wanted)).max() < 1e-6
    assert np.abs(np.cov(white.T, bias=True) - np.eye(16)).max() < 1e-8 and fit.identity_error < 1e-8
    assert fit.n == n and fit.explained == pytest.approx(values[:16] / values.sum())
    assert [found[i].deviation for i in range(n)] == [int(((n * row - sums) ** 2).sum()) for row in x]
    assert found[None].deviation == found[4].deviation and found[501].whitened == found[3].whitened


def test_vectors_without_variance_have_no_components(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [3.0]), (2, [3.0, 0.0])]):
        df = table(spark, rows)
        fit = fit_whitening(df, "vec_id", "embedding")
        assert len(fit.explained) == 0
        assert [(r.deviation, r.whitened) for r in fit.apply(df, "vec_id", "embedding").collect()] == [(0, [])] * sum(v is not None for _, v in rows)


def test_deviations_beyond_64_bits_are_null(spark):
    df = table(spark, [(1, [1e30, 1.0]), (2, [-1e30, 1.0]), (3, [0.0, 1.0])])
    found = fit_whitening(df, "vec_id", "embedding").apply(df, "vec_id", "embedding").collect()
    assert {r.vec_id: r.deviation for r in found} == {1: None, 2: None, 3: 0}
