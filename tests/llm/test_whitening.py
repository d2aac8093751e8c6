"""Whitening against exact sums and a dense eigensolver."""

from __future__ import annotations

import numpy as np
import pytest

from monsoon.llm import feast, whitening

KIND = "vec_id bigint, embedding array<float>, whitened string"


@pytest.mark.parametrize("spectrum", [[9, 5, 5, 1], [1e6, 3, 2, 1e-3, 0, 0], [2] * 9, [0, 0], np.linspace(1, 2, 40)])
def test_components_match_a_dense_solver(spectrum):
    rng = np.random.default_rng(5)
    turn, _ = np.linalg.qr(rng.standard_normal((len(spectrum), len(spectrum))))
    matrix = turn * np.array(spectrum, dtype=float) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = feast.leading_eigenpairs(matrix, 3)
    expected = np.sort(np.linalg.eigvalsh(matrix))[::-1][:3]
    count = int((np.sort(spectrum)[::-1][:3] > 1e-9).sum())
    assert len(values) == count and np.allclose(values, expected[:count], rtol=1e-10, atol=1e-9 * max(spectrum))
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-10 * max(max(spectrum), 1))
    assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)


def test_whitened_rows(spark):
    rng = np.random.default_rng(2)
    good = (rng.standard_normal((300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).astype(np.float32)
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0]]
    rows = [(i, v.tolist(), "old") for i, v in enumerate(good)] + [(1000 + i, v, "old") for i, v in enumerate(odd)] + [(0, good[0].tolist(), "old")]
    table = spark.createDataFrame(rows, KIND)
    model = whitening.fit_whitening(table, 4)
    got = whitening.whiten(table, model).collect()
    steps = np.floor(np.vstack([good, good[:1]]).astype(float) * 1024).astype(np.int64) + 100_000
    assert model.n == len(steps) == len(got) and model.sums.tolist() == steps.sum(axis=0).tolist()
    far = {i: sum((int(x) * len(steps) - int(s)) ** 2 for x, s in zip(row, steps.sum(axis=0), strict=True)) for i, row in enumerate(steps[:-1])}
    assert all(r["deviation"] == far[r["vec_id"]] for r in got)
    whitened = np.array([r["whitened"] for r in got])
    assert np.abs(np.cov(whitened.T, bias=True) - np.eye(4)).max() < 1e-9 and model.identity_error < 1e-9
    assert np.allclose(model.explained, np.sort(np.linalg.eigvalsh(np.cov(steps.T, bias=True)))[::-1][:4] / np.trace(np.cov(steps.T, bias=True)))


def test_tables_without_spread(spark):
    for vectors in ([], [[1.0, 2.0]], [[1.0, 2.0]] * 3, [None]):
        table = spark.createDataFrame([(i, v, None) for i, v in enumerate(vectors)], KIND)
        model = whitening.fit_whitening(table, 2)
        assert [r["whitened"] for r in whitening.whiten(table, model).collect()] == [[] for v in vectors if v]
