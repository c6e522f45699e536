"""Whitening against a plain computation, and eigenvectors of matrices with close eigenvalues."""

from __future__ import annotations

import numpy as np
import pytest

from yardsight.llm.whitening import refined_eigenvectors, whiten

SPECTRA = {
    "apart": np.linspace(1, 100, 40),
    "clusters": np.r_[[5.0] * 5, [5 + 1e-9] * 3, np.linspace(10, 90, 20), [200, 200 + 1e-7, 200 + 3e-7]],
    "equal": np.ones(10),
    "no variance in some": np.r_[np.zeros(5), 1, 2, 3],
    "large range": np.r_[1e-9, 1e-3, 1e5, 1e5 + 1e-4],
    "one": np.array([3.0]),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenvectors_to_double_precision(name):
    want = SPECTRA[name]
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(len(want),) * 2))[0]
    a = (turn * want) @ turn.T
    a = (a + a.T) / 2
    values, x = refined_eigenvectors(a)
    size = np.abs(want).max()
    assert np.all(np.diff(values) <= 1e-14 * size)
    assert np.abs(np.sort(want)[::-1] - values).max() < 1e-14 * size * len(want)
    assert np.abs(a @ x - x * values).max() < 1e-14 * size
    assert np.abs(x.T @ x - np.eye(len(want))).max() < 1e-13


def test_equals_plain_whitening(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32)
    vectors[7] = vectors[8]
    rows = [(n, v.tolist(), "x") for n, v in enumerate(vectors)]
    odd = [(900, None, ""), (901, [1.0] * 5 + [None], ""), (902, [float("nan")] * 6, ""), (903, [float("inf")] * 6, ""),
           (904, [], ""), (905, [1.0], "")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, whitened string").repartition(5)
    found = sorted(whiten(frame, 4).collect(), key=lambda r: r.vec_id)
    assert [r.vec_id for r in found] == list(range(300))
    x = np.floor(vectors.astype(float) * 1024).astype(int) + 100_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    values, axes = values[::-1], axes[:, ::-1]
    want = centred @ axes[:, :4] / np.sqrt(values[:4])
    got = np.array([r.whitened for r in found])
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-10
    assert np.allclose(found[0].explained, values[:4] / values.sum(), rtol=1e-12)
    assert [int(r.deviation) for r in found] == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert {r.n for r in found} == {300} and found[0].identity_error < 1e-12


def test_large_deviations_stay_exact(spark):
    rows = [(n, [float(n * 10 ** 6), -3.0]) for n in range(40)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    x = [[int(v * 1024) + 100_000 for v in vector] for _, vector in rows]
    sums = [sum(c) for c in zip(*x)]
    assert {r.vec_id: int(r.deviation) for r in found} == {
        n: sum((40 * v - s) ** 2 for v, s in zip(line, sums)) for n, line in enumerate(x)}


def test_equal_vectors_repeated_rows_and_no_rows(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1.0, 2.0])], "vec_id long, embedding array<float>")
    found = whiten(frame).collect()
    assert [(r.n, r.whitened, int(r.deviation)) for r in found] == [(3, [], 0)] * 3
    assert whiten(frame.limit(0)).collect() == []
