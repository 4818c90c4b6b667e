"""Whitening against numpy's eigenvectors and exact sums."""

import numpy as np
import pytest

from trendstar.llm.whitening import leading_components, whiten

SCHEMA = "vec_id long, embedding array<float>, whitened string"


@pytest.mark.parametrize("kind", ["spread", "repeated", "flat", "blocks"])
def test_components_match_numpy(kind):
    rng = np.random.default_rng(3)
    basis, _ = np.linalg.qr(rng.standard_normal((40, 40)))
    values = {
        "spread": 10.0 ** -np.linspace(0, 6, 40),
        "repeated": np.repeat([5.0, 5.0 - 1e-9, 2.0, 1.0], 10),
        "flat": np.ones(40),
        "blocks": np.append(np.arange(1.0, 21.0), np.zeros(20)),
    }[kind]
    matrix = np.diag(values) if kind == "blocks" else basis * values @ basis.T
    found, axes = leading_components(matrix, 32)
    assert np.allclose(found, np.sort(values)[::-1][: len(found)], rtol=1e-9, atol=1e-14)
    assert len(found) == min(32, (values > 0).sum())
    assert np.abs(axes @ axes.T - np.eye(len(found))).max() < 1e-10
    assert np.abs(matrix @ axes.T - axes.T * found).max() < 1e-12 * max(1, values.max()) * 100


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((300, 6)) * [3, 2, 1, 1, 0.5, 0.1]).astype("f4")
    vectors[7] = vectors[8]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)] + [(1000 + k, v, None) for k, v in enumerate(odd)]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 300 * 6
    x = np.floor(64 * vectors.astype("f8")).astype(int) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    exact = 300 * x - x.sum(0)
    want = (exact / 300 @ axes / np.sqrt(values))[:, ::-1]
    table = np.zeros((300, 6))
    for r in got:
        table[r.vec_id, r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (300, (exact[r.vec_id] ** 2).sum())
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-9 and r.identity_error < 1e-9
    signs = np.sign((table * want).sum(0))
    assert np.allclose(table * signs, want, atol=1e-8)


def test_vectors_without_variance(spark):
    for rows in ([], [(1, None, "x")], [(1, [0.5, 0.5], "x")], [(1, [0.5, 0.5], "x"), (1, [0.5, 0.5], "x")]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []
