"""Singular vectors against numpy's solver, and whitened vectors against the definition of whitening."""

import numpy as np
import pytest

from caresight.llm import whitening
from caresight.llm.singular import right_singular

rng = np.random.default_rng(11)


def with_values(values):
    """A matrix with these singular values and random directions."""
    size = len(values)
    left, right = (np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(2))
    return left @ np.diag(np.array(values, dtype=float)) @ right


@pytest.mark.parametrize("matrix", [
    np.zeros((4, 4)),
    np.eye(6) * 3,
    np.ones((5, 5)),
    np.diag([5.0, 0, 2, 2, 0]),
    np.triu(rng.standard_normal((64, 64))),
    with_values([3] * 5 + [1] * 5),
    with_values(np.linspace(1, 1.02, 40)),
    with_values(10.0 ** -np.arange(12)),
    with_values([1e8, 1, 1, 1e-3, 0, 0]),
    np.array([[2.0]]),
], ids=["zero", "equal", "one direction", "diagonal", "triangular", "two values", "close", "graded", "deficient", "single"])
def test_singular_values_and_vectors(matrix):
    squares, vectors = right_singular(matrix)
    size = len(matrix)
    scale = max(np.linalg.norm(matrix, 2), 1e-300)
    assert np.allclose(np.sqrt(squares), np.linalg.svd(matrix, compute_uv=False), rtol=1e-13, atol=1e-14 * scale)
    assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-13
    residual = matrix.T @ (matrix @ vectors) - vectors * squares
    assert np.abs(residual).max() <= 1e-12 * scale**2


def check_whitened(rows, vectors, components):
    """Compare with numpy's solver; a component may point either way."""
    n = len(vectors)
    centred = vectors - vectors.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(rows) == n * components
    got = np.zeros((n, components))
    for r in rows:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert abs(r["explained"] - values[r["component"] - 1] / values.sum()) < 1e-9
    expected = centred @ axes[:, :components] / np.sqrt(values[:components])
    signs = np.sign((got * expected).sum(axis=0))
    assert np.abs(got * signs - expected).max() < 1e-6


def test_whitened_whole_numbers(spark):
    table = np.floor(rng.standard_normal((700, 12)) * np.arange(20, 44, 2)).astype(int) + 1_000_000
    rows = [(i, v.tolist()) for i, v in enumerate(table)] + [(900, None), (901, []), (902, [1] * 11 + [None]), (903, [1, 2])]
    found = whitening.whiten(spark, spark.createDataFrame(rows, "vec_id long, embedding array<long>").repartition(40), components=5).collect()
    check_whitened(found, table - 1_000_000.0, 5)
    sums = table.sum(axis=0).tolist()
    exact = {i: sum((700 * x - s) ** 2 for x, s in zip(v.tolist(), sums)) for i, v in enumerate(table)}
    assert all(r["deviation"] == exact[r["vec_id"]] for r in found)


def test_whitened_fractions_and_odd_rows(spark):
    table = rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))
    rows = [(i, v.tolist(), "x") for i, v in enumerate(table)] + [(400, [float("nan")] * 6, None), (401, [float("inf")] * 6, "y")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")
    check_whitened(whitening.whiten(spark, frame).collect(), table, 6)
    for few in (frame.limit(0), frame.where("vec_id = 3"), frame.where("vec_id = 3").unionByName(frame.where("vec_id = 3")), frame.where("vec_id >= 400")):
        assert whitening.whiten(spark, few).count() == 0
    equal = frame.where("vec_id = 3").selectExpr("explode(sequence(1, 7)) as vec_id", "embedding")
    assert whitening.whiten(spark, equal).count() == 0
    assert {r["component"] for r in whitening.whiten(spark, frame.where("vec_id < 3")).collect()} == {1, 2}
