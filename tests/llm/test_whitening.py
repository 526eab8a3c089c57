"""Exact eigenvalues and whitened vectors, compared with NumPy's; odd rows included."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quarry.llm import exact_spectrum as spectrum
from quarry.llm.whitening import characteristic_polynomial, whiten_vectors

ROWS = "vec_id long, embedding array<float>, component string, w string"


def test_polynomial_of_known_matrix(spark):
    # det(x - m) = (x - 1)(x - 3)(x - 3)
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 3]], object)
    assert characteristic_polynomial(spark, matrix) == [-9, 15, -7, 1]


def test_roots_and_vectors_of_close_and_equal_eigenvalues():
    values = [10**12 + 1, 10**12, 7, 7, 0]
    polynomial = [1]
    for v in values:  # times (x - v)
        polynomial = [a - v * b for a, b in zip([0, *polynomial], [*polynomial, 0], strict=True)]
    roots = spectrum.largest_roots(polynomial, 5)
    assert [root / 2**places for root, places in roots] == pytest.approx(values[:4], rel=1e-15)
    vectors = spectrum.eigenvectors(np.diag(np.array(values, object)), roots)
    assert np.abs(vectors @ vectors.T - np.eye(4)).max() < 1e-14
    assert np.abs(np.abs(vectors[:2, :2]) - np.eye(2)).max() < 1e-14


def test_primes():
    primes = spectrum.primes_below(200, 5)
    assert primes == [199, 197, 193, 191, 181]
    assert all(p % k for p in spectrum.primes_below(2**31, 3) for k in range(2, math.isqrt(p)))


def test_whitened_rows_match_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((400, 12)) * np.linspace(0.1, 1, 12)).astype(np.float32)
    odd = [(900, None), (901, [1.0] * 11 + [None]), (902, [1.0] * 11 + [float("nan")]), (903, [float("inf")] * 12), (904, [1.0, 2.0]), (905, [])]
    repeated = [(7, vectors[7].tolist())]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd + repeated
    found = whiten_vectors(spark.createDataFrame([(*r, "x", "y") for r in rows], ROWS), components=3).toPandas()

    x = np.floor(1024 * np.vstack([vectors, vectors[7:8]]).astype(float))
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    want = (centred @ axes / np.sqrt(values))[:, ::-1][:, :3]
    found = found.sort_values(["vec_id", "component"], kind="stable")
    assert found["vec_id"].value_counts().to_dict() == {i: 6 if i == 7 else 3 for i in range(400)}
    once = found.drop_duplicates(["vec_id", "component"])
    assert np.abs(np.abs(once["whitened"].to_numpy().reshape(-1, 3)) - np.abs(want[:400])).max() < 1e-9
    whole = x.astype(int)
    exact = ((len(x) * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(d) for d in once["deviation"][::3]] == exact[:400].tolist()
    assert once["explained"][:3].tolist() == pytest.approx((values[::-1] / values.sum())[:3].tolist(), rel=1e-12)
    assert found["identity_error"].nunique() == 1 and found["identity_error"].max() < 1e-10
    assert set(found["n"]) == {401}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 0.5]), (2, [0.5, 0.5])]])
def test_no_component_without_variance(spark, rows):
    assert whiten_vectors(spark.createDataFrame([(*r, "x", "y") for r in rows], ROWS)).count() == 0


def test_fewer_components_than_asked_for(spark):
    rows = [(k, [float(k), 1.0, 2.0 * k], "x", "y") for k in range(5)]
    found = whiten_vectors(spark.createDataFrame(rows, ROWS)).collect()
    assert {r["component"] for r in found} == {1} and found[0]["explained"] == 1.0


def test_large_components_stay_exact(spark):
    rows = [(1, [2.0**40, 0.0]), (2, [0.0, 1.0]), (3, [0.0, 3.0])]
    found = whiten_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), scale=1).where("component = 1").collect()
    assert {r["vec_id"]: int(r["deviation"]) for r in found} == {1: (2 * 2**40) ** 2 + 16, 2: 2**80 + 1, 3: 2**80 + 25}
