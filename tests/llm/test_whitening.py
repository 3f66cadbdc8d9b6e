"""Exact principal components and whitened embeddings."""

import math
import random

import numpy as np
import pytest

from termwise.llm.characteristic import characteristic_polynomial, primes_below, principal_components
from termwise.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, component int, n string"


def rows_of(spark, vectors):
    return spark.createDataFrame([(i, v, 0, 9, "x") for i, v in vectors], SCHEMA)


def expected(vectors, count):
    """By the definition, with a library's eigenvectors."""
    usable = [(i, v) for i, v in vectors if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    size = max(len(v) for _, v in usable)
    steps = {id(v): [math.floor(256 * float(np.float32(c))) for c in v] + [0] * (size - len(v)) for _, v in usable}
    points = np.array(sorted({tuple(x) for x in steps.values()}), dtype=float)
    mean, n = points.mean(axis=0), len(points)
    values, axes = np.linalg.eigh((points - mean).T @ (points - mean) / n)
    order = np.argsort(-values)[:count]
    sums = points.sum(axis=0).astype(int).tolist()
    out = {}
    for i, v in usable:
        x = steps[id(v)]
        deviation = sum((n * a - s) ** 2 for a, s in zip(x, sums))
        for k, o in enumerate(order, 1):
            out.setdefault((i, k), []).append((n, deviation, abs((x - mean) @ axes[:, o]) / math.sqrt(values[o]), values[o] / values.sum()))
    return out


def test_whitening_equals_its_definition(spark):
    rng = random.Random(3)
    vectors = [(i, [rng.gauss(0, 0.1 * (k + 1)) for k in range(6)]) for i in range(120)]
    vectors += [(i + 200, vectors[0][1]) for i in range(40)] + [(5, vectors[5][1]), (None, vectors[7][1]), (300, [0.5, -0.25])]
    vectors += [(301, None), (302, [None] * 6), (303, [float("nan")] * 6), (304, [float("inf")] + [0.0] * 5), (305, [])]
    want = expected(vectors, 4)
    found = {}
    for r in whiten(rows_of(spark, vectors), 4).collect():
        found.setdefault((r.vec_id, r.component), []).append((r.n, r.deviation, abs(r.whitened), r.explained))
        assert r.identity_error < 1e-9
    assert found.keys() == want.keys()
    for key, rows in want.items():
        assert sorted(found[key]) == [pytest.approx(r, rel=1e-9, abs=1e-12) for r in sorted(rows)]


def test_tables_without_variance_give_no_rows(spark):
    assert whiten(rows_of(spark, [])).count() == 0
    assert whiten(rows_of(spark, [(1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, None)])).count() == 0


def test_very_large_entries_stay_exact(spark):
    found = whiten(rows_of(spark, [(1, [3e30, 0.0]), (2, [-3e30, 0.0]), (3, [0.0, 1.0])]), 2).collect()
    assert len(found) == 6 and all(r.deviation is None for r in found if r.vec_id < 3)


def test_polynomial_and_components_of_known_matrices(spark):
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 7]], dtype=object)
    assert characteristic_polynomial(spark, matrix) == [-21, 31, -11, 1]
    repeated = principal_components(spark, np.diag([5, 5, 2, 0]).astype(object), 4)
    assert repeated.values.tolist() == [5, 5, 2]
    assert np.allclose(repeated.vectors @ repeated.vectors.T, np.eye(3), atol=1e-15)


def test_components_of_nearly_equal_eigenvalues_stay_apart(spark):
    big = 10**17
    close = principal_components(spark, np.array([[big, 1], [1, big]], dtype=object), 2)
    assert np.allclose(np.abs(close.vectors), math.sqrt(0.5), atol=1e-15)
    assert close.vectors[0].prod() > 0 > close.vectors[1].prod()


def test_primes():
    assert primes_below(30, 4) == [29, 23, 19, 17]
