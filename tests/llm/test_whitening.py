"""Whitened components against numpy's eigenvectors, and the exact steps on small matrices."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest

from genmart.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def _table(spark, rows):
    return spark.createDataFrame([(k, None if x is None else [None if y is None else float(y) for y in x], "extra") for k, x in rows], SCHEMA)


def _components(frame):
    rows = frame.toPandas()
    return rows, rows.pivot_table(index="vec_id", columns="component", values="whitened").to_numpy()


def test_components_agree_with_eigenvectors(spark):
    random = np.random.default_rng(3)
    vectors = (random.normal(0, 1, (300, 7)) @ random.normal(0, 1, (7, 7))).astype(np.float32)
    vectors[10:40] = vectors[5]  # repeated vectors count once
    odd = [(900, None), (901, [0.5] * 6 + [None]), (902, [nan] * 7), (903, [inf] + [0.0] * 6), (904, []), (905, [1.0, 2.0]), (906, [3e38] * 7)]
    rows, whitened = _components(whitening.whitened_components(_table(spark, [*enumerate(vectors.tolist()), *odd])))

    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    values, directions = np.linalg.eigh(np.cov(fitted.T, ddof=0))
    expected = (x - sums / n) @ directions[:, ::-1] / np.sqrt(values[::-1])
    signs = np.sign((whitened * expected).sum(0))
    np.testing.assert_allclose(whitened * signs, expected, atol=1e-8)
    assert set(rows["vec_id"]) == set(range(300))
    assert set(rows["n"]) == {n}
    first = rows.drop_duplicates("vec_id").set_index("vec_id")["deviation"]
    assert [first[k] for k in range(300)] == ((n * x - sums) ** 2).sum(1).tolist()
    explained = rows.drop_duplicates("component").sort_values("component")["explained"]
    np.testing.assert_allclose(explained, values[::-1] / values.sum(), rtol=1e-8)
    assert rows["identity_error"].max() < 1e-9


def test_directions_without_variance_are_no_components(spark):
    rows, whitened = _components(whitening.whitened_components(_table(spark, [(1, [1, 2, 3]), (2, [2, 4, 6]), (2, [2, 4, 6]), (3, [3, 6, 9])])))
    assert set(rows["component"]) == {1}
    assert len(rows) == 4
    np.testing.assert_allclose(np.abs(whitened.ravel()), [1.5**0.5, 0, 1.5**0.5], atol=1e-12)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1, 2]), (2, [1, 2])]])
def test_without_any_variance_there_are_no_rows(spark, rows):
    assert whitening.whitened_components(_table(spark, rows)).count() == 0


def test_large_entries_stay_exact(spark):
    vectors = [(k, [float(2**30 + k * k), float(k), -float(2**29 * k)]) for k in range(5)]
    rows = whitening.whitened_components(_table(spark, vectors)).toPandas()
    x = np.array([[int(np.floor(64 * np.float32(y).astype(float))) for y in v] for _, v in vectors], object)
    exact = ((5 * x - x.sum(0)) ** 2).sum(1).tolist()
    first = rows.drop_duplicates("vec_id").sort_values("vec_id")["deviation"]
    assert [None if np.isnan(y) else int(y) for y in first.astype(float)] == [y if y < 2**63 else None for y in exact]


def test_polynomial_of_a_matrix_with_zeros(spark):
    matrix = [[2, 0, 0, 0], [0, 3, 0, 1], [0, 0, 5, 0], [0, 1, 0, 3]]  # eigenvalues 2, 2, 4, 5
    coefficients = whitening.characteristic_polynomial(spark.range(1), matrix)
    assert coefficients == [1, -13, 60, -116, 80]
    roots = whitening.largest_roots(coefficients, 4)
    assert roots == [(5 << 96, 1), (4 << 96, 1), (2 << 96, 2)]
    both = whitening.null_space(matrix, 2 << 96, 2)
    np.testing.assert_allclose(np.array(matrix) @ both, 2 * both, atol=1e-15)
    np.testing.assert_allclose(both.T @ both, np.eye(2), atol=1e-15)
