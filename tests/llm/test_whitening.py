"""Whitened vectors, against a full eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from xshred.llm.whitening import fixed_point, strongest_components, whitened


@pytest.mark.parametrize(("size", "rank"), [(1, 1), (2, 2), (5, 2), (40, 40), (40, 3), (30, 0)])
def test_components_equal_a_full_decomposition(size, rank):
    rows = np.random.default_rng(size).normal(size=(rank, size)) * np.linspace(1, 50, size)
    covariance = rows.T @ rows
    values, vectors = strongest_components(covariance, 8)
    want, axes = np.linalg.eigh(covariance)
    assert len(values) == min(8, rank)
    assert np.allclose(values, want[::-1][: len(values)], rtol=1e-12)
    assert np.allclose(np.abs((axes[:, ::-1][:, : len(values)] * vectors).sum(0)), 1, atol=1e-12)


def test_equal_eigenvalues_give_orthogonal_components():
    values, vectors = strongest_components(np.diag([3.0] * 20 + [1.0]), 4)
    assert np.allclose(values, 3) and np.allclose(vectors.T @ vectors, np.eye(4))


def test_whitened_rows(spark):
    vectors = np.random.default_rng(1).normal(size=(90, 12)) * np.arange(1, 13)
    rows = [(i, [float(x) for x in v], "n") for i, v in enumerate(vectors)] + [(95, [0.5] * 12, None)] * 2
    odd = [(100, None, "n"), (101, [], "n"), (102, [1.0] * 11 + [None], "n"), (103, [1.0] * 11 + [float("nan")], "n"), (104, [1.0, 2.0], "n")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n string").repartition(5)
    found = whitened(table.withColumn("vector", fixed_point(F.col("embedding")))).orderBy("component", "vec_id").collect()
    x = np.floor(1024 * np.array([r[1] for r in sorted(rows, key=lambda r: r[0])])) + 100_000
    off = x - x.mean(0)
    values, axes = np.linalg.eigh(off.T @ off / len(x))
    want = off @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = np.array([r["whitened"] for r in found]).reshape(8, len(x)).T
    assert np.allclose(got * np.sign((got * want).sum(0)), want)
    exact = [sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(0))) for v in x]
    assert [int(r["deviation"]) for r in found[: len(x)]] == exact
    assert {r["n"] for r in found} == {92} and {r["vec_id"] for r in found} == {*range(90), 95}
    assert np.allclose([r["explained"] for r in found[:: len(x)]], values[::-1][:8] / values.sum())
    assert found[0]["identity_error"] < 1e-9


def test_tables_without_vectors_or_variance(spark):
    table = spark.createDataFrame([(1, None), (None, [5, 6]), (2, [5, 6])], "vec_id long, vector array<long>")
    assert whitened(table).count() == 0
    assert whitened(table.limit(0)).count() == 0
