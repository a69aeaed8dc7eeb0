"""Whitening against numpy's own eigenvalues. All vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, extra string"


def matrices():
    pick = np.random.default_rng(1)
    a = pick.normal(size=(90, 30)) * np.logspace(0, -2, 30)
    thin = pick.normal(size=(12, 2))
    return {"plain": a.T @ a, "identity": np.eye(9) * 3, "two clusters": np.diag([5.0] * 4 + [1.0] * 5), "rank 2": thin @ thin.T,
            "one": np.eye(1), "repeated": np.kron(np.eye(2), a.T @ a)}


@pytest.mark.parametrize("name", matrices())
def test_components_are_eigenvectors(name):
    matrix = matrices()[name]
    values, vectors = whitening.principal_components(matrix, 20)
    expected = np.linalg.eigvalsh(matrix)[::-1][:20]
    expected = expected[expected > 1e-10 * expected[0]]
    np.testing.assert_allclose(values, expected, rtol=1e-9)
    np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-12 * expected[0])
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def write(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return whitening.whitened_embeddings(spark, str(folder))


def test_query_equals_numpy(spark, tmp_path):
    pick = np.random.default_rng(2)
    vectors = pick.normal(size=(60, 5)) * [3, 2, 1.5, 1, 0.5]
    vectors[50:] = vectors[0]  # repeated rows count each time
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(100, None, None), (101, [1.0, None, 0.0, 0.0, 0.0], None), (102, [float("nan")] * 5, None), (103, [float("inf")] * 5, None), (104, [1.0], None)]
    found = write(spark, rows + odd, tmp_path).toPandas()
    x = np.floor(64 * vectors.astype(np.float32).astype(np.float64)).astype(np.int64) + 1_000_000
    gap = x - x.mean(axis=0)
    values, components = np.linalg.eigh(gap.T @ gap / 60)
    expected = gap @ components[:, ::-1] / np.sqrt(values[::-1])
    table = found.pivot(index="vec_id", columns="component", values="whitened")
    assert table.index.tolist() == list(range(60)) and table.columns.tolist() == [1, 2, 3, 4, 5]
    signs = np.sign((table.to_numpy() * expected).sum(axis=0))
    np.testing.assert_allclose(table.to_numpy() * signs, expected, atol=1e-9)
    assert found.groupby("vec_id").deviation.first().tolist() == ((60 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert found.explained.groupby(found.component).first().sum() == pytest.approx(1) and found.identity_error.max() < 1e-9


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]] * 3, [None], [[]]])
def test_tables_without_variation_have_no_components(spark, tmp_path, vectors):
    found = write(spark, [(i, v, "") for i, v in enumerate(vectors)], tmp_path)
    assert found.columns[:2] == ["vec_id", "component"] and found.count() == 0


def test_large_entries_are_bounded(spark):
    row = spark.createDataFrame([([1e30, -1e30, -0.001],)], "v array<float>").select(whitening.fixed_point(F.col("v"), 64, 5)).first()
    assert row[0] == [(1 << 40) + 5, 5 - (1 << 40), 4]
