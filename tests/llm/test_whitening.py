"""Eigenvalues against numpy's, and whitened vectors against a direct computation on made-up rows."""

import numpy as np
import pytest

from tidemark.llm.whitening import leading_components, whiten


def test_leading_components_with_ties_and_low_rank():
    random = np.random.default_rng(1)
    for n in (1, 2, 3, 7, 40):
        turned, _ = np.linalg.qr(random.standard_normal((n, n)))
        for values in (np.arange(n, 0.0, -1), np.repeat([9.0, 9, 4, 1, 0], n)[:n], np.r_[5.0, np.zeros(n - 1)], np.zeros(n),
                       1 + 1e-9 * np.arange(n)[::-1]):
            matrix = turned @ np.diag(values) @ turned.T
            for covariance in (np.diag(values), (matrix + matrix.T) / 2):
                found, vectors = leading_components(covariance, 8)
                assert len(found) == min(8, (values > 0).sum())
                assert np.allclose(found, np.sort(values)[::-1][:len(found)], atol=1e-11, rtol=0)
                assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-9)
                assert np.allclose(covariance @ vectors, vectors * found, atol=1e-10)


def test_whitened_rows_match_a_direct_computation(spark):
    random = np.random.default_rng(2)
    good = (random.standard_normal((300, 12)) * np.arange(1, 13)).astype(np.float32)
    good[7] = good[8]
    rows = [(i, v.tolist(), 0.5) for i, v in enumerate(good)]
    odd = [None, [], [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(1000 + i, v, 0.5) for i, v in enumerate(odd)], "vec_id long, v array<float>, whitened double")
    found = whiten(table.repartition(211), "v").toPandas().sort_values(["vec_id", "component"])
    x = np.floor(1024 * good.astype(float)) + 100_000
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    expected = (centred @ vectors / np.sqrt(values))[:, ::-1][:, :8]
    result = found["whitened"].to_numpy().reshape(300, 8)
    assert np.allclose(np.abs(result), np.abs(expected), atol=1e-8)
    assert np.allclose(result.T @ result / 300, np.eye(8), atol=1e-9) and found["identity_error"].max() < 1e-9
    assert np.allclose(found["explained"][:8], values[::-1][:8] / values.sum()) and set(found["n"]) == {300}
    whole = [[int(entry) for entry in row] for row in x]
    sums = [sum(column) for column in zip(*whole)]
    assert [int(d) for d in found["deviation"][::8]] == [sum((300 * a - b) ** 2 for a, b in zip(row, sums)) for row in whole]


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_tables_without_variance_give_no_components(spark, vectors):
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, v array<double>")
    assert whiten(table, "v").count() == 0
