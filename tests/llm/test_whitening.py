"""Whitened components against numpy's own eigenvectors, and odd vectors."""

import numpy as np
import pytest

from areametrics.llm.eigenvectors import count_above, leading
from areametrics.llm.whitening import whiten


def covariance(values, seed=1):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    matrix = (turn * np.array(values, dtype=float)) @ turn.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("values", [
    np.linspace(1, 2, 64), np.geomspace(1e-9, 1e6, 40), [5.0] * 30, [9, 9, 9, 4, 4, 1, 0, 0, 0], [3, 0, 0], [2.0],
    [*np.ones(50), 7, 7, 7 + 1e-9], np.linspace(1, 1.0001, 100)])
def test_eigenvectors_are_exact_and_none_is_missed(values):
    matrix = covariance(values)
    expected = np.linalg.eigvalsh(matrix)[::-1]
    found, vectors = leading(matrix, 16)
    wanted = min(16, int((expected > 1e-11 * expected[0]).sum()))
    assert len(found) == wanted
    assert np.allclose(found, expected[:wanted], rtol=0, atol=1e-13 * len(matrix) * expected[0])
    assert np.abs(vectors.T @ vectors - np.eye(wanted)).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * expected[0] * len(matrix)
    for limit in (expected[0] * 1.1, expected.mean() * 1.003, -1):
        assert count_above(matrix, limit) == (expected > limit).sum()


def test_counts_without_a_usable_diagonal():
    assert count_above(np.array([[0.0, 1], [1, 0]]), 0) == 1
    assert count_above(np.zeros((3, 3)), 0) == 0


def steps(vector):
    return np.floor(64 * np.asarray(vector, dtype=np.float64)).astype(int) + 1_000_000


def test_components_of_usable_rows(spark):
    made = np.random.default_rng(2).standard_normal((400, 20)).astype(np.float32) * np.arange(1, 21, dtype=np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    odd = [(900, None), (901, []), (902, [None] * 20), (903, [1.0] * 19 + [float("nan")]), (904, [1.0] * 19 + [float("inf")]), (905, [1.0] * 3)]
    copies = [(1000 + i, rows[7][1]) for i in range(300)] + [(None, rows[8][1]), (5, rows[5][1])]
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows + odd + copies], "vec_id long, embedding array<float>, n string")
    got = whiten(table.repartition(3)).toPandas()
    assert len(got) == 16 * (len(rows) + len(copies)) and not got["vec_id"].between(900, 905).any()
    x = np.array([steps(v) for _, v in rows])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    assert set(got["n"]) == {n}
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    one = got[got["vec_id"] == 3].sort_values("component")
    assert set(one["deviation"]) == {int(((n * x[3] - sums) ** 2).sum())}
    expected = (x[3] - sums / n) @ vectors[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    assert np.allclose(np.abs(one["whitened"]), np.abs(expected), atol=1e-8)
    assert np.allclose(one["explained"], values[::-1][:16] / values.sum(), rtol=1e-9)
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9


def test_deviations_stay_exact_or_turn_null(spark):
    table = spark.createDataFrame([(1, [0.0, 2.0**25]), (2, [0.0, 0.0]), (3, [1.0, 2.0**39])], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r["deviation"] for r in whiten(table).collect()}
    x = {i: [int(e) for e in steps(v)] for i, v in ((1, [0, 2.0**25]), (2, [0, 0]), (3, [1, 2.0**39]))}
    sums = [sum(column) for column in zip(*x.values())]
    exact = {i: sum((3 * e - s) ** 2 for e, s in zip(v, sums)) for i, v in x.items()}
    assert got == {i: d if d < 2**63 else None for i, d in exact.items()}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_whiten(spark, rows):
    assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0
