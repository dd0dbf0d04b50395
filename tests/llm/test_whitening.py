"""Whitened embeddings against their laws and a direct computation."""

import math

import numpy as np
import pytest

from vigil.llm.spectrum import eigenvalues_above, largest_eigenpairs
from vigil.llm.whitening import whiten


@pytest.mark.parametrize("kind", ["spread", "low rank", "all equal", "in groups"])
def test_eigenpairs_are_complete(kind):
    rng = np.random.default_rng(4)
    basis = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    values = {"spread": np.linspace(9, 0.1, 40), "low rank": np.append(np.arange(12, 0, -1), np.zeros(28)),
              "all equal": np.full(40, 3.0), "in groups": np.repeat([7.0, 5.0, 5.0 - 1e-7, 1.0], 10)}[kind]
    matrix = basis * values @ basis.T
    matrix = (matrix + matrix.T) / 2
    assert eigenvalues_above(matrix, 4.0) == (values > 4).sum()
    found, axes = largest_eigenpairs(matrix, 16)
    assert np.allclose(found, values[:16], atol=1e-12)
    assert np.allclose(axes.T @ axes, np.eye(16), atol=1e-12)
    assert np.allclose(matrix @ axes, axes * found, atol=1e-12)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(6)
    x = (rng.normal(size=(400, 20)) * np.linspace(0.1, 2, 20) + 3).astype(np.float32)
    x[300:] = x[7]
    odd = [(1000, None), (1001, [math.nan] * 20), (1002, [1.0] * 19 + [None]), (1003, [math.inf] * 20), (1004, []),
           (1005, [1.0] * 19)]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5, x[5].tolist())]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<float>, n int")
    got = whiten(table.repartition(3), 6).collect()
    assert len(got) == 401 * 6 and {r["vec_id"] for r in got} == set(range(400))

    steps = np.floor(x.astype(np.float64) * 64).astype(np.int64)
    fitted = np.unique(steps, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = fitted - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    for k in range(6):
        part = {r["vec_id"]: r for r in got if r["component"] == k + 1}
        want = (steps - sums / n) @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        have = np.array([part[i]["whitened"] for i in range(400)])
        assert np.allclose(have, want * np.sign(want[0] * have[0]), atol=1e-9)
        assert math.isclose(part[0]["explained"], values[-1 - k] / values.sum(), rel_tol=1e-9)
    for r in got:
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert r["deviation"] == sum((n * int(a) - int(b)) ** 2 for a, b in zip(steps[r["vec_id"]], sums))
    assert whiten(table.limit(0)).count() == 0 and whiten(table.filter("vec_id >= 300 and vec_id < 400")).count() == 0
    few = whiten(table.filter("vec_id in (1, 2, 7)")).collect()
    assert {r["component"] for r in few} == {1, 2}
