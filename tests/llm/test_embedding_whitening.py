import numpy as np
import pytest

from tweetlab.llm.embedding_whitening import fit_whitening, whiten
from tweetlab.llm.singular_values import right_singular


def matrices():
    rng = np.random.default_rng(3)
    for n in (1, 2, 3, 7, 40):
        a = rng.normal(size=(n, n))
        yield a
        yield np.round(a)
        yield np.linalg.qr(a)[0]
        yield np.linalg.qr(a)[0] * np.exp(-20 * rng.random(n))
        yield a[:, :n // 2 + 1] @ a[:, :n // 2 + 1].T
        yield np.kron(np.eye(2), a)
    yield from (np.eye(9), np.zeros((5, 5)), np.ones((6, 6)))
    yield np.diag(np.abs(np.arange(21) - 10.0)) + np.eye(21, k=1) + np.eye(21, k=-1)


def test_solver_equals_library():
    for a in matrices():
        k = min(4, len(a))
        values, vectors = right_singular(a, k)
        assert np.allclose(values, np.linalg.svd(a, compute_uv=False), rtol=0, atol=1e-13 * max(1, values[0]))
        assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-12)
        assert np.allclose(a.T @ a @ vectors, vectors * values[:k] ** 2, atol=1e-12 * max(1, values[0] ** 2))


def table(spark, rows):
    return spark.createDataFrame([(i, x) for i, x in enumerate(rows)], "vec_id long, vector array<bigint>")


def test_equals_covariance_of_distinct_vectors(spark):
    rng = np.random.default_rng(4)
    x = np.floor(rng.normal(size=(700, 9)) @ rng.normal(size=(9, 9)) * 100 + 1000).astype(int)
    rows = [*x.tolist(), *[x[0].tolist()] * 500]
    model = fit_whitening(table(spark, rows).repartition(40))
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.n == 700 and model.totals == x.sum(0).tolist() and model.identity_error < 1e-10
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-12)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-12)
    turn = np.sign((model.directions * vectors[:, ::-1][:, :4]).sum(0))
    want = (x - x.mean(0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]) * turn
    for r in whiten(table(spark, rows), model).collect():
        at = r.vec_id if r.vec_id < 700 else 0
        assert np.allclose(r.whitened, want[at], atol=1e-9)
        assert r.deviation == sum((700 * a - b) ** 2 for a, b in zip(rows[at], model.totals, strict=True))


@pytest.mark.parametrize("rows", [[], [None], [[1, 2]], [[1, 2], [1, 2]]])
def test_too_few_vectors_have_no_direction(spark, rows):
    model = fit_whitening(table(spark, rows))
    assert not len(model.variances)
    assert [r.whitened or [] for r in whiten(table(spark, rows), model).collect()] == [[]] * len(rows)


def test_odd_vectors_and_clashing_names(spark):
    big = 1 << 40
    rows = [[0, 0], [2, 0], [0, 2], [2, 2], None, [], [1, None], [1, 2, 3], [big, 5]]
    vectors = table(spark, rows).selectExpr("*", "'old' AS Whitened")
    model = fit_whitening(vectors)
    got = whiten(vectors, model)
    assert model.n == 5 and got.columns == ["vec_id", "vector", "whitened", "deviation"]
    found = {r.vec_id: (r.whitened is not None, r.deviation is not None) for r in got.collect()}
    assert found == {i: (i in (0, 1, 2, 3, 8), False) for i in range(9)}
    flat = fit_whitening(table(spark, [[1, 7], [2, 7], [4, 7]]))
    assert flat.directions.tolist() in ([[1.0], [0.0]], [[-1.0], [0.0]]) and flat.explained.tolist() == [1.0]
