"""Whitening: eigenpairs against a dense solver, digests against exact arithmetic, and odd vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from specnorm.llm.vectors import on_grid
from specnorm.llm.whitening import count_above, eigenpairs_between, fit_whitening, leading_interval, tridiagonal, whiten, whitened_embeddings


@pytest.mark.parametrize("values", [np.arange(1.0, 31), np.r_[np.ones(20), 5, 5, 5, 5, 5], np.r_[np.zeros(9), 1e-9, 1e6], np.array([3.0]),
                                    1000 + np.linspace(0, 1, 64)])
def test_leading_eigenpairs(values):
    rng = np.random.default_rng(1)
    turn, _ = np.linalg.qr(rng.normal(size=(len(values), len(values))))
    a = (turn * values) @ turn.T
    a = (a + a.T) / 2
    diagonal, beside = tridiagonal(a)
    for shift in (0.5, 2.5, 4.9, 1000.4):
        assert count_above(diagonal, beside, shift) == (values > shift).sum()
    low, high, count = leading_interval(a, min(4, len(a)))
    assert count == (values > low).sum() >= min(4, len(a), (values > 1e-6).sum())
    found, vectors = eigenpairs_between(a, low, high, count)
    assert np.allclose(found, np.sort(values)[::-1][:count], rtol=1e-11, atol=1e-11 * values.max())
    assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)
    assert np.abs(a @ vectors - vectors * found).max() < 1e-10 * values.max()


def rows_with_odd_ones():
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(0, 0.1 + (np.arange(6) == 2), 6).tolist(), 1.0) for i in range(300)]
    rows += [(300 + i, rows[0][1], None) for i in range(50)]
    return rows + [(None, rows[1][1], 0.0), (400, None, 0.0), (401, [0.1, None] * 3, 0.0), (402, [math.nan] * 6, 0.0), (403, [math.inf] * 6, 0.0), (404, [], 0.0), (405, [0.5], 0.0)]


def test_digest_equals_exact_arithmetic(spark, tmp_path):
    rows = rows_with_odd_ones()
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, x double").repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_embeddings(spark, str(tmp_path)).collect()
    grid = {i: [math.floor(256 * float(np.float32(c))) for c in v] for i, v, _ in rows[:351]}
    fitted = np.array(sorted({tuple(x) for x in grid.values()}))
    n, sums = len(fitted), fitted.sum(axis=0)
    spread = np.cov(fitted.T, bias=True)
    values, vectors = np.linalg.eigh(spread)
    assert len(found) == 4 * len(grid) and {r.n for r in found} == {n}
    assert {r.vec_id: r.deviation for r in found} == {i: sum((n * int(c) - int(s)) ** 2 for c, s in zip(x, sums, strict=True)) for i, x in grid.items()}
    sign = {}
    for r in sorted(found, key=lambda r: r.vec_id if r.vec_id is not None else -1):
        want = (np.array(grid[r.vec_id]) - sums / n) @ vectors[:, -r.component] / values[-r.component] ** 0.5
        turned = sign.setdefault(r.component, np.sign(want * r.whitened))
        assert abs(turned * r.whitened - want) < 1e-9
        assert abs(r.explained / (values[-r.component] / values.sum()) - 1) < 1e-9 and r.identity_error < 1e-9


def test_few_vectors(spark):
    table = spark.createDataFrame(rows_with_odd_ones(), "vec_id long, embedding array<float>, x double")
    none, one = on_grid(table.limit(0), "embedding"), on_grid(table.where("vec_id >= 300"), "embedding", F.col("vec_id"))
    assert fit_whitening(none) is None
    same = fit_whitening(one)
    assert len(same.values) == 0 and {(len(r.whitened), r.deviation) for r in whiten(one, same).collect()} == {(0, 0)}
    two = fit_whitening(on_grid(table.where("vec_id < 2"), "embedding"))
    assert len(two.values) == 1 and abs(two.values[0] / two.total - 1) < 1e-12
