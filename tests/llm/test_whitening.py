"""Whitening against the eigenvectors of the whole covariance matrix."""

import math

import numpy as np
import pytest

from encore.llm.whitening import bidiagonalize, whiten


def check(spark, rows, n_components):
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id int, embedding array<float>, x string").repartition(3)
    got = whiten(table, n_components=n_components).collect()
    usable = [(i, np.floor(64 * np.array(v, np.float32).astype(float)).astype(int)) for i, v in rows
              if v and None not in v and all(map(math.isfinite, v)) and len(v) == len(rows[0][1])]
    fit = np.array(sorted({tuple(x) for _, x in usable}))
    n, sums = len(fit), fit.sum(axis=0)
    cov = (fit - sums / n).T @ (fit - sums / n) / n
    values, vectors = np.linalg.eigh(cov)
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = min(n_components, int((values > 1e-12 * values[0]).sum()))
    assert len(got) == kept * len(usable)
    found = {}
    for r in got:
        found.setdefault(r.component, {}).setdefault(r.vec_id, r)
    for c in range(1, kept + 1):
        for i, x in usable:
            r = found[c][i]
            assert (r.n, r.deviation) == (n, int(((n * x - sums) ** 2).sum()))
            assert math.isclose(r.explained, values[c - 1] / np.trace(cov), rel_tol=1e-9)
            assert r.identity_error < 1e-9
        if min(abs(values[c - 1] - e) for j, e in enumerate(values) if j != c - 1) > 1e-3 * values[0]:
            whitened = np.array([found[c][i].whitened for i, _ in usable])
            want = np.array([(x - sums / n) @ vectors[:, c - 1] for _, x in usable]) / math.sqrt(values[c - 1])
            assert min(np.abs(whitened - want).max(), np.abs(whitened + want).max()) < 1e-8


def test_components_are_those_of_the_covariance(spark):
    rng = np.random.default_rng(1)
    spread = rng.standard_normal((300, 9)) * [9, 5, 3, 2, 1, 1, 1, .5, .2] @ np.linalg.qr(rng.standard_normal((9, 9)))[0] + 3
    rows = [(i, v.tolist()) for i, v in enumerate(spread)]
    rows += [(900, rows[5][1]), (901, rows[5][1]), (902, None), (903, []), (904, [None] + rows[1][1][1:]), (905, [1.0]),
             (906, [float("nan")] + rows[1][1][1:]), (907, [float("inf")] + rows[1][1][1:])]
    check(spark, rows, 5)


@pytest.mark.parametrize("vectors", [
    [[a == i and s for a in range(4)] for i in range(4) for s in (-1.0, 1.0)],  # all directions have equal spread
    [[1.0, 2.0, 3.0], [2.0, 4.0, 6.0], [5.0, 10.0, 15.0]],  # one line
    [[1000.0, 0.0], [1000.0, 1.0], [-1000.0, 0.5]]])
def test_equal_missing_and_uneven_spreads(spark, vectors):
    check(spark, list(enumerate([[float(c) for c in v] for v in vectors])), 16)


def test_tables_without_spread_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whiten(same).count() == 0
    assert whiten(same.limit(0)).count() == 0


def test_bidiagonal_form_keeps_the_singular_values():
    rng = np.random.default_rng(2)
    x = rng.standard_normal((50, 12)) * np.logspace(0, -4, 12)
    right, b = bidiagonalize(lambda p: x.T @ (x @ p), 12)
    assert np.abs(right @ right.T - np.eye(12)).max() < 1e-13
    assert np.count_nonzero(b - np.triu(np.tril(b, 1))) == 0
    assert np.allclose(np.linalg.svd(b)[1], np.linalg.svd(x)[1], rtol=1e-6)
