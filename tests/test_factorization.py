"""Residual SVD jobs against NumPy on small matrices built in the test."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from ratecraft.operators import factorization as fz
from ratecraft.plans import factor
from tests.conftest import data_dir


def _sparse(spark, m=60, n=25, density=0.3, seed=3):
    rng = np.random.default_rng(seed)
    z = np.where(rng.random((m, n)) < density, rng.normal(size=(m, n)), 0.0)
    z[0, :] = 0.0
    z[0, 3] = 1.5  # a user with a single cell
    rows = [(int(u) * 7 + 1, int(i) * 11 + 5, float(z[u, i])) for u, i in zip(*np.nonzero(z))]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, resid double")
    users = sorted({r[0] for r in rows})
    items = sorted({r[1] for r in rows})
    dense = np.zeros((len(users), len(items)))
    for u, i, v in rows:
        dense[users.index(u), items.index(i)] = v
    return df, dense, users, items


def test_exact_svd_and_estimates_match_numpy(spark):
    df, dense, users, items = _sparse(spark)
    s_np = np.linalg.svd(dense, compute_uv=False)
    model = fz.exact_svd(df, 5)
    assert np.allclose(model.singular_values, s_np[:5], rtol=1e-9)
    assert model.total_sq == pytest.approx(float((dense ** 2).sum()))
    u, s, vt = np.linalg.svd(dense, full_matrices=False)
    zk = (u[:, :5] * s[:5]) @ vt[:5]
    pairs = spark.createDataFrame([(users[2], items[4]), (users[10], items[0]), (999, items[0])],
                                  "user_id bigint, item_id bigint")
    got = {(r.user_id, r.item_id): r.estimate for r in fz.low_rank_estimates(pairs, df, model).collect()}
    assert set(got) == {(users[2], items[4]), (users[10], items[0])}
    assert got[(users[2], items[4])] == pytest.approx(zk[2, 4], abs=1e-9)
    assert got[(users[10], items[0])] == pytest.approx(zk[10, 0], abs=1e-9)


def test_rank_is_capped_and_full_rank_rebuilds(spark):
    df, dense, _, _ = _sparse(spark, m=12, n=8)
    model = fz.exact_svd(df, 50)
    assert model.k == 8
    err = fz.reconstruction_error(df, model).first()
    assert err.n_cells == dense.size
    assert err.max_abs_error <= 1e-8 * max(1.0, err.max_abs_value)
    assert err.max_abs_value == pytest.approx(np.abs(dense).max())
    spoiled = replace(model, singular_values=[0.0, *model.singular_values[1:]])
    assert fz.reconstruction_error(df, spoiled).first().max_abs_error > 0.1


def test_randomized_svd_within_one_percent(spark):
    df, dense, _, _ = _sparse(spark, m=200, n=60, density=0.2)
    s_np = np.linalg.svd(dense, compute_uv=False)
    approx = np.array(fz.randomized_svd(df, 20))
    assert np.all(np.abs(approx - s_np[:20]) <= 0.01 * s_np[0])
    assert np.all(np.diff(approx) <= 1e-12)


def test_randomized_curve_converges_to_numpy(spark):
    df, dense, _, _ = _sparse(spark, m=200, n=60, density=0.2)
    s_np = np.linalg.svd(dense, compute_uv=False)
    curve = [np.array(v) for v in fz.randomized_svd_by_iteration(df, 20, power_iters=3)]
    assert len(curve) == 4 and all(len(v) == 20 for v in curve)
    errors = [np.abs(v - s_np[:20]).max() for v in curve]
    assert errors[-1] <= errors[0]
    assert errors[-1] <= 0.01 * s_np[0]
    assert all(np.all(v <= s_np[:20] * (1 + 1e-9)) for v in curve)
    assert np.allclose(curve[-1], fz.randomized_svd(df, 20, power_iters=3), rtol=1e-9)


def test_residual_rows_sorted_and_reject_repeats(spark):
    df = spark.createDataFrame([(1, 9, 0.5), (1, 3, -0.5), (2, 4, 1.0)], "user_id bigint, item_id bigint, resid double")
    rows = {r.user_id: (r.item_ids, r.resids) for r in fz.residual_rows(df).collect()}
    assert rows == {1: ([3, 9], [-0.5, 0.5]), 2: ([4], [1.0])}
    dup = df.unionByName(df.limit(1))
    with pytest.raises(Exception, match="repeated user-item pair"):
        fz.residual_rows(dup).collect()


def test_convergence_job_against_numpy(spark):
    d = data_dir("sf0.001")
    rows = factor.residual_matrix(spark, d).collect()
    items = sorted({i for r in rows for i in r.item_ids})
    col = {i: c for c, i in enumerate(items)}
    dense = np.zeros((len(rows), len(items)))
    for u, r in enumerate(rows):
        for i, v in zip(r.item_ids, r.resids):
            dense[u, col[i]] = v
    s_np = np.linalg.svd(dense, compute_uv=False)
    k = min(50, *dense.shape)
    out = factor.residual_svd_convergence(spark, d).toPandas()
    assert sorted(out.power_iters.unique()) == [0, 1, 2, 3, 4]
    for _, g in out.groupby("power_iters"):
        g = g.sort_values("component")
        assert list(g.component) == list(range(1, k + 1))
        # a zero singular value comes back as the root of a rounding-sized Gramian eigenvalue
        assert np.allclose(g.exact_value, s_np[:k], rtol=1e-9, atol=1e-6 * s_np[0])
        assert np.all(g.singular_value <= g.exact_value * (1 + 1e-9) + 1e-6 * s_np[0])
    last = out[out.power_iters == 4].sort_values("component")
    final = factor.randomized_residual_svd(spark, d).toPandas().sort_values("component")
    assert np.allclose(last.singular_value, final.singular_value, rtol=1e-12)
    assert last.error_share.max() <= 0.01
