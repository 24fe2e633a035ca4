"""The jobs built on the residual factors, and the greedy tuning pass, against NumPy and separate sweeps."""

from __future__ import annotations

import numpy as np
import pytest

from ratecraft.operators import tuning as sweeps
from ratecraft.plans import factor, model, tuning
from ratecraft.plans.prepare import Prepared
from tests.conftest import data_dir


class Matrix:
    """A zero-filled user-by-item matrix of residuals with its truncated decomposition."""

    def __init__(self, residuals, k: int = factor.RANK):
        rows = residuals.toPandas()
        self.users = {u: n for n, u in enumerate(sorted(rows.user_id.unique()))}
        self.items = {i: n for n, i in enumerate(sorted(rows.item_id.unique()))}
        z = np.zeros((len(self.users), len(self.items)))
        z[rows.user_id.map(self.users), rows.item_id.map(self.items)] = rows.resid
        u, s, v = np.linalg.svd(z, full_matrices=False)
        self.share = np.cumsum(s ** 2)[:k] / (z ** 2).sum()
        self.values, self.rebuilt = s[:k], (u[:, :k] * s[:k]) @ v[:k]

    def estimate(self, user_id, item_id) -> float:
        known = user_id in self.users and item_id in self.items
        return self.rebuilt[self.users[user_id], self.items[item_id]] if known else 0.0


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_variance_and_ladder_of_the_plain_residuals(spark, folder):
    residuals = model.training_residuals(spark, folder)
    matrix = Matrix(residuals)
    curve = factor.variance_curve(spark, folder).toPandas().sort_values("component")
    assert np.allclose(curve.singular_value, matrix.values, rtol=1e-8)
    assert np.allclose(curve.cumulative_share, matrix.share, rtol=1e-8)
    found = factor.explained_variance(spark, folder).first()
    assert (found.k, found.share) == (len(matrix.values), pytest.approx(matrix.share[-1], rel=1e-8))

    ctx = Prepared.of(spark, folder)
    train, test = ctx.train().toPandas(), ctx.test().toPandas()
    mu = train.rating.mean()
    by_item = (train.rating - mu).groupby(train.item_id).mean()
    by_user = (train.rating - mu - train.item_id.map(by_item)).groupby(train.user_id).mean()
    stages = [mu + 0 * test.rating, test.item_id.map(by_item), test.user_id.map(by_user),
              np.array([matrix.estimate(u, i) for u, i in zip(test.user_id, test.item_id)])]
    errors = [test.rating - sum(stages[:n]) for n in range(1, 5)]
    ladder = factor.svd_ladder(spark, folder).toPandas().sort_values("stage")
    assert np.allclose(ladder.rmse, [(e ** 2).mean() ** 0.5 for e in errors], rtol=1e-8)
    assert np.allclose(ladder.mae, [e.abs().mean() for e in errors], rtol=1e-8)


def test_hybrid_adds_the_estimated_residual_to_the_full_model(spark, folder):
    ctx = Prepared.of(spark, folder)
    matrix = Matrix(ctx.model().predict_stages(ctx.train()).selectExpr("user_id", "item_id", "rating - pred7 AS resid"))
    full = {(r.user_id, r.item_id): r.pred8 for r in model.predict_ratings(spark, folder).collect()}
    hybrid = factor.predict_hybrid(spark, folder).toPandas()
    assert len(hybrid) == len(full)
    expected = [full[u, i] + matrix.estimate(u, i) for u, i in zip(hybrid.user_id, hybrid.item_id)]
    assert np.allclose(hybrid.prediction, expected, atol=1e-8)
    errors = factor.hybrid_metrics(spark, folder).toPandas().set_index("model")
    last = errors.loc["Full model + matrix factorization"]
    assert last.rmse == pytest.approx(((hybrid.rating - expected) ** 2).mean() ** 0.5, rel=1e-8)
    assert last.share == pytest.approx(matrix.share[-1], rel=1e-8)


def test_each_tuning_step_keeps_the_choices_before_it(spark, folder):
    steps = {r.parameter: r for r in tuning.tune_sequential(spark, folder).collect()}
    assert [steps[p].step for p in ("l1", "l2", "width", "a", "b")] == [1, 2, 3, 4, 5]
    ctx = Prepared.of(spark, folder)
    train, test = ctx.train(), ctx.test()
    value = {p: r.value for p, r in steps.items()}
    left_over = sweeps.stage6_test_residuals(train, test, value["l1"], value["l2"], value["width"]).cache()
    tables = {"l1": sweeps.sweep_item_lambda(train, test), "l2": sweeps.sweep_user_lambda(train, test, value["l1"]),
              "width": sweeps.sweep_bin_width(train, test, value["l1"], value["l2"]), "a": sweeps.sweep_drift_scale(left_over, 0.4),
              "b": sweeps.sweep_drift_exponent(left_over, value["a"])}
    for name, table in tables.items():
        rows = table.collect()
        assert steps[name].rmse == pytest.approx(min(r.rmse for r in rows), rel=1e-9)
        assert value[name] in [r[name] for r in rows if r.rmse == pytest.approx(steps[name].rmse, rel=1e-9)]
