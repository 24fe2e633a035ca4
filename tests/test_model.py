"""The bias model on a hand-worked case: every term, cold keys, and the stage ladder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratecraft.operators import bias
from ratecraft.operators.metrics import mae, rmse
from ratecraft.plans import model as model_jobs
from tests.conftest import data_dir

DAY = 86400
PARAMS = bias.BiasParams(l1=1.0, l2=2.0, width=10.0, a=-0.01, b=0.5)


@pytest.fixture(scope="module")
def fitted(spark):
    titles = spark.createDataFrame([(10, "T10", "A|B"), (20, "T20", "B"), (30, "T30", "C"), (40, "T40", "A|Z")],
                                   "item_id bigint, title string, genres string")
    train = spark.createDataFrame(
        [(u, i, float(r), d * DAY) for u, i, r, d in
         [(1, 10, 5, 0), (1, 20, 3, 20), (2, 10, 4, 10), (2, 30, 2, 30), (3, 10, 3, 11), (3, 20, 1, 41)]],
        "user_id bigint, item_id bigint, rating double, epoch_s bigint")
    return bias.fit_bias_model(train, titles, PARAMS), spark


def _rows(df, key, cols):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: tuple(r[c] for c in cols) for r in df.collect()}


def test_terms(fitted):
    m, _ = fitted
    assert m.mu == pytest.approx(3.0)
    items = _rows(m.items, ["item_id"], ["b_item", "first_s"])
    assert items[10] == pytest.approx((0.75, 0))
    assert items[20] == pytest.approx((-0.666667, 20 * DAY), abs=1e-6)
    assert items[30] == pytest.approx((-0.5, 30 * DAY))
    users = _rows(m.users, ["user_id"], ["b_user", "mean_s"])
    assert users[1] == pytest.approx((0.479167, 10 * DAY), abs=1e-6)
    assert users[2] == pytest.approx((-0.0625, 20 * DAY), abs=1e-6)
    assert users[3] == pytest.approx((-0.520833, 26 * DAY), abs=1e-6)
    bins = _rows(m.item_bins, ["item_id", "bin"], ["b_bin"])
    expected = {(10, 1): 0.541667, (10, 2): -0.229167, (20, 1): 0.1875, (20, 3): -0.8125, (30, 1): -0.4375}
    assert set(bins) == set(expected)
    for k, v in expected.items():
        assert bins[k][0] == pytest.approx(v, abs=1e-6)
    genres = _rows(m.genres, ["genre"], ["n", "b_genre"])
    assert genres["A"] == pytest.approx((3, -0.033992), abs=1e-6)
    assert genres["B"] == pytest.approx((5, -0.006325), abs=1e-6)
    assert genres["C"] == pytest.approx((1, 0.031623), abs=1e-6)


def test_genre_sum_covers_every_catalogue_item(fitted):
    m, _ = fitted
    sums = _rows(m.genre_sums, ["item_id"], ["genre_sum"])
    assert sums[40][0] == pytest.approx(-0.033992, abs=1e-6)
    assert sums[10][0] == pytest.approx(-0.033992 - 0.006325, abs=1e-6)
    assert set(sums) == {10, 20, 30, 40}


def test_cold_start_predictions(fitted):
    m, spark = fitted
    rows = spark.createDataFrame(
        [(u, i, float(r), d * DAY) for u, i, r, d in [(1, 30, 3, 26), (2, 20, 2.5, 36), (3, 40, 4, 30), (9, 10, 4, 5)]],
        "user_id bigint, item_id bigint, rating double, epoch_s bigint")
    preds = m.predict_cold(rows)
    got = _rows(preds, ["user_id", "item_id"], ["prediction"])
    assert got[(1, 30)][0] == pytest.approx(2.533289, abs=1e-6)
    assert got[(2, 20)][0] == pytest.approx(2.224509, abs=1e-6)
    assert got[(3, 40)][0] == pytest.approx(2.425175, abs=1e-6)
    assert got[(9, 10)][0] == pytest.approx(4.251350, abs=1e-6)
    err = preds.agg(rmse("rating", "prediction"), mae("rating", "prediction")).first()
    assert err[0] == pytest.approx(0.842165, abs=1e-6)
    assert err[1] == pytest.approx(0.642094, abs=1e-6)


def test_pattern_token_without_a_match_keeps_its_row(spark):
    titles = spark.createDataFrame([(1, "Cash$|War")], "item_id bigint, genres string")
    sums = spark.createDataFrame([(1, 2, 1.0)], "item_id bigint, n bigint, s double")
    words = spark.createDataFrame([("Cash$",), ("War",)], "genre string")
    got = {r.genre: (r.n, r.b_genre) for r in bias.genre_effects_regex(sums, titles, words).collect()}
    assert got == {"Cash$": (0, None), "War": (2, 0.5)}


def test_stage_predictions_add_terms_in_order(fitted):
    m, spark = fitted
    rows = spark.createDataFrame([(1, 30, 3.0, 26 * DAY), (2, 20, 2.5, 36 * DAY)],
                                 "user_id bigint, item_id bigint, rating double, epoch_s bigint")
    p = {(r.user_id, r.item_id): r for r in m.predict_stages(rows).collect()}
    r = p[(2, 20)]
    assert r.pred1 == pytest.approx(3.0)
    assert r.pred3 == pytest.approx(3.0 - 0.666667, abs=1e-6)
    assert r.pred6 == pytest.approx(r.pred5)  # bin 2 of item 20 was never fitted
    assert r.pred7 - r.pred6 == pytest.approx(-0.04, abs=1e-9)
    assert r.pred8 - r.pred7 == pytest.approx(-0.006325, abs=1e-6)


def test_zero_penalty_gives_plain_means(spark):
    train = spark.createDataFrame([(1, 1, 5.0, 0), (2, 1, 3.0, 0), (1, 2, 1.0, 0)],
                                  "user_id bigint, item_id bigint, rating double, epoch_s bigint")
    mu, _ = bias.global_mean(train)
    items = bias.item_effects(train, mu, 0.0)
    for r in items.collect():
        assert r.b_item == pytest.approx(r.b_item0)
    assert _rows(items, ["item_id"], ["b_item"])[1][0] == pytest.approx(4.0 - 3.0)
    assert train.agg(F.count("*")).first()[0] == 3


def test_coldness_cells_cover_the_holdout(spark):
    d = data_dir("sf0.001")
    cells = {(r.user_seen, r.item_seen): r for r in model_jobs.validation_by_coldness(spark, d).collect()}
    total = model_jobs.final_validation(spark, d).first()
    assert sum(r.n for r in cells.values()) == total.n
    assert sum(r.n for k, r in cells.items() if k != (True, True)) == total.n_cold
    assert all(r.rmse >= r.mae for r in cells.values())
