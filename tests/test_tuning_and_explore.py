"""Batched sweeps equal separate fits; profiles and histograms equal direct computations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratecraft.operators import bias, explore, tuning


@pytest.fixture(scope="module")
def train_test(spark):
    rng = np.random.default_rng(4)
    rows = set()
    while len(rows) < 1500:
        rows.add((int(rng.integers(1, 120)), int(rng.integers(1, 40))))
    data = [(u, i, float(rng.integers(1, 11)) / 2, int(9e8 + rng.integers(0, 4e8))) for u, i in sorted(rows)]
    df = spark.createDataFrame(data, "user_id bigint, item_id bigint, rating double, epoch_s bigint")
    held = (F.col("user_id") * 31 + F.col("item_id")) % 5 == 0
    train = df.where(~held)
    test = (
        df.where(held)
        .join(train.select("item_id").distinct(), "item_id", "left_semi")
        .join(train.select("user_id").distinct(), "user_id", "left_semi")
    )
    return train, test


def _refit_rmse(train, test, params, stage):
    titles = train.sparkSession.createDataFrame([], "item_id bigint, title string, genres string")
    m = bias.fit_bias_model(train, titles, params)
    preds = m.predict_stages(test)
    return preds.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col(f"pred{stage}"), 2)))).first()[0]


def test_item_lambda_sweep_equals_refits(train_test):
    train, test = train_test
    table = {r.position: r.rmse for r in tuning.sweep_item_lambda(train, test, [0.0, 3.0]).collect()}
    for k, l1 in enumerate([0.0, 3.0]):
        assert table[k] == pytest.approx(_refit_rmse(train, test, bias.BiasParams(l1=l1), 3), rel=1e-10)


def test_bin_width_and_drift_sweeps_equal_refits(spark, train_test):
    train, test = train_test
    widths = [200.0, 780.0]
    t = {r.position: r.rmse for r in tuning.sweep_bin_width(train, test, 2.75, 5.0, widths).collect()}
    for k, w in enumerate(widths):
        assert t[k] == pytest.approx(_refit_rmse(train, test, bias.BiasParams(width=w), 6), rel=1e-10)
    r6 = tuning.stage6_test_residuals(train, test, 2.75, 5.0, 780.0)
    scales = [-0.002, 0.0]
    t = {r.position: r.rmse for r in tuning.sweep_drift_scale(r6, 0.4, scales).collect()}
    for k, a in enumerate(scales):
        assert t[k] == pytest.approx(_refit_rmse(train, test, bias.BiasParams(a=a), 7), rel=1e-10)
    ties = tuning.sweep_drift_exponent(r6, 0.0, [0.0, 0.5, 1.0]).collect()
    assert [r.chosen for r in sorted(ties, key=lambda r: r.position)] == [True, False, False]


def test_column_profile_matches_numpy(spark):
    df = spark.createDataFrame([(1, 1.0, "a"), (2, None, None), (4, 4.0, "b"), (8, 8.0, "c")],
                               "k bigint, v double, s string")
    prof = {r.column: r for r in explore.column_profile(df).collect()}
    assert (prof["k"].q1, prof["k"].median, prof["k"].q3) == (1.75, 3.0, 5.0)
    assert prof["v"].n_missing == 1 and prof["v"].mean == pytest.approx(13 / 3)
    assert prof["s"].type == "string" and prof["s"].min is None and prof["s"].n_missing == 1
    approx = {r.column: r for r in explore.column_profile(df, approx_accuracy=10_000).collect()}
    assert approx["k"].median in (2.0, 4.0) and approx["k"].n_missing == 0


def test_centred_histogram_brute_force(spark):
    vals = [0.1, 0.2, 0.95, -0.3, 0.5, 0.5]
    df = spark.createDataFrame([("t", v) for v in vals] + [("one", 2.0), ("one", 2.0)], "key string, x double")
    got = {(r.key, round(r.center, 12)): r.n for r in explore.centred_histogram(df, "key", "x", 10).collect()}
    w = (0.95 + 0.3) / 9
    expected = {}
    js = [int(np.ceil(v / w - 0.5)) for v in vals]
    for j in range(min(js), max(js) + 1):
        expected[("t", round(j * w, 12))] = js.count(j)
    expected[("one", 2.0)] = 2
    assert got == expected


def test_competition_rank_keeps_ties(spark):
    df = spark.createDataFrame([("a", 9), ("b", 7), ("c", 7), ("d", 3)], "k string, n bigint")
    ranks = {r.k: r.rank for r in explore.competition_rank(df, "n").collect()}
    assert ranks == {"a": 1, "b": 2, "c": 2, "d": 4}


def test_quartiles_by_counting_ranges_equal_sorting(spark):
    rng = np.random.default_rng(3)
    columns = {"spread": rng.integers(-10**12, 10**12, 500), "skewed": 10.0 ** rng.integers(-9, 9, 500) * rng.random(500),
               "few": rng.integers(1, 4, 500), "same": np.full(500, 7)}
    frame = pd.DataFrame(columns)
    rows = spark.createDataFrame(frame).withColumn("empty", F.lit(None).cast("double"))
    found = explore.exact_quartiles(rows, rows.columns)
    assert found.pop("empty") == [None] * 3
    for c, quartiles in found.items():
        assert quartiles == pytest.approx(list(np.quantile(frame[c], [0.25, 0.5, 0.75])), rel=1e-12)
    assert explore.exact_quartiles(rows.limit(0), ["few"]) == {"few": [None] * 3}
