"""The back-test by year equals one separately fitted model for each year."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ratecraft.operators import backtest, bias

YEAR_S = 31_557_600


@pytest.fixture
def save():
    return lambda df, name: df


def _rows(spark):
    rng = random.Random(5)
    pairs = {(u, i): (u, i, rng.randint(1, 10) / 2, (30 + max(u // 7, i // 5, rng.randint(0, 2))) * YEAR_S + rng.randint(0, 30_000_000))
             for u in range(20) for i in range(14) if rng.random() < 0.6}
    ratings = spark.createDataFrame(list(pairs.values()), "user_id long, item_id long, rating double, epoch_s long")
    titles = spark.createDataFrame([(i, f"T{i}", "|".join("ABC"[: i % 4])) for i in range(12)], "item_id long, title string, genres string")
    return ratings, titles


def test_each_year_is_scored_by_a_model_of_the_years_before(spark, save):
    ratings, titles = _rows(spark)
    params = bias.BiasParams(width=200.0, a=-0.05)
    got = {r.year: r for r in backtest.backtest_by_year(ratings, titles, save, params).collect()}
    dated = ratings.withColumn("year", backtest.calendar_year())
    years = sorted(r.year for r in dated.select("year").distinct().collect())
    assert sorted(got) == years[1:] and len(years) == 3
    for year in years[1:]:
        train, test = dated.where(F.col("year") < year), dated.where(F.col("year") == year)
        scored = bias.fit_bias_model(train, titles, params).predict_cold(test).toPandas()
        error = scored.rating - scored.prediction
        known = train.toPandas()
        cold = ~(scored.user_id.isin(known.user_id) & scored.item_id.isin(known.item_id))
        r = got[year]
        assert (r.n_train, r.n, r.n_cold) == (len(known), len(scored), cold.sum())
        assert [r.naive_rmse, r.rmse, r.mae] == pytest.approx(
            [((scored.rating - known.rating.mean()) ** 2).mean() ** 0.5, (error ** 2).mean() ** 0.5, error.abs().mean()], rel=1e-9)


def test_later_years_change_no_earlier_row(spark, save):
    ratings, titles = _rows(spark)
    full = backtest.backtest_by_year(ratings, titles, save).orderBy("year").collect()
    cut = full[-1].year
    fewer = backtest.backtest_by_year(ratings.where(backtest.calendar_year() < cut), titles, save).orderBy("year").collect()
    assert len(fewer) == len(full) - 1
    for a, b in zip(fewer, full):
        assert tuple(a) == pytest.approx(tuple(b), rel=1e-12)


def test_one_year_alone_gives_no_row(spark, save):
    ratings, titles = _rows(spark)
    first = ratings.agg(F.min(backtest.calendar_year())).first()[0]
    for rows in (ratings.where(backtest.calendar_year() == first), ratings.limit(0)):
        assert backtest.backtest_by_year(rows, titles, save).collect() == []
