"""Stratified splits against a brute-force ranking, with odd rows and repartitioned input."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from ratecraft.operators import clean, split


def _brute_force(rows, p, seed):
    ratings = sorted(r[2] for r in rows)
    n = len(ratings)
    qs = [float(np.quantile(ratings, f)) for f in (0.25, 0.5, 0.75)]
    breaks = sorted({q for q in qs if q != ratings[0]})
    strata = {}
    for r in rows:
        s = sum(r[2] > b for b in breaks)
        strata.setdefault(s, []).append(r)
    held = set()
    for s, members in strata.items():
        members.sort(key=lambda r: hashlib.md5(f"{seed}:{r[0]}:{r[1]}".encode()).hexdigest())
        k = math.ceil(p * len(members))
        held.update((r[0], r[1]) for r in members[:k])
    assert n == len(rows)
    return held


def _rows(count, seed=7):
    rng = random.Random(seed)
    out = set()
    while len(out) < count:
        out.add((rng.randint(-50, 3000), rng.randint(1, 400)))
    stars = [0.5, 1, 2, 3, 3.5, 4, 4, 4, 4.5, 5, 5]
    return [(u, i, float(rng.choice(stars)), rng.randint(0, 10**9)) for u, i in sorted(out)]


def test_stratified_split_matches_brute_force(spark):
    rows = _rows(5000)
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, epoch_s bigint")
    for p, seed in [(0.1, 1), (0.2, 1978), (0.0, 3), (1.0, 4)]:
        got = {(r.user_id, r.item_id) for r in split.stratified_split(df, p, seed).where("held_out").collect()}
        assert got == _brute_force(rows, p, seed)


def test_split_independent_of_partitioning(spark):
    rows = _rows(3000, seed=11)
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, epoch_s bigint")
    a = {tuple(r) for r in split.stratified_split(df.repartition(1), 0.1, 1).select("user_id", "item_id", "held_out").collect()}
    b = {tuple(r) for r in split.stratified_split(df.repartition(13), 0.1, 1).select("user_id", "item_id", "held_out").collect()}
    assert a == b


def test_constant_ratings_form_one_stratum(spark):
    rows = [(u, 1, 4.0, 0) for u in range(40)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, epoch_s bigint")
    out = split.stratified_split(df, 0.1, 1)
    assert {r.stratum for r in out.collect()} == {0}
    assert out.where("held_out").count() == 4


def test_holdout_putback_and_warm_split_laws(spark):
    rows = _rows(2000, seed=5) + [(99999, 77777, 4.0, 1)]  # a user and an item seen once
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, epoch_s bigint")
    h = split.holdout_with_putback(df, 0.1, 1)
    assert h.count() == len(rows)
    dev = h.where("split = 'dev'")
    val = h.where("split = 'validation'")
    assert val.join(dev.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert val.join(dev.select("item_id").distinct(), "item_id", "left_anti").count() == 0
    assert h.where("user_id = 99999").first().split == "dev"
    w = split.warm_test_split(dev.drop("split", "held_out"), 0.2, 1978)
    assert w.count() == dev.count()
    train = w.where("split = 'train'")
    test = w.where("split = 'test'")
    assert test.join(train.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert test.join(train.select("item_id").distinct(), "item_id", "left_anti").count() == 0


def test_clean_keeps_latest_valid_row(spark):
    import datetime as dt

    t0 = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2001, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (1, 1, 3.0, 100, t0), (1, 1, 3.0, 100, t0),   # re-sent copy
        (1, 1, 4.0, 200, t0),                          # re-rate, later time wins
        (1, 1, 5.5, 300, t1),                          # off scale, ignored
        (2, 1, 2.0, 50, t0), (2, 1, 2.5, 50, t1),      # same time, later delivery wins
        (3, 1, None, 10, t0), (4, 1, 3.0, None, t0),   # invalid only: no row
    ]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, epoch_s bigint, received_at timestamp")
    got = {(r.user_id, r.item_id): (r.rating, r.epoch_s) for r in clean.clean_ratings(df).collect()}
    assert got == {(1, 1): (4.0, 200), (2, 1): (2.5, 50)}
    rej = {(r.user_id, r.reason, r.copies) for r in clean.rating_rejects(df).collect()}
    assert rej == {(1, "off_scale_rating", 1), (3, "null_rating", 1), (4, "null_time", 1)}
    rep = {(r.user_id, r.n_rows, r.n_values) for r in clean.repeated_pairs(df).collect()}
    assert rep == {(1, 2, 2), (2, 2, 2)}
