"""LOESS against a direct weighted least-squares solve, plus its fallbacks."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ratecraft.operators import smoothing


def _direct(x, y, x0, span=0.75):
    n = len(x)
    q = min(n, max(4, math.floor(span * n)))
    d = sorted(abs(v - x0) for v in x)
    h = d[q - 1]
    if h == 0:
        return float(np.mean([yy for xx, yy in zip(x, y) if xx == x0]))
    w = [(1 - (abs(v - x0) / h) ** 3) ** 3 if abs(v - x0) < h else 0.0 for v in x]
    if len({xx for xx, ww in zip(x, w) if ww > 0}) < 3:
        return sum(a * b for a, b in zip(w, y)) / sum(w)
    a = np.zeros((3, 3))
    b = np.zeros(3)
    for xx, yy, ww in zip(x, y, w):
        phi = np.array([1.0, xx - x0, (xx - x0) ** 2])
        a += ww * np.outer(phi, phi)
        b += ww * yy * phi
    return float(np.linalg.solve(a, b)[0])


def test_loess_matches_direct_solve(spark):
    rng = np.random.default_rng(1)
    x = np.sort(rng.uniform(0, 100, 60)).round(1)
    x[10] = x[11]  # repeated x
    y = np.sin(x / 10) + rng.normal(0, 0.1, 60)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    got = smoothing.loess(df, "x", "y").toPandas()
    for a, s in zip(got.x, got.smooth):
        assert s == pytest.approx(_direct(list(x), list(y), a), rel=1e-9, abs=1e-9)


def test_loess_fallbacks(spark):
    few = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (3.0, 5.0)], "x double, y double")
    assert [r.smooth for r in smoothing.loess(few, "x", "y").collect()] == [2.0, 3.0, 5.0]
    ties = spark.createDataFrame([(1.0, 1.0)] * 6 + [(2.0, 3.0), (3.0, 4.0)], "x double, y double")
    out = {(r.x, r.smooth) for r in smoothing.loess(ties, "x", "y").collect()}
    assert (1.0, 1.0) in out


@pytest.mark.parametrize("blocks", [None, 1, 60])
def test_many_skewed_points_match_direct_solve(spark, blocks):
    """Most points lie close together and some far out; blocks above 14 points are replaced by stand-ins."""
    rng = np.random.default_rng(8)
    x = np.exp(rng.normal(0, 2, 3000)).round(3)
    y = 3 + np.sin(np.log(x)) + rng.normal(0, 0.3, 3000)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    got = {r.x: r.smooth for r in smoothing.loess(df, "x", "y", blocks=blocks).collect()}
    for a in [x.min(), x.max(), *rng.choice(x, 60)]:
        assert got[a] == pytest.approx(smoothing_by_lstsq(x, y, a), rel=1e-9, abs=1e-9)


def smoothing_by_lstsq(x, y, x0):
    """All points at once, with a decomposition that keeps more digits than the normal equations."""
    d = np.abs(x - x0)
    h = np.sort(d)[math.floor(0.75 * len(x)) - 1]
    w = np.where(d < h, (1 - np.minimum(d / h, 1) ** 3) ** 3, 0)
    t = (x - np.average(x, weights=w)) / h
    t0 = (x0 - np.average(x, weights=w)) / h
    t, t0 = t / np.abs(t[w > 0]).max(), t0 / np.abs(t[w > 0]).max()
    coefficients, *_ = np.linalg.lstsq(np.sqrt(w)[:, None] * np.stack([t ** 0, t, t * t], 1), np.sqrt(w) * y, rcond=None)
    return coefficients @ [1, t0, t0 * t0]


def test_points_without_x_or_y(spark):
    rows = [(float(k), float(k * k)) for k in range(8)] + [(None, 5.0), (3.5, None)]
    found = {(r.x, r.y): r.smooth for r in smoothing.loess(spark.createDataFrame(rows, "x double, y double"), "x", "y").collect()}
    assert found[None, 5.0] == 5 and found[3.5, None] == pytest.approx(12.25) and len(found) == 10
    assert smoothing.loess(spark.createDataFrame([], "x double, y double"), "x", "y").count() == 0
