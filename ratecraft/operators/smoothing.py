"""Local quadratic regression (LOESS) of a curve with any number of points.

Each fitted point uses the nearest ``span`` share of all points, with tricube weights.  On either side of
the fitted point such a weight is a polynomial of the distance.  So a block of neighbouring points that lies
wholly on one side and within reach can be replaced by ``NODES`` others that give the same sums for all
polynomials of that degree.  Every task gets these few stand-ins of all blocks.  The points themselves are
only sent to the few blocks whose windows begin, end or change sides among them.

With about the square root of the points as the number of blocks, a fit costs about as much as two blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.session import Workspace, ship_package

#: A weight has degree 9, and the sums for a quadratic fit multiply it by up to the fourth power.
NODES = 9 + 4 + 1
MAX_BLOCKS = 4096
SLICE = 256


def stand_ins(x: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Other places and sums with the same total of ``sums * f(x)`` for every polynomial ``f`` of degree below ``NODES``.

    Each f is written as a sum of its values at Chebyshev nodes, times polynomials that don't depend on f."""
    if len(x) <= NODES:
        return x, sums
    middle, half = (x[0] + x[-1]) / 2, (x[-1] - x[0]) / 2
    degrees, angles = np.arange(NODES)[:, None], (np.arange(NODES) + 0.5) * np.pi / NODES
    at_nodes, at_points = np.cos(degrees * angles), np.cos(degrees * np.arccos(np.clip((x - middle) / half, -1, 1)))
    at_nodes[0] /= 2
    return middle + half * np.cos(angles), 2 / NODES * at_nodes.T @ (at_points @ sums)


def reach(low: np.ndarray, high: np.ndarray, n: np.ndarray, q: int, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Which blocks lie wholly within the windows of all points of ``block``, and which may hold a border of one."""
    least = np.maximum(0, np.maximum(low - high[block], low[block] - high))
    most = np.maximum(high - low[block], high[block] - low)
    nearest, farthest = (d[o][np.searchsorted(np.cumsum(n[o]), q)] for d, o in ((d, np.argsort(d)) for d in (least, most)))
    inside = most < nearest
    inside[block] = False
    return inside, ~inside & (least <= farthest)


def fit_at(x0: np.ndarray, q: int, near: tuple[np.ndarray, ...], far: tuple[np.ndarray, ...], n_far: int) -> np.ndarray:
    """The fits at ``x0`` from nearby points and stand-ins for ``n_far`` others; both are places, counts and sums of y."""
    distance = np.abs(near[0] - x0[:, None])
    order = np.argsort(distance, 1)
    place = (np.cumsum(near[1][order], 1) < q - n_far).sum(1)
    h = np.take_along_axis(distance, np.take_along_axis(order, place[:, None], 1), 1)

    x, n, y = (np.concatenate(c) for c in zip(near, far))
    u = np.abs(x - x0[:, None]) / np.where(h > 0, h, 1)
    weight = np.where(h > 0, np.where(u < 1, (1 - u ** 3) ** 3, 0), u == 0)
    n, y = weight * n, weight * y
    total, mean_y = n.sum(1), y.sum(1) / n.sum(1)
    # polynomials that are orthogonal under the weights, so that windows far from their point lose no digits
    middle = (n * x).sum(1) / total
    z = x - middle[:, None]
    width = np.sqrt(np.maximum((n * z ** 2).sum(1) / total, 0))
    z /= np.where(width > 0, width, 1)[:, None]
    skew, kurtosis = (n * z ** 3).sum(1) / total, (n * z ** 4).sum(1) / total
    slope, bend = (y * z).sum(1) / total, (y * z ** 2).sum(1) / total
    z0 = (x0 - middle) / np.where(width > 0, width, 1)
    size = kurtosis - skew ** 2 - 1
    curve = (z0 ** 2 - skew * z0 - 1) * (bend - skew * slope - mean_y) / np.where(size > 0, size, 1)
    return np.where((n != 0).sum(1) >= 3, mean_y + slope * z0 + curve, mean_y)


def loess(points: DataFrame, x: str, y: str, span: float = 0.75, out: str = "smooth", blocks: int | None = None) -> DataFrame:
    """Add ``out``, the LOESS fit at each point's x, to every row of ``points``.

    Fewer than four points, or a null x: the fit equals y.  Points with a null y are fitted, but count for none."""
    work = Workspace(points.sparkSession)
    merged = points.where(F.col(x).isNotNull()).groupBy(F.col(x).cast("double").alias("x")).agg(
        F.count(y).alias("n"), F.coalesce(F.sum(F.col(y).cast("double")), F.lit(0.0)).alias("y"))
    merged = work.save(merged, "points")
    total, distinct = merged.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    if total < 4:
        return points.withColumn(out, F.col(y).cast("double"))
    q = min(total, max(4, math.floor(span * total)))
    blocks = blocks or min(MAX_BLOCKS, math.isqrt(distinct))
    placed = work.save(merged.repartitionByRange(blocks, "x").withColumn("block", F.spark_partition_id()), "blocks")

    def summarize(points: pd.DataFrame) -> pd.DataFrame:
        points = points.sort_values("x")
        places, sums = stand_ins(points["x"].to_numpy(), points[["n", "y"]].to_numpy(float))
        return pd.DataFrame({"block": points["block"].iloc[0], "x": places, "n": sums[:, 0], "y": sums[:, 1],
                             "low": points["x"].iloc[0], "high": points["x"].iloc[-1], "size": points["n"].sum()})

    ship_package(points.sparkSession)
    found = placed.groupBy("block").applyInPandas(
        summarize, "block int, x double, n double, y double, low double, high double, size long").toPandas()  # NODES rows a block at most
    known = found.drop_duplicates("block").sort_values("block").reset_index(drop=True)
    low, high, size = (known[c].to_numpy() for c in ("low", "high", "size"))
    wanted = [(int(known["block"][b]), int(known["block"][s])) for b in range(len(known)) for s in np.flatnonzero(reach(low, high, size, q, b)[1])]
    wanted = points.sparkSession.createDataFrame(wanted, "target int, block int")
    shared = points.sparkSession.sparkContext.broadcast((found, known["block"].to_numpy(), low, high, size))

    def fit(points: pd.DataFrame) -> pd.DataFrame:
        found, numbers, low, high, size = shared.value
        target = points["target"].iloc[0]
        inside = reach(low, high, size, q, int(np.searchsorted(numbers, target)))[0]
        far = found[found["block"].isin(numbers[inside])]
        own = points.loc[points["block"] == target, "x"].to_numpy()
        near, far = ([f[c].to_numpy(float) for c in ("x", "n", "y")] for f in (points, far))
        fits = [fit_at(own[k:k + SLICE], q, near, far, int(size[inside].sum())) for k in range(0, len(own), SLICE)]
        return pd.DataFrame({"x": own, "fit": np.concatenate(fits)})

    fits = placed.join(F.broadcast(wanted), "block").groupBy("target").applyInPandas(fit, "x double, fit double")
    return points.join(fits.withColumnsRenamed({"x": "fit_x", "fit": out}), F.col(x).cast("double") == F.col("fit_x"), "left").select(
        *points.columns, F.when(F.col(x).isNull(), F.col(y).cast("double")).otherwise(F.col(out)).alias(out))
