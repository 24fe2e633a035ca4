"""Exploratory aggregates: histograms, ranks, profiles and time trends.

Every chart of the analysis is returned as the table of numbers behind it.
Row-level work is a grouped aggregate with partial aggregation; anything that
needs a global order (ranks, histogram ranges) runs on the small aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.columns import nearest_month_start, nearest_sunday
from ratecraft.operators.sizing import bounded_broadcast


def competition_rank(df: DataFrame, col: str, rank_col: str = "rank") -> DataFrame:
    """Add ``rank = 1 + number of rows with a larger value`` (ties share a rank).

    The window runs over the distinct values only (their frequencies), which is
    far smaller than the rows, and the result is joined back.
    """
    freq = df.groupBy(col).agg(F.count(F.lit(1)).alias("_f"))
    w = Window.orderBy(F.col(col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = freq.select(col, (F.coalesce(F.sum("_f").over(w), F.lit(0)) + 1).cast("int").alias(rank_col))
    return df.join(bounded_broadcast(ranks), col)


def centred_histogram(values: DataFrame, key: str, x: str, bins: int) -> DataFrame:
    """Per key: bins of width ``(max - min) / (bins - 1)`` centred on multiples of the width, right-closed.

    A value goes to ``j = ceil(x / w - 0.5)``; every bin from the lowest to the
    highest used is returned, empty ones with n = 0.  When max equals min there
    is one bin centred on that value.  Output: key, center, n.
    """
    stats = values.groupBy(key).agg(F.min(x).alias("_lo"), F.max(x).alias("_hi")).withColumn(
        "_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins - 1))
    )
    tagged = values.where(F.col(x).isNotNull()).join(F.broadcast(stats), key).withColumn(
        "_j", F.when(F.col("_w") > 0, F.ceil(F.col(x) / F.col("_w") - F.lit(0.5))).otherwise(F.lit(0)).cast("bigint")
    )
    counts = tagged.groupBy(key, "_j").agg(F.count(F.lit(1)).alias("n"))
    span = counts.groupBy(key).agg(F.min("_j").alias("_a"), F.max("_j").alias("_b"))
    grid = span.select(key, F.explode(F.sequence("_a", "_b")).alias("_j"))
    return (
        grid.join(counts, [key, "_j"], "left")
        .join(F.broadcast(stats), key)
        .select(
            F.col(key).alias("key"),
            F.when(F.col("_w") > 0, F.col("_j") * F.col("_w")).otherwise(F.col("_lo")).alias("center"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        )
    )


def fixed_histogram(values: DataFrame, x: str, width: float, origin: float = 0.0) -> DataFrame:
    """Right-closed bins ``(o + (j-1)w, o + jw]`` from the one holding the minimum to the one holding the maximum."""
    j = F.ceil((F.col(x) - F.lit(float(origin))) / F.lit(float(width))).cast("bigint")
    counts = values.where(F.col(x).isNotNull()).groupBy(j.alias("_j")).agg(F.count(F.lit(1)).alias("n"))
    grid = counts.agg(F.min("_j").alias("_a"), F.max("_j").alias("_b")).select(
        F.explode(F.sequence("_a", "_b")).alias("_j")
    )
    lower = F.lit(float(origin)) + (F.col("_j") - 1) * F.lit(float(width))
    upper = F.lit(float(origin)) + F.col("_j") * F.lit(float(width))
    return grid.join(counts, "_j", "left").select(
        lower.alias("lower"), upper.alias("upper"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def rating_trend(rows: DataFrame, unit: str = "week") -> DataFrame:
    """Mean rating per nearest Sunday ('week') or nearest first of the month ('month')."""
    period = nearest_sunday("epoch_s") if unit == "week" else nearest_month_start("epoch_s")
    return (
        rows.groupBy(period.alias("_p"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
        .select(F.timestamp_seconds("_p").alias("period"), "n", "mean_rating")
    )


NUMERIC_TYPES = {"bigint", "double", "int"}


#: Cells that a range of values is cut into, in each pass of :func:`values_at`.
CELLS = 1024


def values_at(df: DataFrame, places: dict[str, set[int]]) -> dict[str, dict[int, float]]:
    """The values at the given places (from 0) of each column's sorted values, nulls left out; values are finite.

    Each pass counts the values in equal cells of a range and keeps only the cell that holds the place, from its
    smallest to its largest value, until these are the same.  So nothing is sorted, no task holds all distinct values,
    and only counts of cells are collected.  Whole numbers below a billion take three passes.
    """
    found: dict[str, dict[int, float]] = {c: {} for c in places}
    ends = df.agg(*[f(F.col(c).cast("double")) for c in places for f in (F.min, F.max)]).first() if places else []
    # (column, smallest, largest) -> the wanted places, with the number of values before the range
    ranges = {(c, ends[2 * i], ends[2 * i + 1]): [(p, 0) for p in wanted] for i, (c, wanted) in enumerate(places.items()) if wanted}
    while ranges:
        for key in [k for k in ranges if k[1] == k[2]]:
            found[key[0]].update({p: key[1] for p, _ in ranges.pop(key)})
        if not ranges:
            break
        cells = []
        for k, (c, low, high) in enumerate(ranges):
            v = F.col(c).cast("double")
            cell = F.least(F.floor((v - F.lit(low)) / F.lit(high - low) * F.lit(CELLS)), F.lit(CELLS - 1))
            cells.append(F.when(v.between(low, high), F.struct(F.lit(k).alias("range"), cell.alias("cell"), v.alias("v"))))
        counted = (
            df.select(F.inline(F.array_compact(F.array(*cells)))).groupBy("range", "cell")
            .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect()
        )
        narrower: dict[tuple, list] = {}
        for k, ((c, _, _), wanted) in enumerate(ranges.items()):
            row_cells = sorted((r for r in counted if r["range"] == k), key=lambda r: r["cell"])
            for place, before in wanted:
                for r in row_cells:
                    if place < before + r["n"]:
                        narrower.setdefault((c, r["low"], r["high"]), []).append((place, before))
                        break
                    before += r["n"]
        ranges = narrower
    return found


def exact_quartiles(df: DataFrame, columns: list[str]) -> dict[str, list[float | None]]:
    """First quartile, median and third quartile of each column, interpolated linearly between neighbouring values."""
    counts = df.agg(*[F.count(c) for c in columns]).first() if columns else []
    at = {c: [(n - 1) * f for f in (0.25, 0.5, 0.75)] if n else [] for c, n in zip(columns, counts)}
    values = values_at(df, {c: {q for p in where for q in (math.floor(p), math.ceil(p))} for c, where in at.items()})
    between = lambda v, p: v[math.floor(p)] + (v[math.ceil(p)] - v[math.floor(p)]) * (p - math.floor(p))
    return {c: [between(values[c], p) for p in where] or [None] * 3 for c, where in at.items()}


def column_profile(df: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """One row per column: type, min, q1, median, mean, q3, max (numeric columns) and missing count.

    Exact quartiles are found by :func:`exact_quartiles` in a few passes.  With ``approx_accuracy`` they use ``percentile_approx``, whose
    rank error is at most ``n / accuracy``, for columns with many distinct values.
    """
    types = dict(df.dtypes)
    quartiles = {} if approx_accuracy else exact_quartiles(df, [c for c in df.columns if types[c] in NUMERIC_TYPES])
    aggs = []
    for c in df.columns:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__miss"))
        if types[c] in NUMERIC_TYPES:
            v = F.col(c).cast("double")
            if approx_accuracy:
                q = F.percentile_approx(v, [0.25, 0.5, 0.75], approx_accuracy)
            else:
                q = F.array(*[F.lit(x).cast("double") for x in quartiles[c]])
            aggs += [
                F.min(v).alias(f"{c}__min"),
                q.alias(f"{c}__q"),
                F.avg(v).alias(f"{c}__mean"),
                F.max(v).alias(f"{c}__max"),
            ]
    wide = df.agg(*aggs)
    rows = []
    for c in df.columns:
        numeric = types[c] in NUMERIC_TYPES
        def stat(name, idx=None, c=c, numeric=numeric):
            if not numeric:
                return F.lit(None).cast("double")
            col = F.col(f"{c}__{name}")
            return col[idx].cast("double") if idx is not None else col.cast("double")
        rows.append(F.struct(
            F.lit(c).alias("column"),
            F.lit(types[c]).alias("type"),
            stat("min").alias("min"),
            stat("q", 0).alias("q1"),
            stat("q", 1).alias("median"),
            stat("mean").alias("mean"),
            stat("q", 2).alias("q3"),
            stat("max").alias("max"),
            F.col(f"{c}__miss").cast("bigint").alias("n_missing"),
        ))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def dataset_shape(rows: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """Rows, distinct users and items, possible pairs and density."""
    if approx_rsd:
        users = F.approx_count_distinct("user_id", approx_rsd)
        items = F.approx_count_distinct("item_id", approx_rsd)
    else:
        users = F.count_distinct("user_id")
        items = F.count_distinct("item_id")
    agg = rows.agg(F.count(F.lit(1)).alias("n_rows"), users.alias("n_users"), items.alias("n_items"))
    possible = F.col("n_users") * F.col("n_items")
    return agg.select(
        "n_rows", "n_users", "n_items", possible.cast("bigint").alias("n_possible"),
        F.when(possible > 0, F.col("n_rows") / possible.cast("double")).alias("density"),
    )


def box_stats(values: DataFrame, key: str, x: str) -> DataFrame:
    """Per key: count, quartiles, 1.5-IQR whiskers (as observed values) and the number of outliers."""
    q = values.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.percentile(F.col(x).cast("double"), [0.25, 0.5, 0.75]).alias("_q"),
    ).select(key, "n_items", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    fences = q.select(
        key,
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    flagged = values.join(bounded_broadcast(fences), key)
    inside = (F.col(x) >= F.col("_lo")) & (F.col(x) <= F.col("_hi"))
    whiskers = flagged.groupBy(key).agg(
        F.min(F.when(inside, F.col(x))).alias("lower_whisker"),
        F.max(F.when(inside, F.col(x))).alias("upper_whisker"),
        F.count(F.when(~inside, 1)).alias("n_outliers"),
    )
    return q.join(whiskers, key)
