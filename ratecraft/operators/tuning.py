"""Batched parameter sweeps of the bias model.

Refitting the model for every candidate would scan the training data once per
candidate.  Instead each sweep reduces the data to sums once and evaluates all
candidates from them in a single aggregate, one output column per candidate:

* item penalty ``l1``: per item, training ``(n, s)`` and test ``(m, sum e, sum e^2)``
  with ``e = r - mu``; the squared error of item i is
  ``sum e^2 - 2 b sum e + m b^2`` with ``b = s / (n + l1)``;
* user penalty ``l2``: the same per user, ``e = r - mu - b_item``;
* bin width: every row carries one bin per candidate width (a bounded fan-out
  of the grid size), per (width, item, bin) sums are formed on both sides and
  joined; an unfitted test bin adds 0;
* drift scale and exponent: the stage-6 residual of every test row is formed
  once, and each candidate's squared error is summed directly.

A candidate table has one row per candidate: position, value, rmse, chosen.
Exactly one row is chosen: the smallest rmse rounded to ten places, the lowest
position among ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.columns import days_between, time_bin, user_drift
from ratecraft.operators import bias
from ratecraft.operators.sizing import bounded_broadcast


def grid(start: float, step: float, count: int) -> list[float]:
    """``start + step * k`` for k = 0..count-1 (an inclusive arithmetic sequence)."""
    return [start + step * k for k in range(count)]


ITEM_LAMBDA_GRID = grid(0.0, 0.25, 41)
USER_LAMBDA_GRID = grid(4.0, 1.0, 12)
BIN_WIDTH_GRID = grid(480.0, 100.0, 5)
BIN_WIDTH_FINE_GRID = grid(380.0, 50.0, 10)
DRIFT_SCALE_GRID = grid(-0.0025, 0.0005, 7)
DRIFT_EXPONENT_GRID = grid(0.0, 0.2, 6)


def candidate_table(wide: DataFrame, name: str, values: list[float]) -> DataFrame:
    """Turn one row of ``sse{k}`` and ``m`` columns into the candidate table with the choice flag."""
    rows = F.array(*[
        F.struct(
            F.lit(k).cast("int").alias("position"),
            F.lit(float(v)).alias(name),
            F.sqrt(F.col(f"sse{k}") / F.col("m")).alias("rmse"),
        )
        for k, v in enumerate(values)
    ])
    table = wide.select(F.explode(rows).alias("c")).select("c.*")
    order = Window.orderBy(F.asc_nulls_last(F.round("rmse", 10)), "position")
    return table.withColumn("chosen", F.row_number().over(order) == 1)


def _sse_from_sums(values: list[float], n_col: str, s_col: str, bias_of) -> list[F.Column]:
    """Per-candidate sums of ``se2 - 2 b se1 + m b^2`` over keyed test sums."""
    cols = []
    for k, v in enumerate(values):
        b = bias_of(F.col(s_col), F.col(n_col), F.lit(float(v)))
        cols.append(F.sum(F.col("se2") - 2 * b * F.col("se1") + F.col("m") * b * b).alias(f"sse{k}"))
    return cols


def _test_sums(test: DataFrame, key: str, e: F.Column) -> DataFrame:
    return test.groupBy(key).agg(
        F.count(F.lit(1)).alias("m"), F.sum(e).alias("se1"), F.sum(e * e).alias("se2")
    )


def sweep_item_lambda(train: DataFrame, test: DataFrame, values: list[float] = ITEM_LAMBDA_GRID) -> DataFrame:
    """Stage-3 test RMSE (mu + b_item) for every item penalty in ``values``."""
    mu, _ = bias.global_mean(train)
    items = bias.item_sums(train, mu)
    t = _test_sums(test, "item_id", F.col("rating") - F.lit(mu))
    joined = t.join(bounded_broadcast(items), "item_id")
    wide = joined.agg(F.sum("m").alias("m"), *_sse_from_sums(values, "n", "s", lambda s, n, l: s / (n + l)))
    return candidate_table(wide, "l1", values)


def sweep_user_lambda(train: DataFrame, test: DataFrame, l1: float,
                      values: list[float] = USER_LAMBDA_GRID) -> DataFrame:
    """Stage-5 test RMSE (mu + b_item + b_user) for every user penalty in ``values``."""
    mu, _ = bias.global_mean(train)
    items = bias.item_effects(train, mu, l1)
    n_items = items.count()
    users = bias.user_sums(train, items, mu, n_items)
    it = bounded_broadcast(items.select("item_id", "b_item"), n_items)
    t = _test_sums(test.join(it, "item_id"), "user_id", F.col("rating") - F.lit(mu) - F.col("b_item"))
    joined = t.join(users.select("user_id", "n", "s"), "user_id")
    wide = joined.agg(F.sum("m").alias("m"), *_sse_from_sums(values, "n", "s", lambda s, n, l: s / (n + l)))
    return candidate_table(wide, "l2", values)


def _stage5_rows(rows: DataFrame, items: DataFrame, users: DataFrame, mu: float, n_items: int) -> DataFrame:
    """Rows with their stage-5 residual ``e5`` and the item's first training time."""
    it = bounded_broadcast(items.select("item_id", "b_item", "first_s"), n_items)
    return (
        rows.join(it, "item_id")
        .join(users.select("user_id", "b_user", "mean_s"), "user_id")
        .withColumn("e5", F.col("rating") - F.lit(mu) - F.col("b_item") - F.col("b_user"))
    )


def _with_width_bins(rows: DataFrame, widths: list[float], n_bins: int) -> DataFrame:
    days = days_between("epoch_s", "first_s")
    per_width = F.array(*[
        F.struct(F.lit(k).cast("int").alias("position"), time_bin(days, w, n_bins).alias("bin"))
        for k, w in enumerate(widths)
    ])
    return rows.select("item_id", "e5", F.explode(per_width).alias("wb")).select("item_id", "e5", "wb.*")


def sweep_bin_width(train: DataFrame, test: DataFrame, l1: float, l2: float,
                    values: list[float] = BIN_WIDTH_GRID, n_bins: int = bias.DEFAULT_BINS) -> DataFrame:
    """Stage-6 test RMSE for every bin width in ``values``."""
    mu, _ = bias.global_mean(train)
    items = bias.item_effects(train, mu, l1)
    n_items = items.count()
    users = bias.user_effects(train, items, mu, l2, n_items)
    tr = _with_width_bins(_stage5_rows(train, items, users, mu, n_items), values, n_bins)
    te = _with_width_bins(_stage5_rows(test, items, users, mu, n_items), values, n_bins)
    keys = ["position", "item_id", "bin"]
    fitted = tr.groupBy(*keys).agg((F.sum("e5") / F.count(F.lit(1))).alias("b_bin"))
    scored = te.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("m"), F.sum("e5").alias("se1"), F.sum(F.col("e5") * F.col("e5")).alias("se2")
    )
    b = F.coalesce(F.col("b_bin"), F.lit(0.0))
    per_width = scored.join(fitted, keys, "left").groupBy("position").agg(
        F.sum("m").alias("m"), F.sum(F.col("se2") - 2 * b * F.col("se1") + F.col("m") * b * b).alias("sse")
    )
    wide = per_width.agg(
        F.max(F.when(F.col("position") == 0, F.col("m"))).alias("m"),
        *[F.max(F.when(F.col("position") == k, F.col("sse"))).alias(f"sse{k}") for k in range(len(values))],
    )
    return candidate_table(wide, "width", values)


def stage6_test_residuals(train: DataFrame, test: DataFrame, l1: float, l2: float, width: float,
                          n_bins: int = bias.DEFAULT_BINS) -> DataFrame:
    """Test rows with ``e6 = rating - pred6`` and ``x``, the days since the user's mean training time."""
    mu, _ = bias.global_mean(train)
    items = bias.item_effects(train, mu, l1)
    n_items = items.count()
    users = bias.user_effects(train, items, mu, l2, n_items)
    tr = _stage5_rows(train, items, users, mu, n_items).withColumn(
        "bin", time_bin(days_between("epoch_s", "first_s"), width, n_bins))
    bins = tr.groupBy("item_id", "bin").agg(F.avg("e5").alias("b_bin"))
    te = _stage5_rows(test, items, users, mu, n_items).withColumn(
        "bin", time_bin(days_between("epoch_s", "first_s"), width, n_bins))
    return te.join(bins, ["item_id", "bin"], "left").select(
        (F.col("e5") - F.coalesce("b_bin", F.lit(0.0))).alias("e6"),
        days_between("epoch_s", "mean_s").alias("x"),
    )


def sweep_drift(resid6: DataFrame, scales: list[float], exponents: list[float], name: str) -> DataFrame:
    """Stage-7 test RMSE for paired (a, b) candidates; ``name`` labels the swept parameter."""
    sse = [
        F.sum(F.pow(F.col("e6") - user_drift(F.col("x"), a, b), 2)).alias(f"sse{k}")
        for k, (a, b) in enumerate(zip(scales, exponents))
    ]
    wide = resid6.agg(F.count(F.lit(1)).alias("m"), *sse)
    values = scales if name == "a" else exponents
    return candidate_table(wide, name, values)


def sweep_drift_scale(resid6: DataFrame, b: float, values: list[float] = DRIFT_SCALE_GRID) -> DataFrame:
    return sweep_drift(resid6, values, [b] * len(values), "a")


def sweep_drift_exponent(resid6: DataFrame, a: float, values: list[float] = DRIFT_EXPONENT_GRID) -> DataFrame:
    return sweep_drift(resid6, [a] * len(values), values, "b")


def chosen(table: DataFrame, name: str) -> tuple[float, float]:
    """The chosen candidate's value and rmse (a one-row collect)."""
    row = table.where("chosen").select(name, "rmse").first()
    return float(row[0]), float(row[1])


def tune_sequential(train: DataFrame, test: DataFrame, defaults: bias.BiasParams = bias.BiasParams(),
                    save=None) -> tuple[bias.BiasParams, list[tuple[int, str, float, float]]]:
    """One greedy pass over l1, l2, width, a, b; each is fixed before the next is swept.

    ``save(df, name)`` may persist every step's candidate table.
    Returns the chosen parameters and one (step, parameter, value, rmse) per step.
    """
    keep = save or (lambda df, name: df)
    p = defaults
    steps = []
    t1 = keep(sweep_item_lambda(train, test), "step1_l1")
    l1, r1 = chosen(t1, "l1")
    p = p.with_(l1=l1)
    steps.append((1, "l1", l1, r1))
    t2 = keep(sweep_user_lambda(train, test, p.l1), "step2_l2")
    l2, r2 = chosen(t2, "l2")
    p = p.with_(l2=l2)
    steps.append((2, "l2", l2, r2))
    t3 = keep(sweep_bin_width(train, test, p.l1, p.l2, n_bins=p.n_bins), "step3_width")
    w, r3 = chosen(t3, "width")
    p = p.with_(width=w)
    steps.append((3, "width", w, r3))
    resid6 = stage6_test_residuals(train, test, p.l1, p.l2, p.width, p.n_bins)
    if save:
        resid6 = save(resid6, "stage6_residuals")
    t4 = keep(sweep_drift_scale(resid6, p.b), "step4_a")
    a, r4 = chosen(t4, "a")
    p = p.with_(a=a)
    steps.append((4, "a", a, r4))
    t5 = keep(sweep_drift_exponent(resid6, p.a), "step5_b")
    b, r5 = chosen(t5, "b")
    p = p.with_(b=b)
    steps.append((5, "b", b, r5))
    return p, steps
