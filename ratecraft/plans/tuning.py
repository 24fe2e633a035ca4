"""Parameter sweeps on the warm split, the greedy sequential tuner and the end-to-end analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import bias, tuning
from ratecraft.plans import model as model_jobs
from ratecraft.plans.prepare import Prepared
from ratecraft.plans.sql_parts import SPLITS, d

_D = bias.BiasParams()


def _sweep_sql(name: str, start: float, step: float, count: int, pred_sql: str, extra: str = "") -> str:
    """Plain SQL of one sweep: score every test row under every candidate, then pick."""
    return "WITH " + SPLITS + f""",
mu_ AS (SELECT avg(rating) AS mu FROM train),
grid AS (SELECT CAST(range AS INTEGER) AS position, {d(start)} + {d(step)} * range AS {name} FROM range({count})){extra},
c AS (SELECT g.position, g.{name}, sqrt(avg(pow(t.rating - ({pred_sql}), 2))) AS rmse
      FROM scored_ t, grid g, mu_ GROUP BY g.position, g.{name})
SELECT position, {name}, rmse, row_number() OVER (ORDER BY round(rmse, 10), position) = 1 AS chosen FROM c
"""


_ITEMS = f""",
items AS (SELECT item_id, count(*) AS n, sum(rating - mu) AS s, min(epoch_s) AS first_s FROM train, mu_ GROUP BY item_id)"""
_USERS = f"""{_ITEMS},
users AS (SELECT user_id, count(*) AS n, sum(rating - mu - s / (i.n + {d(_D.l1)})) AS s, avg(epoch_s) AS mean_s
          FROM train JOIN items i USING (item_id), mu_ GROUP BY user_id)"""


def _bins_extra(width_expr: str) -> str:
    return f"""{_USERS},
tr5 AS (SELECT t.item_id, t.epoch_s, i.first_s,
               t.rating - mu - i.s / (i.n + {d(_D.l1)}) - u.s / (u.n + {d(_D.l2)}) AS e5
        FROM train t JOIN items i USING (item_id) JOIN users u USING (user_id), mu_),
te5 AS (SELECT t.item_id, t.user_id, t.rating, t.epoch_s, i.first_s, u.mean_s,
               mu + i.s / (i.n + {d(_D.l1)}) + u.s / (u.n + {d(_D.l2)}) AS p5
        FROM test t JOIN items i USING (item_id) JOIN users u USING (user_id), mu_)"""


TUNE_ITEM_LAMBDA_SQL = _sweep_sql(
    "l1", 0, 0.25, 41, "mu + i.s / (i.n + g.l1)",
    _ITEMS + ", scored_ AS (SELECT t.*, i.s, i.n FROM test t JOIN items USING (item_id) JOIN items i USING (item_id))",
).replace("t.rating - (mu + i.s / (i.n + g.l1))", "t.rating - (mu + t.s / (t.n + g.l1))")

TUNE_USER_LAMBDA_SQL = _sweep_sql(
    "l2", 4, 1, 12, "mu + t.bi + t.s / (t.n + g.l2)",
    _USERS + f""",
scored_ AS (SELECT t.rating, i.s / (i.n + {d(_D.l1)}) AS bi, u.s, u.n
            FROM test t JOIN items i USING (item_id) JOIN users u USING (user_id))""",
)


def _bin_width_sql(start: float, step: float, count: int) -> str:
    return "WITH " + SPLITS + f""",
mu_ AS (SELECT avg(rating) AS mu FROM train),
grid AS (SELECT CAST(range AS INTEGER) AS position, {d(start)} + {d(step)} * range AS width FROM range({count})){_bins_extra("")},
fit AS (SELECT g.position, tr.item_id,
               CAST(least(10, greatest(1, ceil((tr.epoch_s - tr.first_s) / {d(86400)} / g.width))) AS INTEGER) AS bin,
               avg(e5) AS b_bin
        FROM tr5 tr, grid g GROUP BY ALL),
sc AS (SELECT g.position, g.width, t.rating, t.p5, t.item_id,
              CAST(least(10, greatest(1, ceil((t.epoch_s - t.first_s) / {d(86400)} / g.width))) AS INTEGER) AS bin
       FROM te5 t, grid g),
c AS (SELECT sc.position, sc.width, sqrt(avg(pow(sc.rating - (sc.p5 + coalesce(f.b_bin, 0)), 2))) AS rmse
      FROM sc LEFT JOIN fit f USING (position, item_id, bin) GROUP BY ALL)
SELECT position, width, rmse, row_number() OVER (ORDER BY round(rmse, 10), position) = 1 AS chosen FROM c
"""


TUNE_BIN_WIDTH_SQL = _bin_width_sql(480, 100, 5)
TUNE_BIN_WIDTH_FINE_SQL = _bin_width_sql(380, 50, 10)


def _drift_sql(name: str, start: float, step: float, count: int, a_sql: str, b_sql: str) -> str:
    return "WITH " + SPLITS + f""",
mu_ AS (SELECT avg(rating) AS mu FROM train),
grid AS (SELECT CAST(range AS INTEGER) AS position, {d(start)} + {d(step)} * range AS {name} FROM range({count})){_bins_extra("")},
fit AS (SELECT item_id, CAST(least(10, greatest(1, ceil((epoch_s - first_s) / {d(86400)} / {d(_D.width)}))) AS INTEGER) AS bin,
               avg(e5) AS b_bin FROM tr5 GROUP BY ALL),
r6 AS (SELECT t.rating - t.p5 - coalesce(f.b_bin, 0) AS e6, (t.epoch_s - t.mean_s) / {d(86400)} AS x
       FROM (SELECT *, CAST(least(10, greatest(1, ceil((epoch_s - first_s) / {d(86400)} / {d(_D.width)}))) AS INTEGER) AS bin
             FROM te5) t LEFT JOIN fit f USING (item_id, bin)),
c AS (SELECT g.position, g.{name},
             sqrt(avg(pow(e6 - CASE WHEN x = 0 THEN 0 ELSE {a_sql} * sign(x) * pow(abs(x), {b_sql}) END, 2))) AS rmse
      FROM r6, grid g GROUP BY ALL)
SELECT position, {name}, rmse, row_number() OVER (ORDER BY round(rmse, 10), position) = 1 AS chosen FROM c
"""


TUNE_DRIFT_SCALE_SQL = _drift_sql("a", -0.0025, 0.0005, 7, "g.a", d(_D.b))
TUNE_DRIFT_EXPONENT_SQL = _drift_sql("b", 0, 0.2, 6, d(_D.a), "g.b")


def _ctx(spark, data_dir) -> Prepared:
    return Prepared.of(spark, data_dir)


def tune_item_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage-3 test RMSE for item penalties 0 to 10 by 0.25."""
    ctx = _ctx(spark, data_dir)
    return tuning.sweep_item_lambda(ctx.train(), ctx.test())


def tune_user_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage-5 test RMSE for user penalties 4 to 15 (item penalty 2.75)."""
    ctx = _ctx(spark, data_dir)
    return tuning.sweep_user_lambda(ctx.train(), ctx.test(), _D.l1)


def tune_bin_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage-6 test RMSE for bin widths 480 to 880 days by 100."""
    ctx = _ctx(spark, data_dir)
    return tuning.sweep_bin_width(ctx.train(), ctx.test(), _D.l1, _D.l2, tuning.BIN_WIDTH_GRID)


def tune_bin_width_fine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage-6 test RMSE for bin widths 380 to 830 days by 50."""
    ctx = _ctx(spark, data_dir)
    return tuning.sweep_bin_width(ctx.train(), ctx.test(), _D.l1, _D.l2, tuning.BIN_WIDTH_FINE_GRID)


def _resid6(ctx: Prepared) -> DataFrame:
    return ctx._once("stage6_default", lambda: ctx.ws.save(
        tuning.stage6_test_residuals(ctx.train(), ctx.test(), _D.l1, _D.l2, _D.width), "stage6_default"))


def tune_drift_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage-7 test RMSE for drift scales -0.0025 to 0.0005 by 0.0005 (exponent 0.4)."""
    return tuning.sweep_drift_scale(_resid6(_ctx(spark, data_dir)), _D.b)


def tune_drift_exponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage-7 test RMSE for drift exponents 0 to 1 by 0.2 (scale -0.00075)."""
    return tuning.sweep_drift_exponent(_resid6(_ctx(spark, data_dir)), _D.a)


def _sequential(ctx: Prepared):
    key = "sequential"
    if key not in ctx._tables:
        prefix = f"tuning_{ctx.ws.run_id}"

        def save(df, name):
            return ctx.ws.save(df, f"{prefix}/{name}")

        params, steps = tuning.tune_sequential(ctx.train(), ctx.test(), save=save)
        table = ctx.spark.createDataFrame(steps, "step int, parameter string, value double, rmse double")
        ctx._tables[key] = (params, ctx.ws.save(table, f"{prefix}/steps"))
    return ctx._tables[key]


def tune_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy one-pass tuning of l1, l2, width, a and b; every candidate table is written."""
    return _sequential(_ctx(spark, data_dir))[1]


def end_to_end_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, split, tune, fit, score the ladder and validate the final model.

    Writes the quarantine list, the development/validation and train/test
    tables, every tuning step, the fitted model tables and the results table.
    Output: stages 1-8 of the test ladder at the tuned parameters, then stage 9,
    the final hold-out validation.
    """
    ctx = _ctx(spark, data_dir)
    ctx.rejects()
    ctx.snapshot()
    ctx.warm()
    params, _ = _sequential(ctx)
    fitted = ctx.model(params)
    ladder = model_jobs.ladder(fitted.predict_stages(ctx.test()))
    final = fitted.predict_cold(ctx.validation()).agg(
        F.lit(9).cast("int").alias("stage"),
        F.lit("Final validation").alias("method"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"),
        F.avg(F.abs(F.col("rating") - F.col("prediction"))).alias("mae"),
    )
    return ctx._once("results", lambda: ctx.ws.save(ladder.unionByName(final), "results"))
