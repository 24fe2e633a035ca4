"""Residual factorization jobs: the residual matrix, its SVD, rank-k estimates and the hybrid model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import bias, factorization, split
from ratecraft.operators.metrics import metrics_table
from ratecraft.operators.sizing import bounded_broadcast
from ratecraft.plans.model import plain_residuals
from ratecraft.plans.prepare import Prepared
from ratecraft.plans.sql_parts import SPLITS

RANK = 50
SVD_LADDER_METHODS = [
    "Naive",
    "Movie Bias",
    "Movie Bias  + User bias",
    "Movie Bias  + User bias + Matrix Factorization",
]

RESIDUAL_MATRIX_SQL = "WITH " + SPLITS + """,
m0 AS (SELECT avg(rating) AS mu FROM train),
i0 AS (SELECT item_id, avg(rating - mu) AS bi FROM train, m0 GROUP BY item_id),
u0 AS (SELECT user_id, avg(rating - mu - bi) AS bu FROM train JOIN i0 USING (item_id), m0 GROUP BY user_id),
r AS (SELECT user_id, item_id, rating - mu - bi - bu AS resid FROM train JOIN i0 USING (item_id) JOIN u0 USING (user_id), m0)
SELECT user_id, list(item_id ORDER BY item_id) AS item_ids, list(resid ORDER BY item_id) AS resids FROM r GROUP BY user_id
"""


def _ctx(spark, data_dir) -> Prepared:
    return Prepared.of(spark, data_dir)


def _memo(ctx: Prepared, key: str, build):
    if key not in ctx._tables:
        ctx._tables[key] = build()
    return ctx._tables[key]


def _residuals(ctx: Prepared) -> DataFrame:
    return _memo(ctx, "plain_residuals", lambda: ctx.ws.save(plain_residuals(ctx.train()), "plain_residuals"))


def _svd(ctx: Prepared) -> factorization.ResidualSVD:
    def build():
        resid = _residuals(ctx)
        model = factorization.exact_svd(resid, RANK)
        ctx.ws.save(model.item_factors(), "svd/item_factors")
        model.users = ctx.ws.save(model.users, "svd/user_factors")
        return model
    return _memo(ctx, "svd", build)


def residual_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse rows of the zero-filled user-by-item matrix of plain training residuals."""
    return factorization.residual_rows(_residuals(_ctx(spark, data_dir)))


def residual_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 leading singular values of the residual matrix; factors are written for reconstruction."""
    return _svd(_ctx(spark, data_dir)).spectrum(spark)


def explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the residual matrix's squared size held by its leading components."""
    model = _svd(_ctx(spark, data_dir))
    share = sum(s * s for s in model.singular_values) / model.total_sq if model.total_sq > 0 else None
    return spark.createDataFrame([(model.k, share)], "k int, share double")


def variance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative share of squared size by component."""
    model = _svd(_ctx(spark, data_dir))
    rows, acc = [], 0.0
    for c, s in enumerate(model.singular_values, start=1):
        acc += s * s
        rows.append((c, float(s), acc / model.total_sq if model.total_sq > 0 else None))
    return spark.createDataFrame(rows, "component int, singular_value double, cumulative_share double")


def low_rank_reconstruct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-50 estimate of the residual at each test pair whose user and item are in the matrix."""
    ctx = _ctx(spark, data_dir)
    return factorization.low_rank_estimates(ctx.test(), _residuals(ctx), _svd(ctx))


def _plain_terms(train: DataFrame):
    mu, _ = bias.global_mean(train)
    items = bias.item_effects(train, mu, 0.0)
    n_items = items.count()
    users = bias.user_effects(train, items.withColumn("b_item", F.col("b_item0")), mu, 0.0, n_items)
    return mu, items.select("item_id", "b_item0"), users.select("user_id", "b_user0"), n_items


def _svd_ladder(train: DataFrame, test: DataFrame, resid: DataFrame, model) -> DataFrame:
    mu, items, users, n_items = _plain_terms(train)
    est = factorization.low_rank_estimates(test, resid, model)
    rows = (
        test.join(bounded_broadcast(items, n_items), "item_id")
        .join(users, "user_id")
        .join(est, ["user_id", "item_id"], "left")
    )
    p1 = F.lit(mu)
    p2 = p1 + F.col("b_item0")
    p3 = p2 + F.col("b_user0")
    p4 = p3 + F.coalesce(F.col("estimate"), F.lit(0.0))
    preds = rows.select("rating", p1.alias("p1"), p2.alias("p2"), p3.alias("p3"), p4.alias("p4"))
    return metrics_table(preds, [(k, SVD_LADDER_METHODS[k - 1], f"p{k}") for k in range(1, 5)])


def svd_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE and MAE of the plain baseline stages and of adding the rank-50 residual estimate."""
    ctx = _ctx(spark, data_dir)
    return _svd_ladder(ctx.train(), ctx.test(), _residuals(ctx), _svd(ctx))


def _sampled(ctx: Prepared):
    def build():
        sample = split.sample_entities(ctx.dev())
        warm = ctx.ws.save(split.warm_test_split(sample, 0.2, 1978), "sample_warm", partition_by=["split"])
        train = warm.where(F.col("split") == "train").drop("split")
        test = warm.where(F.col("split") == "test").drop("split")
        resid = ctx.ws.save(plain_residuals(train), "sample_residuals")
        return train, test, resid
    return _memo(ctx, "sampled", build)


def svd_ladder_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The factorization ladder on the 6,987-user, 1,068-item sample, split as the warm split does."""
    ctx = _ctx(spark, data_dir)
    train, test, resid = _sampled(ctx)
    model = factorization.exact_svd(resid, RANK)
    return _svd_ladder(train, test, resid, model)


def reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest cell error when all singular components of the sample's residual matrix rebuild it."""
    ctx = _ctx(spark, data_dir)
    _, _, resid = _sampled(ctx)
    full = factorization.exact_svd(resid, 10**9)
    return factorization.reconstruction_error(resid, full)


POWER_ITERS = 4


def _randomized_curve(ctx: Prepared) -> list[list[float]]:
    return _memo(ctx, "randomized_curve", lambda: factorization.randomized_svd_by_iteration(
        _residuals(ctx), RANK, power_iters=POWER_ITERS))


def randomized_residual_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50 leading singular values of the residual matrix by a randomized range finder."""
    values = _randomized_curve(_ctx(spark, data_dir))[-1]
    return spark.createDataFrame([(c, v) for c, v in enumerate(values, start=1)], "component int, singular_value double")


def residual_svd_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomized singular values after 0..4 power iterations next to the exact ones.

    ``error_share`` is the absolute error as a share of the largest exact singular
    value, the scale on which a truncated spectrum is judged; reading it per
    iteration count shows how many passes over the matrix a given accuracy costs.
    """
    ctx = _ctx(spark, data_dir)
    exact = _svd(ctx).singular_values
    top = exact[0] if exact else 0.0
    rows = []
    for q, values in enumerate(_randomized_curve(ctx)):
        for c, (approx, ex) in enumerate(zip(values, exact), start=1):
            share = abs(approx - ex) / top if top > 0 else None
            rows.append((q, c, float(approx), float(ex), share))
    return spark.createDataFrame(
        rows, "power_iters int, component int, singular_value double, exact_value double, error_share double"
    )


def _hybrid(ctx: Prepared):
    def build():
        m = ctx.model()
        stages = m.predict_stages(ctx.train())
        resid7 = ctx.ws.save(
            stages.select("user_id", "item_id", (F.col("rating") - F.col("pred7")).alias("resid")), "resid7"
        )
        model7 = factorization.exact_svd(resid7, RANK)
        item_factors = ctx.ws.save(model7.item_factors(), "svd7/item_factors")
        user_factors = model7.users = ctx.ws.save(model7.users, "svd7/user_factors")
        test_preds = m.predict_stages(ctx.test()).select("user_id", "item_id", "rating", "pred8")
        est = factorization.low_rank_estimates(ctx.test(), resid7, model7)
        hybrid = test_preds.join(est, ["user_id", "item_id"], "left").select(
            "user_id", "item_id", "rating", "pred8",
            (F.col("pred8") + F.coalesce(F.col("estimate"), F.lit(0.0))).alias("prediction"),
        )
        return ctx.ws.save(hybrid, "hybrid"), model7, user_factors, item_factors
    return _memo(ctx, "hybrid", build)


def hybrid_factors(ctx: Prepared) -> tuple[DataFrame, DataFrame]:
    """user_id and p, and item_id and v: the factors that the hybrid model adds to the full model."""
    return _hybrid(ctx)[2:]


def predict_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-model test predictions plus the rank-50 estimate of the stage-7 training residuals."""
    hybrid = _hybrid(_ctx(spark, data_dir))[0]
    return hybrid.select("user_id", "item_id", "rating", "prediction")


def hybrid_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and MAE of the full model and of the hybrid, with the variance share of the stage-7 factors."""
    hybrid, model7, *_ = _hybrid(_ctx(spark, data_dir))
    share = sum(s * s for s in model7.singular_values) / model7.total_sq if model7.total_sq > 0 else None
    table = metrics_table(hybrid, [(0, "Full model", "pred8"), (1, "Full model + matrix factorization", "prediction")],
                          id_col="_i")
    return table.select(
        F.col("method").alias("model"), "rmse", "mae",
        F.when(F.col("_i") == 1, F.lit(share)).cast("double").alias("share"),
    )
