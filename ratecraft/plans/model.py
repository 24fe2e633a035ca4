"""Jobs that fit, inspect and score the additive bias model on the warm split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.functions.columns import SECONDS_PER_DAY, days_between, release_year, time_bin
from ratecraft.operators import backtest, bias, crossval, explore
from ratecraft.operators.metrics import mae, metrics_table, rmse
from ratecraft.operators.sizing import bounded_broadcast
from ratecraft.plans.prepare import Prepared
from ratecraft.plans.sql_parts import RELEASE_YEAR, SPLITS, TOKENS, d, model, scored
from ratecraft.sources import lines
from ratecraft.sources.tables import read_table

LADDER_METHODS = [
    "Naive",
    "Movie Bias",
    "Movie Bias regularized",
    "Movie Bias reg + User bias",
    "Movie Bias reg + User bias reg",
    "Movie Bias reg + User bias reg+ time effect on movie Bias reg",
    "Movie Bias reg + User bias reg+ time effect on movie Bias reg + dev_u(t)",
    "Movie Bias reg + User bias reg+ time effect on movie Bias reg + dev_u(t) + Genre bias",
]

_MODEL = "WITH " + SPLITS + "," + TOKENS + model()
_SCORED = _MODEL + scored("test")

GLOBAL_MEAN_SQL = "WITH " + SPLITS + "\nSELECT avg(rating) AS mu, count(*) AS n FROM train"
ITEM_BIAS_SQL = _MODEL + "\nSELECT item_id, n, b_item0 AS b_item FROM items"
ITEM_BIAS_REGULARIZED_SQL = _MODEL + "\nSELECT item_id, n, b_item, first_s FROM items"
USER_BIAS_SQL = _MODEL + "\nSELECT user_id, n, b_user0 AS b_user FROM users"
USER_BIAS_REGULARIZED_SQL = _MODEL + "\nSELECT user_id, n, b_user, mean_s FROM users"
ITEM_TIME_BIAS_SQL = _MODEL + "\nSELECT item_id, bin, n, b_bin FROM item_bins"
GENRE_BIAS_SQL = _MODEL + "\nSELECT genre, n, b_genre FROM genres"
GENRE_BIAS_REGEX_SQL = "WITH " + SPLITS + "," + TOKENS + model(regex=True) + "\nSELECT genre, n, b_genre FROM genres"
GENRE_BIAS_SUM_SQL = _MODEL + "\nSELECT item_id, genre_sum FROM gsum"
PREDICT_RATINGS_SQL = _SCORED + "\nSELECT * FROM preds"
ITEM_TIME_BINS_SQL = _MODEL + f"""
SELECT 'train' AS split, user_id, item_id, days, bin FROM tterms
UNION ALL
SELECT 'test', s.user_id, s.item_id, (s.epoch_s - i.first_s) / {d(86400)},
       CAST(least(10, greatest(1, ceil((s.epoch_s - i.first_s) / {d(86400)} / {d(780)}))) AS INTEGER)
FROM test s JOIN items i USING (item_id)
"""
USER_TIME_DRIFT_SQL = _MODEL + f"""
SELECT user_id, item_id, x, CASE WHEN x = 0 THEN {d(0)} ELSE {d(-0.00075)} * sign(x) * pow(abs(x), {d(0.4)}) END AS drift
FROM (SELECT s.user_id, s.item_id, (s.epoch_s - u.mean_s) / {d(86400)} AS x FROM test s JOIN users u USING (user_id))
"""
MODEL_LADDER_SQL = _SCORED + "\n" + "\nUNION ALL\n".join(
    f"SELECT {k} AS stage, '{m}' AS method, sqrt(avg(pow(rating - pred{k}, 2))) AS rmse, "
    f"avg(abs(rating - pred{k})) AS mae FROM preds"
    for k, m in enumerate(LADDER_METHODS, start=1)
)
STAGE_GAIN_SQL = "SELECT stage, rmse, lag(rmse) OVER (ORDER BY stage) - rmse AS gain FROM (" + MODEL_LADDER_SQL + ")"
TRAINING_RESIDUALS_SQL = "WITH " + SPLITS + """,
m0 AS (SELECT avg(rating) AS mu FROM train),
i0 AS (SELECT item_id, avg(rating - mu) AS bi FROM train, m0 GROUP BY item_id),
u0 AS (SELECT user_id, avg(rating - mu - bi) AS bu FROM train JOIN i0 USING (item_id), m0 GROUP BY user_id)
SELECT user_id, item_id, rating - mu - bi - bu AS resid FROM train JOIN i0 USING (item_id) JOIN u0 USING (user_id), m0
"""
_COLD = _MODEL + f""",
vterms AS (
  SELECT v.*, i.b_item, u.b_user,
         CAST(least(10, greatest(1, ceil((v.epoch_s - i.first_s) / {d(86400)} / {d(780)}))) AS INTEGER) AS bin,
         (v.epoch_s - u.mean_s) / {d(86400)} AS x
  FROM validation v LEFT JOIN items i USING (item_id) LEFT JOIN users u USING (user_id)
),
cold AS (
  SELECT v.user_id, v.item_id, v.rating,
         mu + coalesce(b_item, 0) + coalesce(b_user, 0) + coalesce(ib.b_bin, 0)
            + coalesce(CASE WHEN x = 0 THEN 0 ELSE {d(-0.00075)} * sign(x) * pow(abs(x), {d(0.4)}) END, 0)
            + coalesce(g.genre_sum, 0) AS prediction
  FROM vterms v LEFT JOIN item_bins ib USING (item_id, bin) LEFT JOIN gsum g USING (item_id), mu_
)"""
PREDICT_COLD_START_SQL = _COLD + "\nSELECT * FROM cold"
FINAL_VALIDATION_SQL = _COLD + """
SELECT count(*) AS n, sqrt(avg(pow(rating - prediction, 2))) AS rmse, avg(abs(rating - prediction)) AS mae,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM train)
                           OR item_id NOT IN (SELECT item_id FROM train)) AS n_cold
FROM cold
"""
FREQUENCY_EFFECT_SQL = _MODEL + scored("(SELECT * FROM warm WHERE split <> 'dropped')") + f""",
days AS (SELECT user_id, item_id, count(*) OVER (PARTITION BY user_id, floor(epoch_s / {d(86400)})) AS n_day FROM clean),
banded AS (SELECT p.user_id, p.item_id, p.rating, n_day, pred8, split, length(bin(n_day)) AS band
           FROM preds p JOIN days USING (user_id, item_id) JOIN warm w USING (user_id, item_id)),
effects AS (SELECT item_id, band, sum(rating - pred8) / (count(*) + {d(2.75)}) AS b FROM banded WHERE split = 'train' GROUP BY ALL)
SELECT user_id, item_id, rating, n_day, pred8, coalesce(b, 0) AS b_freq, pred8 + coalesce(b, 0) AS prediction
FROM banded LEFT JOIN effects USING (item_id, band) WHERE split = 'test'
"""
_FOLDS = ",\n".join(f"""f{k} AS (
  WITH train AS (SELECT * FROM folds WHERE fold <> {k}){model()}{scored(f"(SELECT * FROM folds WHERE fold = {k})", cold=True)}
  SELECT {", ".join(f"sqrt(avg(pow(rating - pred{i}, 2))) AS r{i}, avg(abs(rating - pred{i})) AS m{i}" for i in range(1, 9))} FROM preds)""" for k in range(5))
CROSS_VALIDATE_LADDER_SQL = "WITH " + SPLITS + "," + TOKENS + """,
folds AS (SELECT *, CAST('0x' || left(md5('1978:' || user_id || ':' || item_id), 8) AS BIGINT) % 5 AS fold FROM dev),
""" + _FOLDS + ", every_ AS (" + " UNION ALL ".join(f"SELECT * FROM f{k}" for k in range(5)) + """)
""" + " UNION ALL ".join(
    f"SELECT {i} AS stage, avg(r{i}) AS rmse, avg(m{i}) AS mae, stddev_samp(r{i}) AS rmse_sd, "
    + (f"avg(r{i - 1} - r{i}) AS gain, stddev_samp(r{i - 1} - r{i}) AS gain_sd" if i > 1 else "CAST(NULL AS DOUBLE) AS gain, CAST(NULL AS DOUBLE) AS gain_sd")
    + " FROM every_" for i in range(1, 9))
VALIDATION_BY_ACTIVITY_SQL = _COLD + """
SELECT band, CAST(CASE WHEN band = 0 THEN 0 ELSE pow(2, band - 1) END AS BIGINT) AS min_train_ratings,
       CAST(CASE WHEN band = 0 THEN 0 ELSE pow(2, band) - 1 END AS BIGINT) AS max_train_ratings,
       count(*) AS n, count(DISTINCT user_id) AS n_users,
       sqrt(avg(pow(rating - prediction, 2))) AS rmse, avg(abs(rating - prediction)) AS mae
FROM (SELECT c.*, CAST(coalesce(length(bin(u.n)), 0) AS INTEGER) AS band
      FROM cold c LEFT JOIN users u USING (user_id))
GROUP BY band
"""
VALIDATION_BY_COLDNESS_SQL = _COLD + """
SELECT u.user_id IS NOT NULL AS user_seen, i.item_id IS NOT NULL AS item_seen, count(*) AS n,
       sqrt(avg(pow(c.rating - c.prediction, 2))) AS rmse, avg(abs(c.rating - c.prediction)) AS mae
FROM cold c LEFT JOIN users u ON u.user_id = c.user_id LEFT JOIN items i ON i.item_id = c.item_id
GROUP BY 1, 2
"""
RESIDUAL_BY_RELEASE_YEAR_SQL = _COLD + f""",
years AS (SELECT item_id, max({RELEASE_YEAR}) AS release_year FROM titles GROUP BY item_id)
SELECT y.release_year, count(*) AS n, count(DISTINCT c.item_id) AS n_items,
       avg(c.rating - c.prediction) AS mean_residual, sqrt(avg(pow(c.rating - c.prediction, 2))) AS rmse
FROM cold c LEFT JOIN years y ON y.item_id = c.item_id
GROUP BY y.release_year
"""
DRIFT_BUCKET_DAYS = 30.0
DRIFT_RESIDUAL_CURVE_SQL = _SCORED + f""",
xs AS (SELECT s.user_id, s.item_id, (s.epoch_s - u.mean_s) / {d(86400)} AS x FROM test s JOIN users u USING (user_id))
SELECT bucket, bucket * {d(DRIFT_BUCKET_DAYS)} AS from_days, (bucket + 1) * {d(DRIFT_BUCKET_DAYS)} AS to_days,
       count(*) AS n, avg(x) AS mean_days, avg(rating - pred6) AS mean_residual, avg(pred7 - pred6) AS mean_drift,
       sqrt(avg(pow(rating - pred6, 2))) AS rmse_without_drift, sqrt(avg(pow(rating - pred7, 2))) AS rmse_with_drift
FROM (SELECT p.*, x, CAST(floor(x / {d(DRIFT_BUCKET_DAYS)}) AS BIGINT) AS bucket FROM preds p JOIN xs USING (user_id, item_id))
GROUP BY bucket
"""



def _ctx(spark, data_dir) -> Prepared:
    return Prepared.of(spark, data_dir)


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training rating and training row count."""
    return _ctx(spark, data_dir).train().agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n"))


def item_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularized item effect per item."""
    return _ctx(spark, data_dir).model().items.select("item_id", "n", F.col("b_item0").alias("b_item"))


def item_bias_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item effect shrunk by l1 = 2.75, with the item's first training time."""
    return _ctx(spark, data_dir).model().items.select("item_id", "n", "b_item", "first_s")


def user_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularized user effect on top of the regularized item effect."""
    return _ctx(spark, data_dir).model().users.select("user_id", "n", F.col("b_user0").alias("b_user"))


def user_bias_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """User effect shrunk by l2 = 5, with the user's mean training time."""
    return _ctx(spark, data_dir).model().users.select("user_id", "n", "b_user", "mean_s")


def item_time_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time bin (width 780 days) of every training and test rating."""
    ctx = _ctx(spark, data_dir)
    m = ctx.model()
    params = m.params
    items = bounded_broadcast(m.items.select("item_id", "first_s"), m.n_items)
    rows = ctx.warm().where(F.col("split").isin("train", "test")).join(items, "item_id")
    days = days_between("epoch_s", "first_s")
    return rows.select(
        "split", "user_id", "item_id", days.alias("days"), time_bin(days, params.width, params.n_bins).alias("bin")
    )


def item_time_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stage-5 residual per item and time bin."""
    return _ctx(spark, data_dir).model().item_bins.select("item_id", "bin", "n", "b_bin")


def user_time_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from the user's mean training time and the drift term for every test rating."""
    ctx = _ctx(spark, data_dir)
    m = ctx.model()
    t = bias.with_item_user_terms(ctx.test(), m.items, m.users, m.params, m.n_items)
    return t.select("user_id", "item_id", "x", "drift")


def genre_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre token, the mean residual after every earlier term."""
    return _ctx(spark, data_dir).model().genres.select("genre", "n", "b_genre")


def genre_bias_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre effects with membership tested as a regex match on the genres string."""
    return _ctx(spark, data_dir).model(regex_genres=True).genres.select("genre", "n", "b_genre")


def genre_bias_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue item, the sum of its genres' effects."""
    return _ctx(spark, data_dir).model().genre_sums.select("item_id", "genre_sum")


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """pred1..pred8 for every test rating."""
    ctx = _ctx(spark, data_dir)
    return ctx.model().predict_stages(ctx.test())


def predict_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-model predictions of the hold-out, unknown terms counting as 0."""
    ctx = _ctx(spark, data_dir)
    return ctx.model().predict_cold(ctx.validation())


def score_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored model and score every accepted raw rating line with it, unknown terms counting as 0."""
    stored = bias.load_bias_model(spark, _ctx(spark, data_dir).model_folder())
    delivered = lines.accepted_ratings(lines.parse_rating_lines(read_table(spark, data_dir, "rating_lines")))
    return stored.predict_cold(delivered, keep=("file", "line_no"))


def training_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training residuals under the plain (unpenalized) item-and-user model."""
    return plain_residuals(_ctx(spark, data_dir).train())


def plain_residuals(train: DataFrame) -> DataFrame:
    """``rating - mu - b_item0 - b_user0`` for each training row, both penalties 0."""
    mu, _ = bias.global_mean(train)
    items = bias.item_effects(train, mu, 0.0)
    n_items = items.count()
    users = bias.user_effects(train, items.withColumn("b_item", F.col("b_item0")), mu, 0.0, n_items)
    it = bounded_broadcast(items.select("item_id", "b_item0"), n_items)
    return (
        train.join(it, "item_id")
        .join(users.select("user_id", "b_user0"), "user_id")
        .select("user_id", "item_id", (F.col("rating") - F.lit(mu) - F.col("b_item0") - F.col("b_user0")).alias("resid"))
    )


def fit_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all terms at the default parameters, write them, and summarize the model."""
    return _ctx(spark, data_dir).model().summary(spark)


def ladder(preds: DataFrame) -> DataFrame:
    stages = [(k, LADDER_METHODS[k - 1], f"pred{k}") for k in range(1, 9)]
    return metrics_table(preds, stages)


def model_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE and MAE of the eight model stages."""
    return ladder(predict_ratings(spark, data_dir))


def stage_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE gain of each stage over the one before."""
    lad = model_ladder(spark, data_dir)
    w = Window.orderBy("stage")
    return lad.select("stage", "rmse", (F.lag("rmse").over(w) - F.col("rmse")).alias("gain"))


def final_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and MAE of the full model on the hold-out, with the number of cold rows."""
    ctx = _ctx(spark, data_dir)
    m = ctx.model()
    preds = m.predict_cold(ctx.validation())
    known_users = m.users.select("user_id", F.lit(True).alias("_u"))
    known_items = bounded_broadcast(m.items.select("item_id", F.lit(True).alias("_i")), m.n_items)
    flagged = preds.join(known_items, "item_id", "left").join(known_users, "user_id", "left")
    cold = F.col("_u").isNull() | F.col("_i").isNull()
    return flagged.agg(
        F.count(F.lit(1)).alias("n"),
        rmse("rating", "prediction").alias("rmse"),
        mae("rating", "prediction").alias("mae"),
        F.count(F.when(cold, 1)).alias("n_cold"),
    )


def frequency_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions corrected by how the item fares among users who rate as many titles on one day.

    Someone who rates a hundred titles in a sitting remembers them differently than someone who rates the film of the
    evening.  Days are banded by powers of two of the user's ratings; an item's effect in a band is its mean training
    residual under the full model, with the item penalty.
    """
    ctx = _ctx(spark, data_dir)
    m = ctx.model()
    day = F.floor(F.col("epoch_s") / F.lit(float(SECONDS_PER_DAY))).alias("day")

    def banded(rows: DataFrame) -> DataFrame:
        per_day = ctx.clean().groupBy("user_id", day).agg(F.count(F.lit(1)).alias("n_day"))
        scored_rows = m.predict_stages(rows, keep=("epoch_s",)).select("user_id", "item_id", "rating", "pred8", day)
        return scored_rows.join(per_day, ["user_id", "day"]).withColumn("band", F.length(F.bin("n_day")))

    effects = ctx._once("frequency_effects", lambda: ctx.ws.save(
        banded(ctx.train()).groupBy("item_id", "band")
        .agg((F.sum(F.col("rating") - F.col("pred8")) / (F.count(F.lit(1)) + F.lit(float(m.params.l1)))).alias("b")), "frequency_effects"))
    b_freq = F.coalesce("b", F.lit(0.0))
    return banded(ctx.test()).join(bounded_broadcast(effects), ["item_id", "band"], "left").select(
        "user_id", "item_id", "rating", "n_day", "pred8", b_freq.alias("b_freq"), (F.col("pred8") + b_freq).alias("prediction"))


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the full model on each year's dev ratings when it is fitted on the years before."""
    ctx = _ctx(spark, data_dir)
    return ctx._once("backtest", lambda: ctx.ws.save(backtest.backtest_by_year(
        ctx.dev(), ctx.titles(), lambda df, name: ctx.ws.save(df, f"backtest/terms/{name}")), "backtest/years"))


def cross_validate_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean error of the eight stages over five folds of the dev ratings, and how much it and each stage's gain vary between folds.

    A gain that is small against its deviation may come from a lucky split."""
    ctx = _ctx(spark, data_dir)
    return ctx._once("cross_validation", lambda: ctx.ws.save(crossval.ladder_spread(crossval.cross_predictions(
        ctx.dev(), ctx.titles(), lambda df, name: ctx.ws.save(df, f"cross_validation/terms/{name}"))), "cross_validation/stages"))


def validation_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE and MAE per band of user activity in training.

    A user with n training ratings falls in band ``bit_length(n)`` (1 for one rating,
    2 for two or three, 3 for four to seven, ...); users absent from training are band 0.
    Power-of-two bands need no global ranking of users, so the user table never has to
    be sorted in one task; the only shuffle is the join with the user terms.
    """
    ctx = _ctx(spark, data_dir)
    m = ctx.model()
    preds = m.predict_cold(ctx.validation())
    activity = m.users.select("user_id", F.length(F.bin("n")).alias("_band"))
    band = F.coalesce(F.col("_band"), F.lit(0)).cast("int")
    grouped = (
        preds.join(activity, "user_id", "left")
        .groupBy(band.alias("band"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("user_id").alias("n_users"),
            rmse("rating", "prediction").alias("rmse"),
            mae("rating", "prediction").alias("mae"),
        )
    )
    low = F.when(F.col("band") == 0, F.lit(0)).otherwise(F.pow(F.lit(2), F.col("band") - 1))
    high = F.when(F.col("band") == 0, F.lit(0)).otherwise(F.pow(F.lit(2), F.col("band")) - 1)
    return grouped.select(
        "band",
        low.cast("bigint").alias("min_train_ratings"),
        high.cast("bigint").alias("max_train_ratings"),
        "n", "n_users", "rmse", "mae",
    )


def validation_by_coldness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE and MAE for each combination of user seen / item seen in training.

    A cold user or item contributes no term of its own, so these cells show how much
    of the final error comes from keys the model never saw.  The item table is
    bounded by the catalogue and broadcast after its size check; the user table grows
    with the data and is joined by shuffle.
    """
    ctx = _ctx(spark, data_dir)
    m = ctx.model()
    preds = m.predict_cold(ctx.validation())
    items = bounded_broadcast(m.items.select("item_id", F.lit(True).alias("_item_seen")), m.n_items)
    users = m.users.select("user_id", F.lit(True).alias("_user_seen"))
    return (
        preds.join(users, "user_id", "left")
        .join(items, "item_id", "left")
        .groupBy(
            F.coalesce(F.col("_user_seen"), F.lit(False)).alias("user_seen"),
            F.coalesce(F.col("_item_seen"), F.lit(False)).alias("item_seen"),
        )
        .agg(
            F.count(F.lit(1)).alias("n"),
            rmse("rating", "prediction").alias("rmse"),
            mae("rating", "prediction").alias("mae"),
        )
    )


def residual_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean final-model hold-out residual and RMSE per release year of the title.

    No model term looks at catalogue age directly, so a trend in the mean residual
    across years is signal the item-bin and genre terms leave behind.  An item listed
    twice in the catalogue takes its largest parsed year, so no rating is counted
    twice; items without a year form the null group.  The per-item year table is
    bounded by the catalogue and broadcast after its size check.
    """
    ctx = _ctx(spark, data_dir)
    preds = ctx.model().predict_cold(ctx.validation())
    years = ctx.titles().groupBy("item_id").agg(F.max(release_year(F.col("title"))).alias("release_year"))
    return (
        preds.join(bounded_broadcast(years), "item_id", "left")
        .groupBy("release_year")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("item_id").alias("n_items"),
            F.avg(F.col("rating") - F.col("prediction")).alias("mean_residual"),
            rmse("rating", "prediction").alias("rmse"),
        )
    )


def drift_residual_curve(spark: SparkSession, data_dir: str, bucket_days: float = DRIFT_BUCKET_DAYS) -> DataFrame:
    """Test residual before the drift term, per bucket of days from the user's mean training time.

    The drift term assumes the residual left after the item, user and item-bin terms
    follows ``a * sign(x) * |x| ** b`` in x, the days from the user's mean rating time.
    Next to the mean stage-6 residual of each ``bucket_days``-wide bucket of x stand the
    mean drift the model adds there and the error with and without it, so the assumed
    shape can be checked against the data.  Buckets are bounded by the time span, and
    the grouping aggregates partially before its shuffle, so a crowded bucket near
    x = 0 never lands whole in one task.
    """
    ctx = _ctx(spark, data_dir)
    stages = ctx.model().predict_stages(ctx.test(), keep=("x",))
    width = F.lit(float(bucket_days))
    grouped = (
        stages.groupBy(F.floor(F.col("x") / width).cast("bigint").alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("x").alias("mean_days"),
            F.avg(F.col("rating") - F.col("pred6")).alias("mean_residual"),
            F.avg(F.col("pred7") - F.col("pred6")).alias("mean_drift"),
            rmse("rating", "pred6").alias("rmse_without_drift"),
            rmse("rating", "pred7").alias("rmse_with_drift"),
        )
    )
    return grouped.select(
        "bucket",
        (F.col("bucket") * width).alias("from_days"),
        ((F.col("bucket") + 1) * width).alias("to_days"),
        "n", "mean_days", "mean_residual", "mean_drift", "rmse_without_drift", "rmse_with_drift",
    )


def bias_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histograms of the fitted item, user and item-bin effects."""
    m = _ctx(spark, data_dir).model()
    parts = [
        m.items.select(F.lit("item").alias("term"), F.col("b_item").alias("x")),
        m.users.select(F.lit("user").alias("term"), F.col("b_user").alias("x")),
        m.item_bins.select(F.lit("bin").alias("term"), F.col("b_bin").alias("x")),
    ]
    values = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return explore.centred_histogram(values, "term", "x", 10).withColumnRenamed("key", "term")
