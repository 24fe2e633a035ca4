"""Exploratory jobs over the development set: counts, ranks, profiles, histograms and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.columns import genre_tokens
from ratecraft.operators import explore, smoothing
from ratecraft.plans.prepare import Prepared
from ratecraft.plans.sql_parts import RELEASE_YEAR, SPLITS, TOKENS
from ratecraft.sources import tables

GENRE_LIST = ["Noir", "Heist", "Suspense", "Romcom"]
GENRE_PATTERNS = ["Noir", "Heist", "Suspense", "Romcom", "War"]
TITLE_PATTERN = "Lantern"
FIRST_YEAR, NOW_YEAR = 1993, 2018

_DEV = "WITH " + SPLITS + "," + TOKENS + f""",
dev_e AS (SELECT d.*, t.title, t.genres, {RELEASE_YEAR} AS release_year FROM dev d LEFT JOIN titles t USING (item_id))"""

GENRE_VOCABULARY_SQL = "WITH " + SPLITS + "," + TOKENS + """
SELECT DISTINCT genre FROM tokens WHERE item_id IN (SELECT item_id FROM train)
"""
GENRE_COUNTS_SQL = _DEV + """
SELECT genre, n, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank FROM (
  SELECT k.genre, count(*) AS n FROM dev d JOIN tokens k USING (item_id) GROUP BY k.genre)
"""
GENRE_COMBO_COUNTS_SQL = _DEV + """
SELECT genres, count(*) AS n FROM dev_e WHERE genres IN ('Noir', 'Heist', 'Suspense', 'Romcom') GROUP BY genres
"""
GENRE_PATTERN_COUNTS_SQL = _DEV + """
SELECT p.pattern, count(d.genres) AS n
FROM (VALUES ('Noir'), ('Heist'), ('Suspense'), ('Romcom'), ('War')) p(pattern)
LEFT JOIN dev_e d ON regexp_matches(d.genres, p.pattern)
GROUP BY p.pattern
"""
TITLE_SEARCH_SQL = _DEV + """
SELECT item_id, title, count(*) AS n FROM dev_e WHERE regexp_matches(title, 'Lantern') GROUP BY item_id, title
"""
MOST_RATED_ITEMS_SQL = _DEV + """
SELECT item_id, title, n, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank
FROM (SELECT item_id, count(*) AS n FROM dev GROUP BY item_id) LEFT JOIN titles USING (item_id)
"""
TOP_RATING_VALUES_SQL = "WITH " + SPLITS + """
SELECT * FROM (SELECT rating, n, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank
               FROM (SELECT rating, count(*) AS n FROM dev GROUP BY rating)) WHERE rank <= 5
"""
GENRE_RATING_SPREAD_SQL = "WITH " + SPLITS + "," + TOKENS + """
SELECT genre, n, mean_rating, sd, mean_rating - sd AS lower, mean_rating + sd AS upper,
       (SELECT avg(rating) FROM train) AS mu
FROM (SELECT k.genre, count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) AS sd
      FROM train t JOIN tokens k USING (item_id) GROUP BY k.genre)
"""
DATASET_SHAPE_SQL = "WITH " + SPLITS + """
SELECT n_rows, n_users, n_items, n_users * n_items AS n_possible,
       CASE WHEN n_users * n_items > 0 THEN n_rows / (n_users * n_items) END AS density
FROM (SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items FROM dev)
"""
RATING_DISTRIBUTION_SQL = "WITH " + SPLITS + "\nSELECT rating, count(*) AS n FROM dev GROUP BY rating"
RATING_HISTOGRAM_SQL = "WITH " + SPLITS + """,
b AS (SELECT CAST(ceil(rating / 0.5) AS BIGINT) AS j, count(*) AS n FROM dev GROUP BY 1),
g AS (SELECT unnest(range((SELECT min(j) FROM b), (SELECT max(j) FROM b) + 1)) AS j)
SELECT (g.j - 1) * 0.5 AS lower, g.j * 0.5 AS upper, coalesce(b.n, 0) AS n FROM g LEFT JOIN b USING (j)
"""
RATING_TREND_WEEKLY_SQL = "WITH " + SPLITS + """
SELECT to_timestamp(CAST(floor((epoch_s - 259200 + 302400) / 604800.0) AS BIGINT) * 604800 + 259200) AS period,
       count(*) AS n, avg(rating) AS mean_rating
FROM dev GROUP BY 1
"""
RATING_TREND_MONTHLY_SQL = "WITH " + SPLITS + """,
m AS (SELECT rating, epoch_s,
             epoch(date_trunc('month', to_timestamp(epoch_s) AT TIME ZONE 'UTC')) AS lo FROM dev),
m2 AS (SELECT *, epoch(CAST(to_timestamp(lo) AT TIME ZONE 'UTC' + INTERVAL 1 MONTH AS TIMESTAMP)) AS hi FROM m)
SELECT to_timestamp(CASE WHEN epoch_s - lo >= hi - epoch_s THEN hi ELSE lo END) AS period,
       count(*) AS n, avg(rating) AS mean_rating
FROM m2 GROUP BY 1
"""
POPULARITY_RATE_SQL = _DEV + """
SELECT item_id, any_value(title) AS title, any_value(release_year) AS release_year, count(*) AS n,
       2018 - any_value(release_year) AS years, avg(rating) AS mean_rating,
       CASE WHEN 2018 - any_value(release_year) <> 0 THEN count(*) / (2018 - any_value(release_year)) END AS rate
FROM dev_e WHERE release_year >= 1993 GROUP BY item_id
"""
RELEASE_YEAR_BOXPLOT_SQL = _DEV + """,
c AS (SELECT item_id, any_value(release_year) AS release_year, count(*) AS n FROM dev_e
      WHERE release_year IS NOT NULL GROUP BY item_id),
q AS (SELECT release_year, count(*) AS n_items, quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS median,
             quantile_cont(n, 0.75) AS q3 FROM c GROUP BY release_year)
SELECT q.release_year, n_items, q1, median, q3,
       min(n) FILTER (WHERE n >= q1 - 1.5 * (q3 - q1) AND n <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
       max(n) FILTER (WHERE n >= q1 - 1.5 * (q3 - q1) AND n <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE n < q1 - 1.5 * (q3 - q1) OR n > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN c USING (release_year) GROUP BY ALL
"""
PREVIEW_TITLES_SQL = "SELECT item_id, title, genres FROM titles ORDER BY item_id LIMIT 6"
COUNT_RATING_VALUE_SQL = "WITH " + SPLITS + """
SELECT CAST(3 AS DOUBLE) AS v, count(*) FILTER (WHERE rating = 3) AS n FROM dev
"""


def _ctx(spark, data_dir) -> Prepared:
    return Prepared.of(spark, data_dir)


def _dev(spark, data_dir) -> DataFrame:
    return _ctx(spark, data_dir).dev()


def _dev_item_counts(spark, data_dir) -> DataFrame:
    """Dev rows per item; every genre and title job starts from this small aggregate."""
    return _dev(spark, data_dir).groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))


def _titles(spark, data_dir) -> DataFrame:
    return tables.titles(spark, data_dir)


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct genre tokens of the items that have training rows."""
    ctx = _ctx(spark, data_dir)
    trained = ctx.train().select("item_id").distinct()
    t = _titles(spark, data_dir).join(trained, "item_id", "left_semi")
    return t.select(F.explode(genre_tokens(F.col("genres"))).alias("genre")).distinct()


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev ratings per single genre token, with a rank (1 = most rated)."""
    counts = _dev_item_counts(spark, data_dir)
    pairs = _titles(spark, data_dir).select("item_id", F.explode(genre_tokens(F.col("genres"))).alias("genre"))
    per_genre = counts.join(pairs, "item_id").groupBy("genre").agg(F.sum("n").alias("n"))
    return explore.competition_rank(per_genre, "n").select("genre", "n", "rank")


def _dev_string_counts(spark, data_dir) -> DataFrame:
    """Dev rows per exact genres string (null for items missing from the catalogue)."""
    counts = _dev_item_counts(spark, data_dir)
    t = _titles(spark, data_dir).select("item_id", "genres")
    return counts.join(t, "item_id", "left").groupBy("genres").agg(F.sum("n").alias("n"))


def genre_combo_counts(spark: SparkSession, data_dir: str, values: list[str] = GENRE_LIST) -> DataFrame:
    """Dev ratings per genres string equal to one of ``values``."""
    return _dev_string_counts(spark, data_dir).where(F.col("genres").isin(values)).select(
        "genres", F.col("n").cast("bigint").alias("n")
    )


def genre_pattern_counts(spark: SparkSession, data_dir: str, patterns: list[str] = GENRE_PATTERNS) -> DataFrame:
    """Dev ratings whose genres string matches each regex pattern; one aggregate, one row per pattern."""
    strings = _dev_string_counts(spark, data_dir)
    aggs = [F.coalesce(F.sum(F.when(F.col("genres").rlike(p), F.col("n"))), F.lit(0)).alias(f"p{i}")
            for i, p in enumerate(patterns)]
    wide = strings.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(p).alias("pattern"), F.col(f"p{i}").cast("bigint").alias("n"))
                     for i, p in enumerate(patterns)])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def title_search(spark: SparkSession, data_dir: str, pattern: str = TITLE_PATTERN) -> DataFrame:
    """Dev ratings per item whose title matches ``pattern``."""
    t = _titles(spark, data_dir).where(F.col("title").rlike(pattern)).select("item_id", "title")
    return _dev_item_counts(spark, data_dir).join(t, "item_id").select("item_id", "title", "n")


def most_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items ranked by dev rating count (ties share a rank), with titles."""
    counts = _dev_item_counts(spark, data_dir)
    ranked = explore.competition_rank(counts, "n")
    t = _titles(spark, data_dir).select("item_id", "title")
    return ranked.join(t, "item_id", "left").select("item_id", "title", "n", "rank")


def top_rating_values(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent star values among dev ratings, ties at the boundary kept."""
    counts = _dev(spark, data_dir).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    return explore.competition_rank(counts, "n").where(F.col("rank") <= k).select("rating", "n", "rank")


def genre_rating_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre token: count, mean, sample sd, mean +/- sd of training ratings, and the global mean.

    Training rows are first reduced to per-item sums of the rating and of its
    square, then combined per genre.  Stars are multiples of a half, so the sums
    are exact and equal ratings have a deviation of exactly 0.
    """
    train = _ctx(spark, data_dir).train()
    mu = train.agg(F.avg("rating")).first()[0]
    e = F.col("rating")
    per_item = train.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(e).alias("s1"), F.sum(e * e).alias("s2")
    )
    pairs = _titles(spark, data_dir).select("item_id", F.explode(genre_tokens(F.col("genres"))).alias("genre"))
    g = per_item.join(pairs, "item_id").groupBy("genre").agg(
        F.sum("n").alias("n"), F.sum("s1").alias("s1"), F.sum("s2").alias("s2")
    )
    mean_e = F.col("s1") / F.col("n")
    var = (F.col("s2") - F.col("s1") * mean_e) / (F.col("n") - 1)
    sd = F.when(F.col("n") > 1, F.sqrt(F.greatest(var, F.lit(0.0))))
    return g.select(
        "genre", "n", mean_e.alias("mean_rating"), sd.alias("sd")
    ).select(
        "genre", "n", "mean_rating", "sd",
        (F.col("mean_rating") - F.col("sd")).alias("lower"),
        (F.col("mean_rating") + F.col("sd")).alias("upper"),
        F.lit(mu).alias("mu"),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, min, quartiles, mean, max and missing count of every development-set column."""
    dev = _ctx(spark, data_dir).dev_enriched().withColumn("split", F.lit("dev"))
    return explore.column_profile(dev)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`column_profile`, with approximate quartiles (rank error below 1%)."""
    dev = _ctx(spark, data_dir).dev_enriched().withColumn("split", F.lit("dev"))
    return explore.column_profile(dev, approx_accuracy=10_000)


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, users, items, possible pairs and density of the dev set."""
    return explore.dataset_shape(_dev(spark, data_dir))


def approx_dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`dataset_shape` with HyperLogLog distinct counts (about 1% error)."""
    return explore.dataset_shape(_dev(spark, data_dir), approx_rsd=0.01)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev ratings per star value."""
    return _dev(spark, data_dir).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def rating_histogram(spark: SparkSession, data_dir: str, width: float = 0.5, origin: float = 0.0) -> DataFrame:
    """Dev ratings on right-closed bins of ``width`` from ``origin``, empty bins included."""
    return explore.fixed_histogram(_dev(spark, data_dir), "rating", width, origin)


def activity_histogram(spark: SparkSession, data_dir: str, bins: int = 15) -> DataFrame:
    """Histograms of log10 ratings per item and per user."""
    dev = _dev(spark, data_dir)
    per_item = dev.groupBy("item_id").agg(F.count(F.lit(1)).alias("c")).select(
        F.lit("item").alias("entity"), F.log10("c").alias("x"))
    per_user = dev.groupBy("user_id").agg(F.count(F.lit(1)).alias("c")).select(
        F.lit("user").alias("entity"), F.log10("c").alias("x"))
    hist = explore.centred_histogram(per_item.unionByName(per_user), "entity", "x", bins)
    return hist.withColumnRenamed("key", "entity")


def rating_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean dev rating per nearest Sunday."""
    return explore.rating_trend(_dev(spark, data_dir), "week")


def rating_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean dev rating per nearest first of the month."""
    return explore.rating_trend(_dev(spark, data_dir), "month")


def popularity_rate(spark: SparkSession, data_dir: str, first_year: int = FIRST_YEAR,
                    now_year: int = NOW_YEAR) -> DataFrame:
    """Ratings per year since release for items released from ``first_year``."""
    dev = _ctx(spark, data_dir).dev_enriched()
    per_item = dev.where(F.col("release_year") >= first_year).groupBy("item_id").agg(
        F.min("title").alias("title"),
        F.min("release_year").alias("release_year"),
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("mean_rating"),
    )
    years = (F.lit(now_year) - F.col("release_year")).cast("int")
    return per_item.select(
        "item_id", "title", "release_year", "n", years.alias("years"), "mean_rating",
        F.when(years != 0, F.col("n") / years).alias("rate"),
    )


def release_year_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year, box-plot statistics of dev ratings per item."""
    dev = _ctx(spark, data_dir).dev_enriched().where(F.col("release_year").isNotNull())
    per_item = dev.groupBy("item_id").agg(F.min("release_year").alias("release_year"), F.count(F.lit(1)).alias("n"))
    return explore.box_stats(per_item, "release_year", "n").select(
        "release_year", "n_items", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"
    )


def smooth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOESS (span 0.75, degree 2) of the weekly mean-rating curve."""
    weekly = rating_trend_weekly(spark, data_dir).withColumn("_x", F.unix_seconds("period") / F.lit(86400.0))
    return smoothing.loess(weekly, "_x", "mean_rating").select("period", "mean_rating", "smooth")


def smooth_popularity_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOESS of mean rating against ratings per year since release, one point per item."""
    pts = popularity_rate(spark, data_dir).where(F.col("rate").isNotNull())
    return smoothing.loess(pts, "rate", "mean_rating").select("item_id", "rate", "mean_rating", "smooth")


def preview_titles(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """The first ``n`` catalogue rows by item id."""
    return _titles(spark, data_dir).orderBy("item_id").limit(n)


def count_rating_value(spark: SparkSession, data_dir: str, v: float = 3.0) -> DataFrame:
    """Dev ratings equal to ``v`` (0 when none)."""
    return _dev(spark, data_dir).agg(
        F.lit(float(v)).alias("v"), F.count(F.when(F.col("rating") == F.lit(float(v)), 1)).alias("n")
    )


