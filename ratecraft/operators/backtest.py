"""Back-test of the bias model in time order: each year is scored by the model of the years before it.

Fitting one model after another would read the ratings once for every year.  Here every fitted
term is a table with one more key, ``cut``, the first year that the term must not know.  A rating
adds to the sums of all later cuts while its own row is read, so the number of passes over the
ratings does not grow with the years.

The effects of an item or a user at all cuts travel as one map, which has at most one entry for
each year.  Rows are therefore shuffled once, by user, and are never copied before a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.columns import SECONDS_PER_DAY, days_between, time_bin, user_drift
from ratecraft.operators.bias import BiasParams, item_genre_pairs
from ratecraft.operators.metrics import mae, rmse
from ratecraft.operators.sizing import bounded_broadcast

RESULT = "year int, n_train bigint, n bigint, n_cold bigint, naive_rmse double, rmse double, mae double"


def calendar_year(epoch_s: str = "epoch_s") -> F.Column:
    """The UTC year of epoch seconds, whatever the session's time zone."""
    return F.year(F.date_from_unix_date(F.floor(F.col(epoch_s) / F.lit(SECONDS_PER_DAY)).cast("int")))


def _by_cut(effects: DataFrame, key: str, name: str) -> DataFrame:
    """One row per ``key`` with ``name``, a map from cut to the other columns."""
    terms = F.struct(*[c for c in effects.columns if c not in (key, "cut")])
    return effects.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("cut", terms))).alias(name))


def backtest_by_year(ratings: DataFrame, titles: DataFrame, save, params: BiasParams = BiasParams()) -> DataFrame:
    """One row per year that has ratings in an earlier year: how well the model of all earlier years predicts it.

    ``save(df, name)`` writes a table and returns it read back.  ``n_cold`` counts rows whose user or item has no
    earlier rating; a term that the earlier years don't know adds 0.  ``naive_rmse`` is the error of their mean alone.
    """
    spark = ratings.sparkSession
    rows = ratings.select("user_id", "item_id", "rating", "epoch_s", calendar_year().alias("year"))
    earlier = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    years = rows.groupBy("year").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    cuts = years.select("year", F.sum("n").over(earlier).alias("n"), F.sum("s").over(earlier).alias("s")).where("n > 0").collect()
    if not cuts:
        return spark.createDataFrame([], RESULT)
    known = F.array(*[F.struct(F.lit(c["year"]).alias("cut"), F.lit(c["s"] / c["n"]).alias("mu"), F.lit(c["n"]).alias("n_train"))
                      for c in cuts])
    later = F.filter(known, lambda c: c["cut"] > F.col("year"))

    per_year = rows.groupBy("item_id", "year").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"), F.min("epoch_s").alias("first_s"))
    items = (
        per_year.withColumn("c", F.explode(later)).groupBy("item_id", "c.cut", "c.mu")
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.min("first_s").alias("first_s"))
        .select("item_id", "cut", "mu", ((F.col("s") - F.col("n") * F.col("mu")) / (F.col("n") + F.lit(float(params.l1)))).alias("b_item"), "first_s")
    )
    items = save(_by_cut(items, "item_id", "item"), "items")
    # a map entry has a key and three terms
    by_item = bounded_broadcast(items, items.count() * (1 + 2 * len(cuts)))

    placed = rows.repartition("user_id").join(by_item, "item_id", "left")
    trained = lambda df: df.select("*", F.explode("item").alias("cut", "i")).where(F.col("cut") > F.col("year"))
    users = (
        trained(placed).groupBy("user_id", "cut")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating") - F.col("i.mu") - F.col("i.b_item")).alias("s"), F.avg("epoch_s").alias("mean_s"))
        .select("user_id", "cut", (F.col("s") / (F.col("n") + F.lit(float(params.l2)))).alias("b_user"), "mean_s")
    )
    users = save(_by_cut(users, "user_id", "user"), "users")
    placed = placed.join(users, "user_id", "left")

    def timed(df: DataFrame) -> DataFrame:
        return df.withColumn("bin", time_bin(days_between("epoch_s", "i.first_s"), params.width, params.n_bins)).withColumn(
            "drift", user_drift(days_between("epoch_s", "u.mean_s"), params.a, params.b))

    left_over = F.col("rating") - F.col("i.mu") - F.col("i.b_item") - F.col("u.b_user")
    bins = save(
        timed(trained(placed).withColumn("u", F.col("user")[F.col("cut")])).groupBy("item_id", "cut", "bin")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(left_over).alias("b_bin"), F.sum("drift").alias("s_drift")), "item_bins")
    # what an item's bins leave over adds up to 0, so only the drift remains for the genres
    pairs = item_genre_pairs(titles)
    genres = (
        bins.groupBy("item_id", "cut").agg(F.sum("n").alias("n"), F.sum("s_drift").alias("s_drift"))
        .join(pairs, "item_id").groupBy("genre", "cut").agg((-F.sum("s_drift") / F.sum("n")).alias("b_genre"))
    )
    genre_sums = pairs.join(bounded_broadcast(save(genres, "genres")), "genre").groupBy("item_id", "cut").agg(F.sum("b_genre").alias("genre_sum"))

    own = F.filter(known, lambda c: c["cut"] == F.col("year"))
    tested = timed(
        placed.withColumn("c", F.explode(own)).select("*", "c.cut", F.col("item")[F.col("c.cut")].alias("i"), F.col("user")[F.col("c.cut")].alias("u"))
    ).select("item_id", "cut", "bin", "rating", "c.mu", "c.n_train", "i.b_item", "u.b_user", "drift")
    terms = tested.join(bins.select("item_id", "cut", "bin", "b_bin"), ["item_id", "cut", "bin"], "left").join(genre_sums, ["item_id", "cut"], "left")
    prediction = F.col("mu")
    for term in ("b_item", "b_user", "b_bin", "drift", "genre_sum"):
        prediction = prediction + F.coalesce(F.col(term), F.lit(0.0))
    return (
        terms.withColumn("prediction", prediction).groupBy(F.col("cut").alias("year"), "n_train")
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("b_item").isNull() | F.col("b_user").isNull(), 1)).alias("n_cold"),
             rmse("rating", "mu").alias("naive_rmse"), rmse("rating", "prediction").alias("rmse"), mae("rating", "prediction").alias("mae"))
    )
