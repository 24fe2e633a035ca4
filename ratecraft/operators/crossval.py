"""The model ladder over several folds: each rating is predicted by the model of all other folds.

One fit after another would read the ratings several times for every fold.  Here each item's and each user's
effects are arrays with one entry per fold, the one that the entry's model must not know.  A rating adds to
the sums of all entries but its own fold's while its row is read, so the number of passes over the ratings
does not grow with the folds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.columns import days_between, time_bin, user_drift
from ratecraft.operators.bias import BiasParams, item_genre_pairs
from ratecraft.operators.metrics import mae, rmse
from ratecraft.operators.sizing import bounded_broadcast

STAGES = range(1, 9)


def fold_of_pair(folds: int, seed: int = 1978) -> Column:
    """The fold of a user and item, from 0: the first 32 bits of a seeded MD5, so that it depends on nothing else."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("user_id").cast("string"), F.col("item_id").cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % folds).cast("int")


def cross_predictions(ratings: DataFrame, titles: DataFrame, save, folds: int = 5, seed: int = 1978, params: BiasParams = BiasParams()) -> DataFrame:
    """fold, user_id, item_id, rating and pred1 to pred8 for every row, by models fitted on the other folds.

    A term that those folds don't know counts as 0.  ``save(df, name)`` writes a table and returns it read back."""
    rows = ratings.select("user_id", "item_id", "rating", "epoch_s", fold_of_pair(folds, seed).alias("fold"))
    sums = {r["fold"]: (r["n"], r["s"]) for r in rows.groupBy("fold").agg(F.count("*").alias("n"), F.sum("rating").alias("s")).collect()}
    others = [[v for f, v in sums.items() if f != k] for k in range(folds)]
    mus = [sum(s for _, s in o) / sum(n for n, _ in o) if o else 0.0 for o in others]

    def effects(df: DataFrame, key: str, name: str, penalty: float, left_over, time: Column) -> DataFrame:
        """One row per ``key`` with an array of the models' b (with penalty), b0 (without) and time; null where a model has no row of the key."""
        found = df.groupBy(key).agg(*[x for k in range(folds) for x in (
            F.count(F.when(F.col("fold") != k, 1)).alias(f"n{k}"),
            F.sum(F.when(F.col("fold") != k, left_over(k))).alias(f"s{k}"),
            time(F.when(F.col("fold") != k, F.col("epoch_s"))).alias(f"t{k}"))])
        return save(found.select(key, F.array(*[F.when(F.col(f"n{k}") > 0, F.struct(
            (F.col(f"s{k}") / (F.col(f"n{k}") + F.lit(float(penalty)))).alias("b"), (F.col(f"s{k}") / F.col(f"n{k}")).alias("b0"),
            F.col(f"t{k}").alias("time"))) for k in range(folds)]).alias(name)), name)

    items = effects(rows, "item_id", "items", params.l1, lambda k: F.col("rating") - F.lit(mus[k]), F.min)
    placed = rows.join(bounded_broadcast(items, items.count() * 4 * folds), "item_id")
    users = effects(placed, "user_id", "users", params.l2, lambda k: F.col("rating") - F.lit(mus[k]) - F.col("items")[k]["b"], F.avg)
    placed = placed.join(users, "user_id")

    def of_model(df: DataFrame, models: Column) -> DataFrame:
        """``df`` under each of ``models``: mu, the item's (i) and the user's (u) effects, the time bin and the drift."""
        return df.withColumn("model", F.explode(models)).select(
            "fold", "model", "user_id", "item_id", "rating", "epoch_s", F.get(F.array(*map(F.lit, mus)), "model").alias("mu"),
            F.get("items", "model").alias("i"), F.get("users", "model").alias("u")).withColumn(
            "bin", time_bin(days_between("epoch_s", "i.time"), params.width, params.n_bins)).withColumn(
            "drift", user_drift(days_between("epoch_s", "u.time"), params.a, params.b))

    every = F.array(*map(F.lit, range(folds)))
    left_over = F.col("rating") - F.col("mu") - F.col("i.b") - F.col("u.b")
    bins = save(of_model(placed, F.filter(every, lambda k: k != F.col("fold"))).groupBy("item_id", "model", "bin").agg(
        F.count("*").alias("n"), F.avg(left_over).alias("b_bin"), F.sum("drift").alias("s_drift")), "item_bins")
    # what an item's bins leave over adds up to 0, so only the drift remains for the genres
    pairs = item_genre_pairs(titles)
    genres = save(bins.groupBy("item_id", "model").agg(F.sum("n").alias("n"), F.sum("s_drift").alias("s_drift")).join(pairs, "item_id")
                  .groupBy("genre", "model").agg((-F.sum("s_drift") / F.sum("n")).alias("b_genre")), "genres")
    genre_sums = pairs.join(bounded_broadcast(genres), "genre").groupBy("item_id", "model").agg(F.sum("b_genre").alias("genre_sum"))

    known = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    terms = of_model(placed, F.array("fold")).join(bins.select("item_id", "model", "bin", "b_bin"), ["item_id", "model", "bin"], "left").join(
        genre_sums, ["item_id", "model"], "left")
    with_item = F.col("mu") + known("i.b")
    full = [with_item + known("u.b")]
    for term in ("b_bin", "drift", "genre_sum"):
        full.append(full[-1] + known(term))
    stages = [F.col("mu"), F.col("mu") + known("i.b0"), with_item, with_item + known("u.b0"), *full]
    return terms.select("fold", "user_id", "item_id", "rating", *[p.alias(f"pred{k}") for k, p in zip(STAGES, stages)])


def ladder_spread(predictions: DataFrame) -> DataFrame:
    """stage, rmse and mae as means over the folds, rmse_sd, and the gain on the stage before with its deviation over the folds."""
    by_fold = predictions.groupBy("fold").agg(*[x for k in STAGES for x in (
        rmse("rating", f"pred{k}").alias(f"r{k}"), mae("rating", f"pred{k}").alias(f"m{k}"))])
    stages = by_fold.select(F.explode(F.array(*[F.struct(
        F.lit(k).alias("stage"), F.col(f"r{k}").alias("r"), F.col(f"m{k}").alias("m"),
        (F.col(f"r{k - 1}") - F.col(f"r{k}") if k > 1 else F.lit(None).cast("double")).alias("g")) for k in STAGES])).alias("s")).select("s.*")
    return stages.groupBy("stage").agg(F.avg("r").alias("rmse"), F.avg("m").alias("mae"), F.stddev_samp("r").alias("rmse_sd"),
                                       F.avg("g").alias("gain"), F.stddev_samp("g").alias("gain_sd"))
