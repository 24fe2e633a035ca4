"""The additive bias model.

    pred(u, i, t) = mu + b_item(i) + b_user(u) + b_bin(i, bin(t)) + drift(u, t) + genre_sum(i)

Each term is fitted once, in this order, on what the earlier terms leave over:

* ``mu``      - mean training rating;
* ``b_item``  - ``sum(r - mu) / (n + l1)`` per item, with the item's first rating time;
* ``b_user``  - ``sum(r - mu - b_item) / (n + l2)`` per user, with the user's mean rating time;
* ``b_bin``   - mean of ``r - mu - b_item - b_user`` per item and time bin (days since the
  item's first rating, width ``w``, ten bins), not regularized;
* ``drift``   - ``a * sign(x) * |x|^b``, x the days since the user's mean rating time;
* ``b_genre`` - mean residual after all the above over rows whose item has the genre,
  each genre alone; an item's ``genre_sum`` adds the effects of its genres.

All terms are grouped aggregates.  Item and item-bin tables are bounded by the
catalogue and joined by broadcast after a size check; the user table grows
with the data and is joined by a shuffle, leaving skew to adaptive execution.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.columns import days_between, genre_tokens, time_bin, user_drift
from ratecraft.operators.sizing import bounded_broadcast

DEFAULT_BINS = 10
SCALARS = "mu double, n_train bigint, l1 double, l2 double, width double, a double, b double, n_bins int"


@dataclass(frozen=True)
class BiasParams:
    """Model parameters; the defaults are the starting values of the original analysis."""

    l1: float = 2.75
    l2: float = 5.0
    width: float = 780.0
    a: float = -0.00075
    b: float = 0.4
    n_bins: int = DEFAULT_BINS

    def with_(self, **changes) -> "BiasParams":
        return replace(self, **changes)

    def as_dict(self) -> dict:
        return asdict(self)


def global_mean(train: DataFrame) -> tuple[float | None, int]:
    """Mean rating and row count of the training rows."""
    row = train.agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n")).first()
    return (None if row["mu"] is None else float(row["mu"])), int(row["n"])


def item_sums(train: DataFrame, mu: float) -> DataFrame:
    """Per item: n, ``s = sum(rating - mu)`` and ``first_s``; all item effects derive from these."""
    return train.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("rating") - F.lit(mu)).alias("s"),
        F.min("epoch_s").alias("first_s"),
    )


def item_effects(train: DataFrame, mu: float, l1: float) -> DataFrame:
    """item_id, n, b_item (penalty ``l1``), b_item0 (penalty 0), first_s."""
    sums = item_sums(train, mu)
    return sums.select(
        "item_id",
        "n",
        (F.col("s") / (F.col("n") + F.lit(float(l1)))).alias("b_item"),
        (F.col("s") / F.col("n")).alias("b_item0"),
        "first_s",
    )


def user_sums(train: DataFrame, items: DataFrame, mu: float, n_items: int | None = None) -> DataFrame:
    """Per user: n, ``s = sum(rating - mu - b_item)`` and ``mean_s``."""
    rows = train.join(bounded_broadcast(items.select("item_id", "b_item"), n_items), "item_id")
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("rating") - F.lit(mu) - F.col("b_item")).alias("s"),
        F.avg("epoch_s").alias("mean_s"),
    )


def user_effects(train: DataFrame, items: DataFrame, mu: float, l2: float, n_items: int | None = None) -> DataFrame:
    """user_id, n, b_user (penalty ``l2``), b_user0 (penalty 0), mean_s."""
    sums = user_sums(train, items, mu, n_items)
    return sums.select(
        "user_id",
        "n",
        (F.col("s") / (F.col("n") + F.lit(float(l2)))).alias("b_user"),
        (F.col("s") / F.col("n")).alias("b_user0"),
        "mean_s",
    )


def with_item_user_terms(rows: DataFrame, items: DataFrame, users: DataFrame, params: BiasParams,
                         n_items: int | None = None, how: str = "inner") -> DataFrame:
    """Attach item and user terms, the time bin and the drift to rating rows."""
    it = bounded_broadcast(items.select("item_id", "b_item", "b_item0", "first_s"), n_items)
    us = users.select("user_id", "b_user", "b_user0", "mean_s")
    out = rows.join(it, "item_id", how).join(us, "user_id", how)
    days = days_between(F.col("epoch_s"), F.col("first_s"))
    x = days_between(F.col("epoch_s"), F.col("mean_s"))
    return (
        out.withColumn("days", days)
        .withColumn("bin", time_bin(F.col("days"), params.width, params.n_bins))
        .withColumn("x", x)
        .withColumn("drift", user_drift(F.col("x"), params.a, params.b))
    )


def item_bin_sums(train_terms: DataFrame, mu: float) -> DataFrame:
    """Per (item, bin): n, sum of the stage-5 residual, sum of drift."""
    e5 = F.col("rating") - F.lit(mu) - F.col("b_item") - F.col("b_user")
    return train_terms.groupBy("item_id", "bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(e5).alias("s5"),
        F.sum("drift").alias("s_drift"),
    )


def item_genre_pairs(titles: DataFrame) -> DataFrame:
    """(item_id, genre) for every distinct token of every catalogue row."""
    return titles.select("item_id", F.explode(genre_tokens(F.col("genres"))).alias("genre"))


def genre_effects_from_item_residuals(item_resid: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per genre: n and mean residual, from per-item residual sums and (item, genre) pairs."""
    return (
        item_resid.join(pairs, "item_id")
        .groupBy("genre")
        .agg(F.sum("n").alias("n"), (F.sum("s") / F.sum("n")).alias("b_genre"))
    )


def genre_effects_regex(item_resid: DataFrame, titles: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """As :func:`genre_effects_from_item_residuals`, membership being a regex match of the token in the genres string.

    The vocabulary is small and bounded, so it is broadcast into a conditional
    join that emits only matching (genres string, token) pairs.
    """
    strings = item_resid.join(titles.select("item_id", "genres"), "item_id").groupBy("genres").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s")
    )
    vocab = bounded_broadcast(vocabulary.select("genre"))
    matched = strings.join(vocab, F.expr("genres rlike genre"))
    effects = matched.groupBy("genre").agg(F.sum("n").alias("n"), (F.sum("s") / F.sum("n")).alias("b_genre"))
    # a token that matches nothing as a pattern, such as 'Cash$', has no rows and no effect
    return vocabulary.select("genre").distinct().join(effects, "genre", "left").select(
        "genre", F.coalesce("n", F.lit(0)).alias("n"), "b_genre")


def item_genre_sums(titles: DataFrame, genres: DataFrame) -> DataFrame:
    """Per catalogue item: the sum of the fitted effects of its distinct genre tokens (0 when none)."""
    pairs = item_genre_pairs(titles)
    summed = pairs.join(bounded_broadcast(genres.select("genre", "b_genre")), "genre").groupBy("item_id").agg(
        F.sum("b_genre").alias("genre_sum")
    )
    return (
        titles.select("item_id").distinct()
        .join(summed, "item_id", "left")
        .select("item_id", F.coalesce("genre_sum", F.lit(0.0)).alias("genre_sum"))
    )


@dataclass
class BiasModel:
    """Fitted term tables; ``mu`` and the parameters are scalars."""

    params: BiasParams
    mu: float
    n_train: int
    items: DataFrame       # item_id, n, b_item, b_item0, first_s
    users: DataFrame       # user_id, n, b_user, b_user0, mean_s
    item_bins: DataFrame   # item_id, bin, n, b_bin
    genres: DataFrame      # genre, n, b_genre
    genre_sums: DataFrame  # item_id, genre_sum
    n_items: int | None = None
    n_item_bins: int | None = None

    def predict_stages(self, rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """pred1..pred8 for rows whose user and item were seen in training; an unfitted item-bin adds 0.

        ``keep`` names further columns of the joined terms (such as ``x`` or ``drift``) to return.
        """
        t = with_item_user_terms(rows, self.items, self.users, self.params, self.n_items)
        bins = bounded_broadcast(self.item_bins.select("item_id", "bin", "b_bin"), self.n_item_bins)
        # one row per catalogue title: Spark broadcasts it only if its size allows
        t = t.join(bins, ["item_id", "bin"], "left").join(self.genre_sums, "item_id", "left")
        mu = F.lit(self.mu)
        b_bin = F.coalesce(F.col("b_bin"), F.lit(0.0))
        g = F.coalesce(F.col("genre_sum"), F.lit(0.0))
        pred3 = mu + F.col("b_item")
        pred5 = pred3 + F.col("b_user")
        pred6 = pred5 + b_bin
        pred7 = pred6 + F.col("drift")
        return t.select(
            "user_id",
            "item_id",
            "rating",
            mu.alias("pred1"),
            (mu + F.col("b_item0")).alias("pred2"),
            pred3.alias("pred3"),
            (pred3 + F.col("b_user0")).alias("pred4"),
            pred5.alias("pred5"),
            pred6.alias("pred6"),
            pred7.alias("pred7"),
            (pred7 + g).alias("pred8"),
            *keep,
        )

    def predict_cold(self, rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Full-model prediction where any unknown user, item, bin or genre term counts as 0.

        ``keep`` names further columns of ``rows`` to return.
        """
        t = with_item_user_terms(rows, self.items, self.users, self.params, self.n_items, how="left")
        bins = bounded_broadcast(self.item_bins.select("item_id", "bin", "b_bin"), self.n_item_bins)
        # one row per catalogue title: Spark broadcasts it only if its size allows
        t = t.join(bins, ["item_id", "bin"], "left").join(self.genre_sums, "item_id", "left")
        terms = [F.coalesce(F.col(c), F.lit(0.0)) for c in ("b_item", "b_user", "b_bin", "drift", "genre_sum")]
        pred = F.lit(self.mu)
        for term in terms:
            pred = pred + term
        return t.select(*keep, "user_id", "item_id", "rating", pred.alias("prediction"))

    def scalars(self, spark: SparkSession) -> DataFrame:
        """One row with ``mu``, the number of training rows and the parameters: what the term tables don't hold."""
        return spark.createDataFrame([(self.mu, self.n_train, *self.params.as_dict().values())], SCALARS)

    def summary(self, spark: SparkSession) -> DataFrame:
        p = self.params
        row = [(
            self.mu, self.n_train, self.items.count(), self.users.count(), self.item_bins.count(),
            self.genres.count(), float(p.l1), float(p.l2), float(p.width), float(p.a), float(p.b),
        )]
        schema = (
            "mu double, n_train bigint, n_items bigint, n_users bigint, n_item_bins bigint, n_genres bigint, "
            "l1 double, l2 double, width double, a double, b double"
        )
        return spark.createDataFrame(row, schema)


def load_bias_model(spark: SparkSession, folder: str) -> BiasModel:
    """The model stored in ``folder``: its scalars and term tables, one Parquet table each.  Nothing is refitted."""
    stored = spark.read.parquet(f"{folder}/scalars").first().asDict()
    mu, n_train = stored.pop("mu"), stored.pop("n_train")
    items, users, item_bins, genres, genre_sums = (
        spark.read.parquet(f"{folder}/{name}") for name in ("items", "users", "item_bins", "genres", "item_genre_sums"))
    return BiasModel(BiasParams(**stored), mu, n_train, items, users, item_bins, genres, genre_sums,
                     items.count(), item_bins.count())


def fit_bias_model(train: DataFrame, titles: DataFrame, params: BiasParams = BiasParams(),
                   save=None, regex_genres: bool = False) -> BiasModel:
    """Fit every term on ``train`` at ``params``.

    ``save(df, name)`` may persist each term table and return it read back
    (which also cuts lineage); by default tables stay lazy.
    The genre residual of an item is computed from the (item, bin) aggregate as
    ``sum_e5 - n * b_bin - sum_drift`` per bin, so the rows pass through only
    one row-level shuffle (the join with user terms).
    """
    keep = save or (lambda df, name: df)
    mu, n_train = global_mean(train)
    items = keep(item_effects(train, mu, params.l1), "items")
    n_items = items.count()
    users = keep(user_effects(train, items, mu, params.l2, n_items), "users")
    terms = with_item_user_terms(train.select("user_id", "item_id", "rating", "epoch_s"), items, users, params, n_items)
    ib = keep(item_bin_sums(terms, mu), "item_bin_sums")
    item_bins = keep(
        ib.select("item_id", "bin", "n", (F.col("s5") / F.col("n")).alias("b_bin")), "item_bins"
    )
    n_item_bins = item_bins.count()
    item_resid = ib.groupBy("item_id").agg(
        F.sum(F.col("s5") - F.col("n") * (F.col("s5") / F.col("n")) - F.col("s_drift")).alias("s"),
        F.sum("n").alias("n"),
    )
    trained_titles = titles.join(items.select("item_id"), "item_id", "left_semi")
    if regex_genres:
        vocab = trained_titles.select(F.explode(genre_tokens(F.col("genres"))).alias("genre")).distinct()
        genres = keep(genre_effects_regex(item_resid, titles, vocab), "genres")
    else:
        genres = keep(genre_effects_from_item_residuals(item_resid, item_genre_pairs(trained_titles)), "genres")
    genre_sums = keep(item_genre_sums(titles, genres), "item_genre_sums")
    return BiasModel(params, mu, n_train, items, users, item_bins, genres, genre_sums, n_items, n_item_bins)
