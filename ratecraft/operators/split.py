"""Repeatable, partition-independent splits of a rating table.

A stratified split holds out ``ceil(p * n)`` rows of each rating stratum, the
rows with the smallest MD5 of ``'seed:user_id:item_id'``.  Ranking every row of
a stratum in one window would send a quarter of the data through one task, so
the cut is found from counts instead:

1. one pass counts rows per (stratum, hash prefix);
2. a window over that small count table finds, per stratum, the prefix bucket
   where the cut falls and how many of its rows are still needed;
3. only the rows of the (at most four) boundary buckets are ranked, to find the
   last row held out of each stratum; MD5 spreads rows evenly, so a boundary
   bucket holds about ``sqrt(n)`` rows;
4. every row is compared with the last one of its stratum, by a plain expression.

The result equals a full ``row_number()`` per stratum ordered by the hash.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.columns import split_hash

KEYS = ("user_id", "item_id")


def rating_breaks(df: DataFrame, value: str = "rating") -> tuple[list[float], int]:
    """Distinct quartiles of ``value`` above its minimum, and the row count.

    Quartiles interpolate linearly between order statistics (position
    ``1 + (n - 1) f``).  ``percentile`` keeps one counter per distinct value,
    which for star ratings is a handful.
    """
    row = df.agg(
        F.min(value).alias("lo"),
        F.percentile(value, [0.25, 0.5, 0.75]).alias("q"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    if row["lo"] is None:
        return [], int(row["n"])
    breaks = sorted({float(q) for q in row["q"] if q != row["lo"]})
    return breaks, int(row["n"])


def stratum_column(breaks: list[float], value: str = "rating") -> F.Column:
    """How many of the breaks the value exceeds (0 to 3)."""
    expr = F.lit(0)
    for b in breaks:
        expr = expr + (F.col(value) > F.lit(b)).cast("int")
    return expr.cast("int")


def _prefix_length(n: int) -> int:
    """Hex characters of hash prefix so that buckets and boundary rows both stay near sqrt(n)."""
    if n <= 1:
        return 1
    return max(1, min(8, math.ceil(math.log(math.sqrt(n), 16))))


def stratified_split(df: DataFrame, p: float, seed: int, value: str = "rating",
                     keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Add ``stratum`` and ``held_out`` to every row of ``df``.

    Rows are ordered within their stratum by the MD5 of ``'seed:key...'`` and
    the first ``ceil(p * n)`` are held out.  Nothing depends on row order or
    partitioning.  ``keys`` identify a row; repeated rows stay on one side.
    """
    breaks, n = rating_breaks(df, value)
    plen = _prefix_length(n)
    keyed = (
        df.withColumn("stratum", stratum_column(breaks, value))
        .withColumn("_h", split_hash(seed, *keys))
        .withColumn("_pfx", F.substring("_h", 1, plen))
    )
    counts = keyed.groupBy("stratum", "_pfx").agg(F.count(F.lit(1)).alias("_c"))
    by_prefix = Window.partitionBy("stratum").orderBy("_pfx")
    edges = (
        counts.withColumn("_before", F.coalesce(F.sum("_c").over(by_prefix.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_n", F.sum("_c").over(Window.partitionBy("stratum")))
        .withColumn("_k", F.ceil(F.lit(float(p)) * F.col("_n")).cast("bigint"))
        .where((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_before") + F.col("_c")))
        .select("stratum", "_pfx", (F.col("_k") - F.col("_before")).alias("_need"))
        .collect()
    )
    # At most one boundary bucket per stratum; a stratum with none holds nothing out.
    at_edge = F.lit(False)
    need = F.lit(None).cast("bigint")
    for e in edges:
        in_stratum = F.col("stratum") == F.lit(e["stratum"])
        at_edge = at_edge | (in_stratum & (F.col("_pfx") == F.lit(e["_pfx"])))
        need = F.when(in_stratum, F.lit(e["_need"])).otherwise(need)
    rank = Window.partitionBy("stratum").orderBy("_h", *keys)
    last = keyed.where(at_edge).withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") == need).collect() if edges else []
    held_out = F.lit(False)
    for row in last:
        upto = F.struct(*[F.lit(row[c]).cast(keyed.schema[c].dataType).alias(c) for c in ("_h", *keys)])
        held_out = held_out | ((F.col("stratum") == F.lit(row["stratum"])) & (F.struct("_h", *keys) <= upto))
    return keyed.withColumn("held_out", held_out).drop("_h", "_pfx")


def holdout_with_putback(clean: DataFrame, p: float = 0.1, seed: int = 1, save=lambda df: df) -> DataFrame:
    """Label rows 'validation' or 'dev': a stratified hold-out whose users and items all occur in dev.

    ``held_out`` keeps the first-pass flag, so put-back rows are ``held_out and split == 'dev'``.

    Held-out rows whose user or item does not occur among the kept rows go back
    to dev.  The item key set is bounded by the catalogue; the user key set is
    joined with a shuffle, so it may grow with the data.  ``save(df)`` may write
    the flagged rows, which are read four times, and return them read back.
    """
    split = save(stratified_split(clean, p, seed))
    kept = split.where(~F.col("held_out"))
    held = split.where(F.col("held_out"))
    dev_users = kept.select("user_id").distinct().withColumn("_u", F.lit(True))
    dev_items = kept.select("item_id").distinct().withColumn("_i", F.lit(True))
    held = (
        held.join(dev_users, "user_id", "left")
        .join(dev_items, "item_id", "left")
        .withColumn(
            "split",
            F.when(F.col("_u").isNotNull() & F.col("_i").isNotNull(), F.lit("validation")).otherwise(F.lit("dev")),
        )
        .drop("_u", "_i")
    )
    kept = kept.withColumn("split", F.lit("dev"))
    return kept.unionByName(held).select(*[c for c in clean.columns], "held_out", "split")


def warm_test_split(dev: DataFrame, p: float = 0.2, seed: int = 1978, save=lambda df: df) -> DataFrame:
    """Label dev rows 'train', 'test' or 'dropped'; test rows have a user and an item seen in train.

    ``save`` is as in :func:`holdout_with_putback`.
    """
    split = save(stratified_split(dev, p, seed))
    train = split.where(~F.col("held_out"))
    held = split.where(F.col("held_out"))
    train_users = train.select("user_id").distinct().withColumn("_u", F.lit(True))
    train_items = train.select("item_id").distinct().withColumn("_i", F.lit(True))
    held = (
        held.join(train_users, "user_id", "left")
        .join(train_items, "item_id", "left")
        .withColumn(
            "split",
            F.when(F.col("_u").isNotNull() & F.col("_i").isNotNull(), F.lit("test")).otherwise(F.lit("dropped")),
        )
        .drop("_u", "_i")
    )
    train = train.withColumn("split", F.lit("train"))
    return train.unionByName(held).select(*[c for c in dev.columns], "split")


def sample_entities(dev: DataFrame, n_users: int = 6987, n_items: int = 1068, seed: int = 1978) -> DataFrame:
    """Dev rows whose user is among the ``n_users`` and item among the ``n_items`` with the smallest seeded MD5.

    The two samples are bounded by their parameters, so each is ranked by a
    global sort of distinct keys and then semi-joined.
    """
    users = (
        dev.select("user_id").distinct()
        .withColumn("_h", split_hash(seed, "user_id"))
        .orderBy("_h", "user_id").limit(n_users).select("user_id")
    )
    items = (
        dev.select("item_id").distinct()
        .withColumn("_h", split_hash(seed, "item_id"))
        .orderBy("_h", "item_id").limit(n_items).select("item_id")
    )
    return (
        dev.join(F.broadcast(items), "item_id", "left_semi")
        .join(F.broadcast(users), "user_id", "left_semi")
        .select("user_id", "item_id", "rating", "epoch_s")
    )
