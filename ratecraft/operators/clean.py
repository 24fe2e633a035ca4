"""Validation and de-duplication of delivered ratings.

Delivered rows can be re-sent (exact copies), re-rated (same user and item,
later time), off the star scale or missing a value.  The clean table keeps one
current rating per (user, item); everything invalid goes to a quarantine list
with a reason and a copy count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.columns import rating_is_valid, rating_reject_reason

RATING_COLUMNS = ["user_id", "item_id", "rating", "epoch_s"]
DELIVERY_COLUMNS = RATING_COLUMNS + ["received_at"]


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Delivered rows that pass validation, all five columns kept."""
    return ratings.select(*DELIVERY_COLUMNS).where(rating_is_valid())


def current_rating_struct() -> F.Column:
    """Ordering that picks a pair's current row: latest time, then latest delivery, then larger stars."""
    return F.struct("epoch_s", "received_at", "rating")


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """One current valid rating per (user_id, item_id).

    A single grouped max over (epoch_s, received_at, rating) picks the winner;
    partial aggregation collapses re-sent copies before the shuffle, so a hot
    pair or item never lands whole in one task.
    """
    best = valid_ratings(ratings).groupBy("user_id", "item_id").agg(F.max(current_rating_struct()).alias("best"))
    return best.select(
        "user_id",
        "item_id",
        F.col("best.rating").alias("rating"),
        F.col("best.epoch_s").alias("epoch_s"),
    )


def rating_rejects(ratings: DataFrame) -> DataFrame:
    """Distinct invalid delivered rows with the first failing rule and their number of copies."""
    bad = ratings.select(*DELIVERY_COLUMNS).where(~rating_is_valid())
    return (
        bad.groupBy(*DELIVERY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .select(*DELIVERY_COLUMNS, rating_reject_reason().alias("reason"), "copies")
    )


def repeated_pairs(ratings: DataFrame) -> DataFrame:
    """(user, item) pairs with two or more distinct valid rows, which a user-by-item matrix cannot hold."""
    distinct_rows = valid_ratings(ratings).dropDuplicates()
    return (
        distinct_rows.groupBy("user_id", "item_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("rating").alias("n_values"),
            F.min("epoch_s").alias("first_epoch_s"),
            F.max("epoch_s").alias("last_epoch_s"),
        )
        .where(F.col("n_rows") >= 2)
    )
