"""Streaming jobs: rating log, weekly trend and per-item statistics kept up to date from delivered ratings.

Each run takes in the files that arrived since the last one, also when that ran in another process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecraft.session import store_path
from ratecraft.streaming import ratings as stream_jobs


def stream_ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, de-duplicated rating log appended from the stream."""
    return stream_jobs.ingest(spark, data_dir, store_path(spark, data_dir, "streams/ingest"))


def stream_rating_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rating counts and means maintained from the stream, late ratings included."""
    return stream_jobs.weekly_trend(spark, data_dir, store_path(spark, data_dir, "streams/weekly"))


def stream_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-item counts and regularized effects from the stream's current rating per pair."""
    pairs = stream_jobs.current_pairs(spark, data_dir, store_path(spark, data_dir, "streams/pairs"))
    return stream_jobs.item_stats(pairs)


_VALID_DISTINCT = """
WITH v AS (SELECT DISTINCT user_id, item_id, rating, epoch_s, received_at FROM ratings
           WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5 AND floor(rating * 2) = rating * 2
             AND epoch_s IS NOT NULL)"""

STREAM_INGEST_RATINGS_SQL = _VALID_DISTINCT + "\nSELECT * FROM v"

STREAM_RATING_TREND_WEEKLY_SQL = _VALID_DISTINCT + """
SELECT to_timestamp(CAST(floor((epoch_s + 43200) / 604800.0) AS BIGINT) * 604800 + 259200) AS period,
       count(*) AS n, avg(rating) AS mean_rating
FROM v GROUP BY 1
"""

STREAM_ITEM_STATS_SQL = _VALID_DISTINCT + """,
r AS (SELECT user_id, item_id, rating, epoch_s FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                                     ORDER BY epoch_s DESC, received_at DESC, rating DESC) AS rn FROM v) WHERE rn = 1),
mu_ AS (SELECT avg(rating) AS mu FROM r)
SELECT item_id, count(*) AS n, avg(rating) AS mean_rating,
       sum(rating - mu) / (count(*) + CAST(2.75 AS DOUBLE)) AS b_item, min(epoch_s) AS first_s
FROM r, mu_ GROUP BY item_id
"""
