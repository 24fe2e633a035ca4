"""Jobs that validate delivered ratings and attach catalogue attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.columns import release_year
from ratecraft.operators import clean
from ratecraft.plans.prepare import Prepared
from ratecraft.plans.sql_parts import RELEASE_YEAR, VALID
from ratecraft.sources import tables

CLEAN_RATINGS_SQL = "WITH " + VALID + "\nSELECT * FROM clean"

RATING_REJECTS_SQL = """
SELECT user_id, item_id, rating, epoch_s, received_at,
       CASE WHEN rating IS NULL THEN 'null_rating'
            WHEN NOT (rating >= 0.5 AND rating <= 5 AND floor(rating * 2) = rating * 2) THEN 'off_scale_rating'
            ELSE 'null_time' END AS reason,
       count(*) AS copies
FROM ratings
WHERE NOT coalesce(rating >= 0.5 AND rating <= 5 AND floor(rating * 2) = rating * 2 AND epoch_s IS NOT NULL, false)
GROUP BY ALL
"""

REPEATED_PAIRS_SQL = "WITH " + VALID + """
SELECT user_id, item_id, count(*) AS n_rows, count(DISTINCT rating) AS n_values,
       min(epoch_s) AS first_epoch_s, max(epoch_s) AS last_epoch_s
FROM (SELECT DISTINCT * FROM valid) GROUP BY user_id, item_id HAVING count(*) >= 2
"""

TITLE_RELEASE_YEAR_SQL = f"SELECT item_id, title, {RELEASE_YEAR} AS release_year FROM titles"

ENRICH_RATINGS_SQL = "WITH " + VALID + f"""
SELECT c.user_id, c.item_id, c.rating, c.epoch_s, t.title, t.genres, to_timestamp(c.epoch_s) AS ts,
       {RELEASE_YEAR} AS release_year
FROM clean c LEFT JOIN titles t USING (item_id)
"""


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current valid rating per user and item; writes the clean table and the quarantine list."""
    return Prepared.of(spark, data_dir).clean()


def rating_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct invalid delivered rows with reason and copy count (the quarantine list)."""
    return Prepared.of(spark, data_dir).rejects()


def repeated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-item pairs with more than one distinct valid delivered row."""
    return clean.repeated_pairs(tables.ratings(spark, data_dir))


def title_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogue item's release year read from the end of its title."""
    t = tables.titles(spark, data_dir)
    return t.select("item_id", "title", release_year(F.col("title")).alias("release_year"))


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings with title, genres, rating instant and release year attached."""
    ctx = Prepared.of(spark, data_dir)
    return ctx.enriched(ctx.clean()).select(
        "user_id", "item_id", "rating", "epoch_s", "title", "genres", "ts", "release_year"
    )
