"""Jobs that build the repeatable development, validation, training and test sets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import split
from ratecraft.plans.prepare import Prepared
from ratecraft.plans.sql_parts import RELEASE_YEAR, SPLITS, VALID, stratified

log = logging.getLogger(__name__)

STRATIFIED_SPLIT_SQL = "WITH " + VALID + "," + stratified("s", "clean", 0.1, 1) + """
SELECT user_id, item_id, stratum, held_out FROM s
"""

HOLDOUT_WITH_PUTBACK_SQL = "WITH " + SPLITS + "\nSELECT * FROM holdout"

WARM_TEST_SPLIT_SQL = "WITH " + SPLITS + "\nSELECT * FROM warm"

BUILD_HOLDOUT_SNAPSHOT_SQL = "WITH " + SPLITS + f"""
SELECT h.user_id, h.item_id, h.rating, h.epoch_s, t.title, t.genres, {RELEASE_YEAR} AS release_year, h.split
FROM holdout h LEFT JOIN titles t USING (item_id)
"""

SAMPLE_ENTITIES_SQL = "WITH " + SPLITS + """,
su AS (SELECT user_id FROM (SELECT DISTINCT user_id FROM dev)
       ORDER BY md5('1978:' || CAST(user_id AS VARCHAR)) LIMIT 6987),
si AS (SELECT item_id FROM (SELECT DISTINCT item_id FROM dev)
       ORDER BY md5('1978:' || CAST(item_id AS VARCHAR)) LIMIT 1068)
SELECT user_id, item_id, rating, epoch_s FROM dev
WHERE user_id IN (SELECT user_id FROM su) AND item_id IN (SELECT item_id FROM si)
"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratum and hold-out flag of every clean rating (share 0.1, seed 1)."""
    s = split.stratified_split(Prepared.of(spark, data_dir).clean(), 0.1, 1)
    return s.select("user_id", "item_id", "stratum", "held_out")


def holdout_with_putback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean rating labelled 'dev' or 'validation'."""
    return Prepared.of(spark, data_dir).holdout().select("user_id", "item_id", "rating", "epoch_s", "split")


def warm_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dev rating labelled 'train', 'test' or 'dropped'; train and test are persisted."""
    return Prepared.of(spark, data_dir).warm().select("user_id", "item_id", "rating", "epoch_s", "split")


def build_holdout_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, enrich and split the ratings; writes the development and validation tables."""
    ctx = Prepared.of(spark, data_dir)
    snap = ctx.snapshot()
    if ctx.putback_count is None:
        h = ctx.holdout()
        ctx.putback_count = h.where((F.col("split") == "dev") & F.col("held_out")).count()
        log.info("held-out rows returned to development: %d", ctx.putback_count)
    return snap


def sample_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev ratings of a repeatable sample of 6,987 users and 1,068 items (seed 1978)."""
    return split.sample_entities(Prepared.of(spark, data_dir).dev())
