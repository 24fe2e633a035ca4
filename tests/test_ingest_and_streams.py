"""Restartable daily upserts and streaming jobs: results equal the batch definitions, restarts double nothing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ratecraft.operators import clean, ingest
from ratecraft.streaming import ratings as stream_jobs


def _deliveries(spark):
    base = dt.datetime(2001, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for k in range(300):
        u, i = k % 37, k % 11
        rows.append((u, i, float(1 + (k % 9) / 2), 980_000_000 + k * 3600, base + dt.timedelta(hours=7 * k)))
    rows.append(rows[5])                                                     # re-sent copy
    rows.append((1, 1, 6.0, 980_000_000, base))                              # off scale
    rows.append((2, 2, None, 980_000_000, base))                             # null rating
    rows.append((3, 3, 4.0, None, base))                                     # null time
    rows.append((rows[7][0], rows[7][1], 5.0, rows[7][3] + 10, base + dt.timedelta(days=900)))  # late re-rate
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, epoch_s bigint, received_at timestamp")


def _as_set(df, cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def test_upsert_equals_clean_and_resumes(spark, scratch_dir):
    ratings = _deliveries(spark)
    expected = _as_set(clean.clean_ratings(ratings), ["user_id", "item_id", "rating", "epoch_s"])
    up = ingest.RatingUpserter(spark, f"{scratch_dir}/upserts")
    up.run(ratings, days_per_commit=30, max_commits=2)          # stop after two commits
    resumed = ingest.RatingUpserter(spark, f"{scratch_dir}/upserts").run(ratings, days_per_commit=30)
    assert _as_set(resumed, ["user_id", "item_id", "rating", "epoch_s"]) == expected
    assert up.commits.read().count() > 2


def test_upsert_merges_late_rows_of_the_last_day(spark, scratch_dir):
    noon = dt.datetime(2001, 3, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(1, 1, 3.0, 980_000_000, noon), (2, 1, 9.0, 980_000_000, noon), (1, 1, 4.0, 980_000_009, noon + dt.timedelta(hours=3)),
            (3, 1, 9.0, 980_000_000, noon + dt.timedelta(hours=4))]
    schema = "user_id bigint, item_id bigint, rating double, epoch_s bigint, received_at timestamp"
    store = f"{scratch_dir}/late"
    for n in (2, 4, 4):
        up = ingest.RatingUpserter(spark, store)
        found = up.run(spark.createDataFrame(rows[:n], schema))
    assert [r.rating for r in found.collect()] == [4.0]
    paths = [r.path for r in up.commits.read().collect()]
    assert len(paths) == 2 and spark.read.parquet(*[f"{p}-rejects" for p in paths]).count() == 2


def _write_ratings(df, folder):
    os.makedirs(folder, exist_ok=True)
    df.toPandas().to_parquet(os.path.join(folder, "ratings.parquet"), index=False, coerce_timestamps="us",
                             allow_truncated_timestamps=True)


def test_stream_ingest_restart_doubles_nothing(spark, scratch_dir):
    ratings = _deliveries(spark)
    data = f"{scratch_dir}/data"
    _write_ratings(ratings, data)
    store = f"{scratch_dir}/stream"
    first = stream_jobs.ingest(spark, data, store).count()
    again = stream_jobs.ingest(spark, data, store)
    expected = _as_set(clean.valid_ratings(ratings).dropDuplicates(), clean.DELIVERY_COLUMNS)
    assert again.count() == first == len(expected)
    assert _as_set(again, clean.DELIVERY_COLUMNS) == expected
    assert spark.read.parquet(f"{store}/quarantine").count() == 3


def test_stream_item_stats_and_trend_equal_batch(spark, scratch_dir):
    ratings = _deliveries(spark)
    data = f"{scratch_dir}/data"
    _write_ratings(ratings, data)
    pairs = stream_jobs.current_pairs(spark, data, f"{scratch_dir}/pairs")
    expected = clean.clean_ratings(ratings)
    assert _as_set(pairs, ["user_id", "item_id", "rating", "epoch_s"]) == _as_set(
        expected, ["user_id", "item_id", "rating", "epoch_s"])
    stats = {r.item_id: r.n for r in stream_jobs.item_stats(pairs).collect()}
    assert stats == {r.item_id: r["count"] for r in expected.groupBy("item_id").count().collect()}
    weekly = stream_jobs.weekly_trend(spark, data, f"{scratch_dir}/weekly")
    total = weekly.agg(F.sum("n")).first()[0]
    assert total == clean.valid_ratings(ratings).dropDuplicates().count()
