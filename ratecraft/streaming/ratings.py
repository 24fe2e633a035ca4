"""Streaming jobs over delivered ratings.

The source is the ratings table read as a file stream (new files in the
table's folder are new micro-batches).  Every query keeps its progress and
state in a checkpoint folder, so a restart after a stop resumes where the last
committed batch ended: nothing is lost or written twice.

* ``ingest``: validate, drop re-sent copies (state keyed by the whole row, kept
  without a watermark because a copy may arrive any time later) and append to
  a rating log; invalid rows go to a quarantine sink.
* ``weekly_trend``: per-week counts and rating sums, updated by every batch,
  late ratings included.  Each batch's changed weeks are appended to an
  update table tagged with the batch id; the current value of a week is its
  row with the largest batch id.
* ``item_stats``: the current rating of every (user, item) pair is kept as
  streaming state (a running maximum by time, delivery time and stars); each
  batch appends the changed pairs.  Item statistics are computed from the
  current pairs.

For large streams, set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB
state store before the session starts; Spark's default keeps all state in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.columns import nearest_sunday, rating_is_valid, rating_reject_reason
from ratecraft.operators.clean import DELIVERY_COLUMNS, current_rating_struct
from ratecraft.sources.tables import table_path


def rating_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ratings table of ``data_dir`` as a streaming DataFrame."""
    path = table_path(data_dir, "ratings")
    static = spark.read.parquet(path)
    files = static.inputFiles()
    reader = spark.readStream.schema(static.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if len(files) == 1 and files[0].rstrip("/").endswith("/ratings.parquet"):
        stream = reader.option("pathGlobFilter", "ratings.parquet").parquet(data_dir)
    else:
        stream = reader.parquet(path)
    return stream.select(*DELIVERY_COLUMNS)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def quarantine(stream: DataFrame, out: str, checkpoint: str):
    """Start a query appending invalid delivered rows, with their reason, to ``out``."""
    bad = stream.where(~rating_is_valid()).select(*DELIVERY_COLUMNS, rating_reject_reason().alias("reason"))
    return (
        bad.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )


def ingest(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Append each distinct valid delivered row once to ``store/log``; returns the log."""
    stream = rating_stream(spark, data_dir)
    valid = stream.where(rating_is_valid()).dropDuplicates(DELIVERY_COLUMNS)
    q = (
        valid.writeStream.format("parquet").option("path", f"{store}/log")
        .option("checkpointLocation", f"{store}/_checkpoints/log")
        .outputMode("append").trigger(availableNow=True).start()
    )
    qq = quarantine(stream, f"{store}/quarantine", f"{store}/_checkpoints/quarantine")
    _run(q)
    _run(qq)
    return spark.read.parquet(f"{store}/log")


def _append_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(out)
    return write


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key with the largest batch id (a replayed batch writes identical rows)."""
    cols = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = updates.groupBy(*keys).agg(F.max(F.struct("batch_id", *cols)).alias("_l"))
    return latest.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in cols])


def weekly_trend(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Weekly counts and mean ratings kept up to date from the stream; returns the current weeks."""
    stream = rating_stream(spark, data_dir)
    valid = stream.where(rating_is_valid()).dropDuplicates(DELIVERY_COLUMNS)
    weekly = valid.groupBy(nearest_sunday("epoch_s").alias("period_s")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum")
    )
    q = (
        weekly.writeStream.outputMode("update").foreachBatch(_append_batch(f"{store}/updates"))
        .option("checkpointLocation", f"{store}/_checkpoints/weekly").trigger(availableNow=True).start()
    )
    qq = quarantine(stream, f"{store}/quarantine", f"{store}/_checkpoints/quarantine")
    _run(q)
    _run(qq)
    current = latest_per_key(spark.read.parquet(f"{store}/updates"), ["period_s"])
    return current.select(
        F.timestamp_seconds("period_s").alias("period"), "n", (F.col("rating_sum") / F.col("n")).alias("mean_rating")
    )


def current_pairs(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Current valid rating per (user, item) maintained from the stream; returns the pairs."""
    stream = rating_stream(spark, data_dir)
    pairs = stream.where(rating_is_valid()).groupBy("user_id", "item_id").agg(
        F.max(current_rating_struct()).alias("w")
    )
    flat = pairs.select("user_id", "item_id", F.col("w.epoch_s").alias("epoch_s"),
                        F.col("w.received_at").alias("received_at"), F.col("w.rating").alias("rating"))
    q = (
        flat.writeStream.outputMode("update").foreachBatch(_append_batch(f"{store}/pairs"))
        .option("checkpointLocation", f"{store}/_checkpoints/pairs").trigger(availableNow=True).start()
    )
    qq = quarantine(stream, f"{store}/quarantine", f"{store}/_checkpoints/quarantine")
    _run(q)
    _run(qq)
    updates = spark.read.parquet(f"{store}/pairs")
    best = updates.groupBy("user_id", "item_id").agg(F.max(current_rating_struct()).alias("w"))
    return best.select("user_id", "item_id", F.col("w.rating").alias("rating"), F.col("w.epoch_s").alias("epoch_s"))


def item_stats(pairs: DataFrame, l1: float = 2.75) -> DataFrame:
    """Per item: n, mean rating, regularized effect around the mean of all pairs, first rating time."""
    mu = pairs.agg(F.avg("rating")).first()[0]
    return pairs.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("mean_rating"),
        (F.sum(F.col("rating") - F.lit(mu)) / (F.count(F.lit(1)) + F.lit(float(l1)))).alias("b_item"),
        F.min("epoch_s").alias("first_s"),
    )
