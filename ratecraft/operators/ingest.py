"""Restartable loaders: uploaded archives, daily rating batches and catalogue merges.

None of these rewrite or delete what an earlier run wrote.  Each commit writes
its output under a fresh folder and only then appends one record to a commit
log; readers see committed folders only.  A stop between the two steps leaves
an orphan folder that nothing reads, and the work is redone under a new one,
so nothing is lost or doubled.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ratecraft.functions.columns import rating_is_valid, rating_reject_reason
from ratecraft.operators.clean import DELIVERY_COLUMNS, current_rating_struct
from ratecraft.sources import archives as arch
from ratecraft.sources import lines

log = logging.getLogger(__name__)


class CommitLog:
    """An append-only table of commit records under ``folder/commits``."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.path = f"{folder.rstrip('/')}/commits"
        self.schema = schema

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.schema).parquet(self.path)  # columns that older records lack are null
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema)

    def append(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.mode("append").parquet(self.path)


class ArchiveLoader:
    """Loads each uploaded archive once into typed rating, rejected-line and catalogue tables.

    The ratings and the catalogue member of an archive are committed separately.  One that cannot be read gives no
    rows and is not committed, so every run reports it and tries it again, until a sound archive has taken its place.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store.rstrip("/")
        self.commits = CommitLog(spark, self.store, "run_id string, path string, member string, status string")

    def load(self, archives: DataFrame) -> DataFrame:
        """Load the members not yet committed; returns path, status, members and member for those handled in this run."""
        run_id = uuid.uuid4().hex[:12]
        run = f"{self.store}/runs/{run_id}"
        done = self.commits.read()
        pending = {m: archives.join(done.where(F.col("member") == m).select("path"), "path", "left_anti")
                   for m in (arch.RATINGS_MEMBER, arch.TITLES_MEMBER)}
        for member, rows in pending.items():
            arch.archive_status(rows, member).withColumn("member", F.lit(member)).write.mode("append").parquet(f"{run}/status")
        status = self.spark.read.parquet(f"{run}/status")
        handled = status.select("path", "member", "status").collect()
        for r in handled:
            if r["status"] == "unreadable" or (r["status"] != "ok" and r["member"] == arch.RATINGS_MEMBER):
                log.warning("archive %s, %s: %s", r["path"], r["member"], r["status"])
        sound = [(run_id, *r) for r in handled if r["status"] != "unreadable"]
        if not sound:
            return status
        parsed = lines.parse_rating_lines(
            arch.read_member(pending[arch.RATINGS_MEMBER], arch.RATINGS_MEMBER).withColumnRenamed("path", "file"))
        parsed.where(F.col("status") == "accepted").select(
            F.col("file").alias("path"), "line_no", "user_id", "item_id", "rating", "epoch_s"
        ).write.parquet(f"{run}/ratings")
        lines.rejected_lines(parsed).write.parquet(f"{run}/rejects")
        titles = arch.read_member(pending[arch.TITLES_MEMBER], arch.TITLES_MEMBER).withColumnRenamed("path", "file")
        lines.parse_title_lines(titles).withColumnRenamed("file", "path").write.parquet(f"{run}/titles")
        self.commits.append(sound)
        return status

    def _committed(self, name: str) -> DataFrame | None:
        runs = [r["run_id"] for r in self.commits.read().select("run_id").distinct().collect()]
        if not runs:
            return None
        return self.spark.read.parquet(*[f"{self.store}/runs/{r}/{name}" for r in runs])

    def ratings(self) -> DataFrame:
        df = self._committed("ratings")
        return df if df is not None else self.spark.createDataFrame(
            [], "path string, line_no bigint, user_id bigint, item_id bigint, rating double, epoch_s bigint")

    def rejects(self) -> DataFrame:
        df = self._committed("rejects")
        return df if df is not None else self.spark.createDataFrame(
            [], "file string, line_no bigint, value string, reason string")

    def titles(self) -> DataFrame:
        df = self._committed("titles")
        return df if df is not None else self.spark.createDataFrame(
            [], "path string, line_no bigint, item_id bigint, title string, genres string")


def merge_catalogue(titles: DataFrame, archive_titles: DataFrame, archives: DataFrame) -> DataFrame:
    """Catalogue rows with archive rows winning: newest archive per item (ties: larger path), then the later line."""
    ranked = (
        archive_titles.where(F.col("item_id").isNotNull())
        .join(archives.select("path", "modification_time"), "path")
        .groupBy("item_id")
        .agg(F.max(F.struct("modification_time", "path", "line_no", "title", "genres")).alias("w"))
        .select("item_id", F.col("w.title").alias("a_title"), F.col("w.genres").alias("a_genres"))
    )
    merged = titles.select("item_id", "title", "genres").join(ranked, "item_id", "full")
    from_archive = F.col("a_title").isNotNull() | F.col("a_genres").isNotNull()
    return merged.select(
        "item_id",
        F.when(from_archive, F.col("a_title")).otherwise(F.col("title")).alias("title"),
        F.when(from_archive, F.col("a_genres")).otherwise(F.col("genres")).alias("genres"),
        F.when(F.col("title").isNull() & F.col("genres").isNull(), F.lit("added"))
        .when(from_archive & ((F.col("a_title") != F.col("title")) | (F.col("a_genres") != F.col("genres"))),
              F.lit("changed"))
        .otherwise(F.lit("kept")).alias("change"),
    )


def utc_day(ts_col: str = "received_at") -> F.Column:
    """UTC calendar day number of an instant, independent of the session time zone."""
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("bigint")


class RatingUpserter:
    """Merges daily delivery batches into a current-ratings table keyed by (user_id, item_id).

    Batches are the UTC days of ``received_at``, applied in day order.  An
    incoming valid row replaces the stored one when it is larger by
    (epoch_s, received_at, rating); since that rule is a maximum, several
    consecutive days can be merged in one commit with the same result as one
    commit per day.  Each commit writes a new version of the table and then
    records the version, its last day and that day's number of deliveries in the
    commit log.  A restart resumes after the last recorded day, or with that day
    if it has got more deliveries since; merging a row again changes nothing.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store.rstrip("/")
        self.commits = CommitLog(spark, self.store, "version bigint, last_day bigint, path string, n_rows bigint, n_last_day bigint")

    def last_commit(self):
        rows = self.commits.read().orderBy(F.col("version").desc()).limit(1).collect()
        return rows[0] if rows else None

    def current(self) -> DataFrame:
        last = self.last_commit()
        if last is None:
            return self.spark.createDataFrame(
                [], "user_id bigint, item_id bigint, rating double, epoch_s bigint, received_at timestamp")
        return self.spark.read.parquet(last["path"])

    def run(self, ratings: DataFrame, days_per_commit: int = 3650, max_commits: int | None = None) -> DataFrame:
        """Apply every pending day, ``days_per_commit`` days per commit; returns the stored table."""
        rows = ratings.select(*DELIVERY_COLUMNS).withColumn("_day", utc_day())
        day_range = rows.agg(F.min("_day"), F.max("_day")).first()
        if day_range[0] is None:
            return self.current()
        first_day, last_day = int(day_range[0]), int(day_range[1])
        commits = 0
        while True:
            last = self.last_commit()
            start = first_day if last is None else int(last["last_day"]) + 1
            if last is not None and commits == 0 and rows.where(F.col("_day") == start - 1).count() != last["n_last_day"]:
                start -= 1
            if start > last_day or (max_commits is not None and commits >= max_commits):
                break
            end = min(last_day, start + days_per_commit - 1)
            batch = rows.where((F.col("_day") >= start) & (F.col("_day") <= end))
            version = 0 if last is None else int(last["version"]) + 1
            folder = f"{self.store}/versions/{uuid.uuid4().hex[:12]}"
            rejects = batch.where(~rating_is_valid()).select(*DELIVERY_COLUMNS, rating_reject_reason().alias("reason"))
            if last is not None and start == last["last_day"]:
                known = self.commits.read().where(F.col("last_day") >= start).select("path").collect()
                rejects = rejects.exceptAll(self.spark.read.parquet(*[f"{r['path']}-rejects" for r in known]))
            rejects.write.parquet(f"{folder}-rejects")
            merged = (
                self.current().unionByName(batch.where(rating_is_valid()).drop("_day"))
                .groupBy("user_id", "item_id")
                .agg(F.max(current_rating_struct()).alias("w"))
                .select("user_id", "item_id", F.col("w.rating").alias("rating"), F.col("w.epoch_s").alias("epoch_s"),
                        F.col("w.received_at").alias("received_at"))
            )
            merged.write.parquet(folder)
            n = self.spark.read.parquet(folder).count()
            self.commits.append([(version, end, folder, n, batch.where(F.col("_day") == end).count())])
            commits += 1
        return self.current()
