"""Draw the documents that look most like a target collection, by importance weights with seeded noise.

Every word and every two neighbouring words of a text fall into one of ``BUCKETS`` buckets.  How much
more often the target collection uses a bucket than the documents do is its gain, and a document's
weight is the mean gain of its features.  Noise from a hash of the document's id turns the highest
scores into a random draw in proportion to the weights, and one that can be repeated.

Nothing is sorted to find the cut.  The scores are stored once; count jobs over them halve the range of
the threshold until exactly as many documents lie above it as are wanted, and then do the same with the
ids of those that tie at the threshold.  Only the drawn documents are sorted, in ranges, for their ranks.

* Words are runs of letters, digits and non-ASCII characters, with A-Z as a-z; a null text has none.
* A text without words weighs 0.
* Ids are whole numbers.  A null id has noise of its own and comes last in a tie.
* Repeated rows are scored, counted and drawn like any others.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.text import map_batches
from ratecraft.session import Workspace, ship_package

BUCKETS = 10_000
MIN_WORDS = 20
SHARE = 25
SEED = 7
LAST_ID = (1 << 63) - 1
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: bytes, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every word and of every two neighbouring words."""
    words = _WORD.findall(text.lower())
    single = [*map(zlib.crc32, words)]
    double = map(zlib.crc32, [b" " + w for w in words[1:]], single)  # goes on from the first word's checksum
    return len(words), np.array([*single, *double], np.int64) % buckets


def count_features(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(features(text.as_py() or b"", buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    ship_package(texts.sparkSession)
    counted = texts.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros(buckets, np.int64)
    for row in counted.collect():  # at most one row per bucket
        found[row.bucket] = row.n
    return found


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, rounded down."""
    size, all_docs, all_target = len(documents), int(documents.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_docs + size) / ((s + 1) * (all_target + size))))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_words, n_features and weight of every row of ``docs``."""
    def score(batch):
        rows = []
        for text in batch.column(1):
            n_words, found = features(text.as_py() or b"", len(gains))
            rows.append((n_words, len(found), int(gains[found].sum()) // max(len(found), 1)))
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=["id", "n_words", "n_features", "weight"])

    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"))
    return map_batches(texts, score, "id long, n_words long, n_features long, weight long")


def noise(id_col: str = "id", seed: int = SEED) -> F.Column:
    """A thousand times a Gumbel-distributed number, drawn by the id's hash and rounded down."""
    code = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((code.cast("double") + 0.5) / float(1 << 32))))


def least_reaching(count: Callable[[int], int], low: int, high: int, wanted: int) -> int:
    """The smallest number from ``low`` to ``high`` whose count is at least ``wanted``; counts never fall, and the last one reaches it."""
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if count(middle) >= wanted else (middle + 1, high)
    return low


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: int = SHARE,
             min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """One row per row of ``docs``: id, n_features, weight, score and rank, which is null for documents that are not drawn.

    Draws ``share`` percent of the documents with at least ``min_words`` words, those most like ``target``."""
    work = Workspace(docs.sparkSession)
    gains = bucket_gains(count_features(docs, text_col), count_features(target, text_col))
    scored = work.save(weigh(docs, gains, id_col, text_col).withColumn("score", F.col("weight") + noise(seed=seed)), "scores")
    long_enough, place = F.col("n_words") >= min_words, F.coalesce("id", F.lit(LAST_ID))
    n, lowest, highest = scored.where(long_enough).agg(F.count("*"), F.min("score"), F.max("score")).first()
    wanted = share * n // 100
    unranked = lambda rows: rows.select("id", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))
    if not wanted:
        return unranked(scored)

    above = lambda score: scored.where(long_enough & (F.col("score") >= score)).count()
    cut = -least_reaching(lambda x: above(-x), -highest, -lowest, wanted)
    tied = scored.where(long_enough & (F.col("score") == cut))
    missing = wanted - above(cut + 1)
    first, last = tied.agg(F.min(place), F.max(place)).first()
    border = least_reaching(lambda x: tied.where(place <= x).count(), first, last, missing)
    drawn = long_enough & ((F.col("score") > cut) | (F.col("score") == cut) & (place <= border))

    ordered = scored.where(drawn).withColumn("place", place).repartitionByRange(F.desc("score"), "place").sortWithinPartitions(F.desc("score"), "place")
    ordered = work.save(ordered.drop("place").withColumn("number", F.monotonically_increasing_id()), "drawn")  # partition, then row in it
    part, row = F.shiftright("number", 33), F.col("number").bitwiseAND((1 << 33) - 1)
    before, offsets = 0, []
    for found in sorted(ordered.groupBy(part.alias("part")).count().collect()):  # one row per partition
        offsets.append((found["part"], before))
        before += found["count"]
    offsets = docs.sparkSession.createDataFrame(offsets, "part long, before long")
    rank = F.col("before") + row + 1
    ranked = ordered.withColumn("part", part).join(F.broadcast(offsets), "part").select(
        "id", "n_features", "weight", "score", F.when(rank <= wanted, rank).alias("rank"))  # copies of the last one may reach beyond
    return unranked(scored.where(~drawn)).unionByName(ranked)
