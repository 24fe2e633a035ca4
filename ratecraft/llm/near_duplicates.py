"""Group near-duplicate documents with DartMinHash signatures and banded joins.

A document is the set of its five-word shingles.  Darts are thrown at every shingle by hashing:
a dart has a weight, a rank and a coordinate, and hits if its weight lies below the shingle's.
Each of the signature's coordinates keeps its earliest hit, so two signatures agree in a
coordinate with the probability of the sets' (weighted) Jaccard similarity, and a long document
costs little more than one hash per shingle.

Documents that agree in a whole band of coordinates share a bucket.  Each bucket compares its
members with one leader, the member with most bucket mates overall, which joins most of them to
classes.  Then every pair of different classes that shares a bucket is compared.  In a small bucket
these are the pairs with enough equal coordinates.  A large bucket is cut into blocks, and each two
blocks are compared as a whole in one task, which returns no more links than it has members; so the
rows grow with the members and blocks, not with the pairs.  Links are confirmed on the whole shingle
sets, and connected documents form a class.  Documents with equal shingles are one node throughout.

* A text of fewer than five words is one shingle; a null, empty or blank text is no duplicate of any.
* Repeated rows belong to the same class.  A class is named by its smallest id.
* A null id is kept, and names a class only if the class has no other id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.llm.key_filter import likely_wanted
from ratecraft.llm.text import SPACED_WORD, TextBlock, blocks, map_batches, mix, row_of, runs, within_rows
from ratecraft.session import Workspace, ship_package

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_ROWS = 20, 4
SMALL = 32  # members of a bucket whose pairs are compared one by one
BLOCK = 500  # members of a larger bucket that are compared with as many others in one task
WIDTH = 4096  # shingles that are counted at a time
CERTAINTY = 5.0  # standard deviations that a signature may understate the similarity by before its pair is left out


def shingles(block: TextBlock, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, hash and number of each different shingle, ordered by row and hash."""
    starts, ends, first = block.words(SPACED_WORD)
    words = block.hashes(starts, ends)
    whole = np.flatnonzero(within_rows(first, size))
    rows, found = [row_of(first)[whole]], [runs(words, size)[whole]]
    for n in range(1, size):
        short = np.flatnonzero(np.diff(first) == n)
        if len(short):
            rows.append(short)
            found.append(runs(words, n)[first[short]])
    rows, found = np.concatenate(rows), np.concatenate(found)
    order = np.lexsort((found, rows))
    rows, found = rows[order], found[order]
    new = np.flatnonzero(np.append(True, (np.diff(rows) != 0) | (np.diff(found) != 0))[:len(rows)])
    return rows[new], found[new], np.diff(np.append(new, len(rows)))


def _uniform(h: np.ndarray) -> np.ndarray:
    return ((h >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)


def _throw(elements: np.ndarray, weights: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All darts of rank below ``reach`` that hit: the element's number, the dart's rank and its hash.

    An element's weight axis has the regions [0, 1), [1, 2), [2, 4), ...; darts fall on each as a
    Poisson process in rank, with the region's width as rate, so one hash tells whether any is in reach.
    """
    hit, ranks, darts, low, width, region = [], [], [], 0.0, 1.0, 0
    at = np.arange(len(elements))
    while len(at):
        some, h, rank = at, mix(elements[at] + np.uint64(region * 0x632BE59BD9B4E019 % (1 << 64))), np.zeros(len(at))
        while len(some):
            rank = rank - np.log(_uniform(h)) / width
            near = rank < reach[some]
            some, h, rank = some[near], h[near], rank[near]
            inside = low + width * _uniform(mix(h + np.uint64(1))) < weights[some]
            hit.append(some[inside])
            ranks.append(rank[inside])
            darts.append(h[inside])
            h = mix(h + np.uint64(2))
        low, width, region = low + width, max(1.0, low + width), region + 1
        at = at[weights[at] > low]
    return np.concatenate(hit), np.concatenate(ranks), np.concatenate(darts)


def dart_signatures(rows: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """The signature of each row's weighted elements, a hash per coordinate; a row without weight gets zeros."""
    found = np.zeros((n_rows, size), np.uint64)
    total = np.bincount(rows, weights, n_rows)
    open_rows, darts_wanted = total > 0, size * np.log(size) + 2 * size
    while open_rows.any():
        mine = np.flatnonzero(open_rows[rows])
        at, ranks, darts = _throw(elements[mine], weights[mine], darts_wanted / total[rows[mine]])
        cell = rows[mine][at] * size + (mix(darts + np.uint64(3)) % np.uint64(size)).astype(np.int64)
        order = np.lexsort((ranks, cell))
        cell, darts = cell[order], darts[order]
        earliest = np.append(True, np.diff(cell) != 0)[:len(cell)]
        found.reshape(-1)[cell[earliest]] = darts[earliest]
        open_rows &= (found == 0).any(1)
        darts_wanted *= 2
    return found


def _signed(docs: DataFrame, id_col: str, text_col: str, bands: int, band_rows: int, weighted: bool) -> DataFrame:
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("content", T.BinaryType()),
                           T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("sketch", T.BinaryType())])

    def sign(batch):
        for low, high, block in blocks(batch.column(1)):
            rows, found, counts = shingles(block)
            sums = np.zeros((len(block), 2), np.uint64)
            for k in (0, 1):
                np.add.at(sums[:, k], rows, mix(found + np.uint64(k)) * (counts.astype(np.uint64) if weighted else np.uint64(1)))
            filled = np.bincount(rows, minlength=len(block)) > 0
            signatures = dart_signatures(rows, found, counts if weighted else np.ones(len(rows)), len(block), bands * band_rows)
            keys = np.stack([runs(s, band_rows)[::band_rows] for s in signatures]) + np.arange(bands, dtype=np.uint64)
            content = pa.array([s.tobytes() if f else None for s, f in zip(sums, filled)], pa.binary())
            buckets = pa.array([k if f else [] for k, f in zip(keys.astype(np.int64), filled)], pa.list_(pa.int64()))
            sketch = pa.array([s.tobytes() for s in signatures.astype(np.uint8)], pa.binary())  # a byte of each coordinate
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), content, buckets, sketch], names=schema.names)

    return map_batches(docs.select(F.col(id_col), F.col(text_col)), sign, schema)


def _shingle_sets(texts: DataFrame) -> DataFrame:
    """node and its sorted shingle hashes, 32 bits each."""
    def collect(batch):
        for low, high, block in blocks(batch.column(1)):
            rows, found, counts = shingles(block)
            edges = np.searchsorted(rows, np.arange(len(block) + 1))
            sets = [np.unique(found[a:b] >> np.uint64(32)).astype(np.uint32).tobytes() for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), pa.array(sets, pa.binary())], names=["node", "shingles"])

    schema = T.StructType([T.StructField("node", texts.schema["node"].dataType), T.StructField("shingles", T.BinaryType())])
    return map_batches(texts.select("node", "text"), collect, schema)


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` of leader and node, with their Jaccard similarity."""
    both = pairs.join(sets.withColumnsRenamed({"node": "leader", "shingles": "a"}), "leader").join(
        sets.withColumnRenamed("shingles", "b"), "node").select("leader", "node", "a", "b")

    def compare(batch):
        found = []
        for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            a, b = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
            common = len(np.intersect1d(a, b, assume_unique=True))
            found.append(common / max(len(a) + len(b) - common, 1))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.float64())], names=["leader", "node", "similarity"])

    return map_batches(both, compare, T.StructType([*both.schema.fields[:2], T.StructField("similarity", T.DoubleType())]))


def _pairs_in_small(members: DataFrame, size: int, agreeing: float) -> DataFrame:
    """All pairs of different classes in buckets of at most ``SMALL`` members whose sketches have at least ``agreeing`` of
    ``size`` equal bytes."""
    def pair(batches):
        last = None
        for batch in batches:
            old = 0 if last is None else len(last)
            table = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
            sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, size)
            for far in range(1, SMALL):
                begin = max(0, old - far)  # pairs within the rows of the batch before are out already
                low, high = table.slice(begin, max(0, len(table) - far - begin)), table.slice(begin + far)
                other = pc.and_(pc.equal(low["bucket"], high["bucket"]), pc.not_equal(low["class"], high["class"]))
                at = np.flatnonzero(other.to_numpy())
                at = at[(sketches[begin + at] == sketches[begin + far + at]).sum(1) >= agreeing]
                yield from pa.table({"leader": low["node"].take(at), "node": high["node"].take(at)}).to_batches()
            last = table.slice(max(0, len(table) - SMALL + 1)).combine_chunks().to_batches()[0]

    node = members.schema["node"].dataType
    schema = T.StructType([T.StructField("leader", node), T.StructField("node", node)])
    members = members.where(F.col("n") <= SMALL).select("bucket", "node", "class", "sketch")
    return members.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(pair, schema)


def similar_forest(sets: list[np.ndarray], classes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all ``sets`` which pairs of different classes with a similarity of ``threshold`` connect."""
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), count > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), WIDTH):
        a, b = np.searchsorted(column, [low, low + WIDTH])
        has = np.zeros((len(sets), WIDTH), np.float32)
        has[row[a:b], column[a:b] - low] = 1
        common += has @ has.T
    common = common.astype(float)
    similar = common / np.maximum(sizes[:, None] + sizes - common, 1) >= threshold
    similar &= classes[:, None] != classes
    left, found = np.ones(len(sets), bool), []
    for start in range(len(sets)):
        ahead = [start] if left[start] else []
        left[start] = False
        while ahead:
            at = ahead.pop()
            new = np.flatnonzero(similar[at] & left)
            left[new] = False
            found.extend((at, k) for k in new)
            ahead.extend(new)
    found = np.array(found, np.int64).reshape(-1, 2)
    return found[:, 0], found[:, 1]


def _links_in_large(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links a and b between the classes of each bucket of more than ``SMALL`` members, every two blocks in a task."""
    members = members.where(F.col("n") > SMALL).select("bucket", "n", "node", "class")
    mixed = members.groupBy("bucket").agg(F.min("class").alias("x"), F.max("class").alias("y")).where("x != y").select("bucket")
    members = members.join(mixed, "bucket").withColumn("blocks", F.ceil(F.col("n") / BLOCK)).withColumn(
        "block", F.expr("pmod(xxhash64(node), blocks)"))
    others = F.explode(F.expr("filter(sequence(0L, blocks - 1), x -> x != block OR blocks = 1)")).alias("other")
    dealt = members.join(sets, "node").select("bucket", "block", others, "node", "class", "shingles").select(
        "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "class", "shingles")

    def link(table: pa.Table) -> pa.Table:
        found = [np.frombuffer(s, np.uint32) for s in table["shingles"].to_pylist()]
        classes = np.unique(table["class"].to_numpy(), return_inverse=True)[1]
        a, b = similar_forest(found, classes, threshold)
        return pa.table({"a": table["node"].take(a), "b": table["node"].take(b)})

    ship_package(members.sparkSession)
    node = members.schema["node"].dataType
    return dealt.groupBy("bucket", "low", "high").applyInArrow(link, T.StructType([T.StructField("a", node), T.StructField("b", node)]))


def components(links: DataFrame, work: Workspace, name: str = "components") -> DataFrame:
    """node and class of every node in ``links`` (columns a and b); the class is the smallest node connected to it.

    Alternates two steps until nothing changes: every node ties its larger, then its smaller
    neighbours to the smallest node it knows.
    """
    links = work.save(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), f"{name}-0")
    step, before = 0, None
    while True:
        step += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.greatest("b", "low").alias("x"), "low", "a")
        links = work.save(small.select(F.col("a"), F.col("low").alias("b")).unionByName(
            small.select(F.col("x").alias("a"), F.col("low").alias("b"))).where("a != b").distinct(), f"{name}-{step}")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("class")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("class"))).distinct()
        before = now


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD,
                    bands: int = BANDS, band_rows: int = BAND_ROWS, weighted: bool = False) -> DataFrame:
    """One row per row of ``docs``: id, class (the smallest id of its group) and n_links, the near duplicates
    with other shingles that it was linked to.  ``weighted`` lets repeated shingles count in the signatures."""
    work = Workspace(docs.sparkSession)
    signed = work.save(_signed(docs, id_col, text_col, bands, band_rows, weighted), "signed")
    contents = signed.where("content IS NOT NULL").groupBy("content").agg(F.min("id").alias("node"), F.any_value("bands").alias("bands"),
                                                                            F.any_value("sketch").alias("sketch"))
    contents = work.save(contents.where("node IS NOT NULL"), "contents")

    members = contents.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = work.save(members.join(shared, "bucket"), "members")
    mates = members.groupBy("node").agg(F.sum("n").alias("mates"))
    texts = docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text"))
    texts = likely_wanted(texts, mates, "node").join(mates.select("node"), "node")
    sets = work.save(_shingle_sets(texts).dropDuplicates(["node"]), "shingles")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        found = _similar(pairs.distinct(), sets).where(F.col("similarity") >= threshold)
        return work.save(found.select(F.col("leader").alias("a"), F.col("node").alias("b")), name)

    ranked = members.join(mates, "node")
    leaders = ranked.groupBy("bucket").agg(F.max_by("node", F.struct("mates", "node")).alias("leader"))
    links = linked(ranked.join(leaders, "bucket").where("node != leader").select("leader", "node"), "links-0")
    classes = components(links, work, "classes-0").withColumnRenamed("node", "known")
    places = contents.select("node", "sketch").join(mates.select("node"), "node").join(classes, F.col("node") == F.col("known"), "left")
    placed = work.save(members.join(places.select("node", "sketch", F.coalesce("class", "node").alias("class")), "node"), "placed")
    size = bands * band_rows  # weights may lower the agreement of similar sets, so then all pairs are compared
    agreeing = 0 if weighted else size * threshold - CERTAINTY * (size * threshold * (1 - threshold)) ** 0.5
    pairs = _pairs_in_small(placed, size, agreeing)
    links = links.unionByName(linked(pairs.select(F.least("leader", "node").alias("leader"), F.greatest("leader", "node").alias("node")), "links-1"))
    links = links.unionByName(work.save(_links_in_large(placed, sets, threshold), "links-2"))
    classes = components(links, work, "classes-1")

    ids = signed.join(contents.select("content", "node"), "content", "left")
    degree = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().groupBy("a").agg(F.count("*").alias("n_links"))
    return ids.join(classes.join(degree, F.col("a") == F.col("node"), "left").drop("a"), "node", "left").select(
        "id", F.coalesce("class", "node", "id").alias("class"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
