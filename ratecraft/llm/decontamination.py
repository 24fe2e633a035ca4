"""Find and remove passages of test benchmarks in training documents.

Benchmark items are cut into windows of 13 consecutive words; a shorter item is one
window.  The hashes of all windows go to every executor, each document's word windows are
looked up among them, and every hit is confirmed by comparing the words themselves.

The windows sent out at once are bounded: a benchmark above ``max_block_bytes`` of text is
cut into blocks, and the documents are passed over once per block.

* Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z.
* A null or empty text has no words and is never contaminated.  A null or empty item has no
  windows.  An item without an id can hit words but is not named.
* Repeated documents are judged alike; repeated items count once.
* No benchmark rows: nothing is hit.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.llm.text import (LOWER, PLAIN_WORD, TextBlock, blocks, free_name, map_batches, row_of, runs,
                                within_rows)
from ratecraft.session import Workspace

WINDOW_WORDS = 13
MAX_BLOCK_BYTES = 16 << 20

_TO_WORDS = bytes(int(LOWER[b]) if PLAIN_WORD[b] else 32 for b in range(256))

FINDINGS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("hit_words", T.ArrayType(T.LongType())),
])


class Windows:
    """The windows of some benchmark items, by length in words: sorted hashes, and the words and items of each."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int = WINDOW_WORDS):
        owners: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for name, text in items:
            words = (text or "").encode().translate(_TO_WORDS).split()
            n = min(size, len(words))
            for i in range(len(words) - n + 1 if n else 0):
                owners[tuple(words[i:i + n])] |= {name} - {None}
        self.by_length = {}
        for n in {len(w) for w in owners}:
            some = [w for w in owners if len(w) == n]
            joined = [b" ".join(w) for w in some]
            rows = np.cumsum([0, *map(len, joined)])
            block = TextBlock(np.frombuffer(b"".join(joined), np.uint8), rows)
            starts, ends, _ = block.words(PLAIN_WORD)
            hashes = runs(block.hashes(starts, ends), n)[::n]
            order = np.argsort(hashes)
            self.by_length[n] = hashes[order], [some[i] for i in order], [sorted(owners[some[i]]) for i in order]


def _search(block: TextBlock, windows: Windows) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
    """For each word whether a window covers it, the rows' first words, and the items found in each row."""
    starts, ends, first = block.words(PLAIN_WORD)
    hashes, rows = block.hashes(starts, ends), row_of(first)
    edges = np.zeros(len(starts) + 1, np.int64)
    found: list[set[str]] = [set() for _ in range(len(block))]
    for n, (known, words, items) in windows.by_length.items():
        here = runs(hashes, n)
        at = np.searchsorted(known, here)
        at[at == len(known)] = 0
        for i in np.flatnonzero((known[at] == here) & within_rows(first, n)):
            text = block.data[starts[i]:ends[i + n - 1]].tobytes()
            same = at[i]  # windows whose hashes clash stand side by side
            while same < len(known) and known[same] == here[i]:
                if tuple(text.translate(_TO_WORDS).split()) == words[same]:
                    edges[i] += 1
                    edges[i + n] -= 1
                    found[rows[i]].update(items[same])
                same += 1
    return np.cumsum(edges[:-1]) > 0, first, found


def _blocks_of_items(benchmark: DataFrame, item_col: str, text_col: str, max_bytes: int):
    """The benchmark's rows, at most about ``max_bytes`` of text at a time."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    n = 1 if size <= max_bytes else int(2 * size // max_bytes) + 1
    for k in range(n):
        part = items if n == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k)
        yield [tuple(r) for r in part.distinct().toLocalIterator()]


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", findings: str = "findings",
                  max_block_bytes: int = MAX_BLOCK_BYTES) -> DataFrame:
    """``docs`` with one more column, a struct: n_words, n_hit, items (sorted ids of the items found) and hit_words
    (first word and end of each run of hit words, one after the other, counted from 0)."""
    spark, work = docs.sparkSession, None
    findings = free_name(docs, findings)
    result = docs.withColumn(findings, F.lit(None).cast(FINDINGS))
    for k, items in enumerate(_blocks_of_items(benchmark, item_col, item_text_col, max_block_bytes)):
        if k:
            work = work or Workspace(spark)
            result = work.save(result, f"passages-{k}")
        result = _pass_over(result, spark.sparkContext.broadcast(Windows(items)), text_col, findings)
    return result


def _pass_over(docs: DataFrame, windows, text_col: str, findings: str) -> DataFrame:
    at, into = docs.columns.index(text_col), docs.columns.index(findings)
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                      ("hit_words", pa.list_(pa.int64()))])

    def search(batch):
        before, rows = batch.column(into).to_pylist(), []
        for low, high, block in blocks(batch.column(at)):
            hit, first, found = _search(block, windows.value)
            for i, (old, a, b) in enumerate(zip(before[low:high], first[:-1], first[1:])):
                mine = hit[a:b]
                if old:
                    for s, e in zip(old["hit_words"][::2], old["hit_words"][1::2]):
                        mine[s:e] = True
                    found[i].update(old["items"])
                turns = np.flatnonzero(np.diff(mine, prepend=False, append=False))
                rows.append({"n_words": int(b - a), "n_hit": int(mine.sum()), "items": sorted(found[i]),
                             "hit_words": turns.tolist()})
        columns = list(batch.columns)
        columns[into] = pa.array(rows, kind)
        yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return map_batches(docs, search, docs.schema)


def is_contaminated(findings: str = "findings", share: int = 20) -> F.Column:
    """At least one word in ``share`` of the document belongs to a benchmark passage."""
    hit, words = F.col(f"{findings}.n_hit"), F.col(f"{findings}.n_words")
    return (hit > 0) & (share * hit >= words)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **columns) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their columns as they were."""
    name = free_name(docs, "findings")
    found = find_passages(docs, benchmark, text_col, findings=name, **columns)
    return found.where(~is_contaminated(name)).select(*[F.col(f"`{c}`") for c in docs.columns])


def without_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **columns) -> DataFrame:
    """``docs`` with every benchmark passage cut out of the text; a null text stays null."""
    name = free_name(docs, "findings")
    found = find_passages(docs, benchmark, text_col, findings=name, **columns)
    at, spans = found.columns.index(text_col), found.columns.index(name)

    def cut(batch):
        texts = []
        for low, high, block in blocks(batch.column(at)):
            starts, ends, first = block.words(PLAIN_WORD)
            for i, marks in enumerate(batch.column(spans)[low:high].to_pylist()):
                keep = np.ones(int(block.rows[i + 1] - block.rows[i]), bool)
                for a, b in zip(marks["hit_words"][::2], marks["hit_words"][1::2]):
                    keep[starts[first[i] + a] - block.rows[i]:ends[first[i] + b - 1] - block.rows[i]] = False
                texts.append(np.frombuffer(block.row(i), np.uint8)[keep].tobytes().decode())
        columns = list(batch.columns)[:spans]
        texts = [t if known else None for t, known in zip(texts, batch.column(at).is_valid().to_pylist())]
        columns[at] = pa.array(texts, batch.column(at).type)
        yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:spans])

    return map_batches(found, cut, docs.schema)
