"""Remove passages that repeat across documents, by content-defined chunking.

A gear hash rolls over each text, and a chunk ends where the hash is lowest within a radius.
So borders depend on the bytes around them only: text inserted or removed elsewhere doesn't
move them, and a repeated passage has the same chunks wherever it stands.  Chunks are compared
by digest; one that also occurs in a document with a smaller id is a repeat.  Neighbouring
repeats are removed if together they have at least ``MIN_RUN`` bytes, which leaves short
common phrases alone.  The first document keeps the passage.

* A null or empty text has no chunks.  A null text stays null.
* A document without an id keeps its text; repeated rows of one id don't remove each other's text.
* A document that is a copy of an earlier one ends up empty.
* Digests have 64 bits; as a removed run usually needs several chunks to agree, chance hits don't matter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.llm.text import TextBlock, blocks, free_name, map_batches

ROLLING_BYTES = 16
RADIUS = 20
MAX_CHUNK = 4096
MIN_RUN = 96

_GEAR = np.random.default_rng(19).integers(0, 1 << 32, 256, dtype=np.uint32)
_NONE = np.uint32((1 << 32) - 1)


def chunk_cuts(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Where chunks start, with the end; and each row's first chunk.  An empty row has no chunk."""
    data, rows = block.data, block.rows
    h = _GEAR[data]
    step = 1
    while step < ROLLING_BYTES:
        h[step:] += h[:-step] << np.uint32(step)
        step *= 2
    filled = rows[:-1][np.diff(rows) > 0]
    # hashes that reach back into the row before don't count; no border of a row sees past its end, as RADIUS is no larger
    opening = (filled[:, None] + np.arange(RADIUS)).reshape(-1)
    h[opening[opening < len(h)]] = _NONE
    low = np.append(h, np.full(2 * RADIUS, _NONE))  # low[i]: the lowest of the RADIUS hashes from i on
    width = 1
    while width < RADIUS:
        step = min(width, RADIUS - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    before = np.append(np.full(RADIUS, _NONE), low)[:len(h)]
    cuts = np.flatnonzero((h < before) & (h <= low[1:len(h) + 1])) + 1
    for _ in range(3):  # not within a character
        inner = cuts < len(data)
        cuts[inner] += (data[cuts[inner]] & 0xC0) == 0x80
    cuts = np.unique(np.concatenate([filled, cuts, rows[-1:]]))
    long = np.flatnonzero(np.diff(cuts) > MAX_CHUNK)
    if len(long):
        more = np.concatenate([np.arange(cuts[i] + MAX_CHUNK, cuts[i + 1], MAX_CHUNK) for i in long])
        for _ in range(3):
            more += (data[np.minimum(more, len(data) - 1)] & 0xC0) == 0x80
        cuts = np.unique(np.append(cuts, more))
    cuts = cuts[cuts <= rows[-1]]
    return cuts, np.searchsorted(cuts, rows)


def repeated_keys(keyed: DataFrame) -> DataFrame:
    """Of each document's different ``keys`` those that a document with a smaller id has too."""
    rows = keyed.where("id IS NOT NULL").select("id", F.explode("keys").alias("key"))
    ends = rows.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("key", "first")
    return rows.join(ends, "key").where("first < id").groupBy("id").agg(F.collect_set("key").alias("keys"))


def _chunks(docs: DataFrame) -> DataFrame:
    schema = T.StructType([docs.schema.fields[0], T.StructField("keys", T.ArrayType(T.LongType()))])

    def digest(batch):
        for low, high, block in blocks(batch.column(1)):
            cuts, first = chunk_cuts(block)
            found = block.hashes(cuts[:-1], cuts[1:], fold=None).astype(np.int64)
            lists = pa.array([np.unique(found[a:b]) for a, b in zip(first, first[1:])], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), lists], names=schema.names)

    return map_batches(docs, digest, schema)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", removed: str = "removed",
                   min_run: int = MIN_RUN) -> DataFrame:
    """``docs`` without passages of earlier documents, with one more column, a struct: n_bytes (before), n_removed and n_spans."""
    repeats = repeated_keys(_chunks(docs.select(F.col(id_col).alias("id"), F.col(text_col)))).withColumnRenamed("keys", "digests")

    columns = docs.columns
    key, listed, name = free_name(docs, "id_"), free_name(docs, "digests"), free_name(docs, removed)
    joined = docs.join(repeats.withColumnsRenamed({"id": key, "digests": listed}), docs[id_col] == F.col(key), "left").drop(key)
    at, into = columns.index(text_col), len(columns)
    kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
    schema = T.StructType([*docs.schema.fields, T.StructField(name, T.StructType([
        T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")]))])

    def cut(batch):
        for low, high, block in blocks(batch.column(at)):
            cuts, first = chunk_cuts(block)
            found = block.hashes(cuts[:-1], cuts[1:], fold=None).astype(np.int64)
            some, texts, counts = batch.slice(low, high - low), [], []
            for i, (text, known) in enumerate(zip(some.column(at), some.column(into))):
                a, b = first[i], first[i + 1]
                spans = []
                if known.is_valid and b > a:
                    turns = np.flatnonzero(np.diff(np.isin(found[a:b], known.values.to_numpy()), prepend=False, append=False))
                    edges = cuts[a + turns].reshape(-1, 2)
                    spans = edges[edges[:, 1] - edges[:, 0] >= min_run].tolist()
                if spans:
                    ends = [block.rows[i], *(x for s in spans for x in s), block.rows[i + 1]]
                    texts.append(b"".join(block.data[s:e].tobytes() for s, e in zip(ends[::2], ends[1::2])).decode())
                else:
                    texts.append(text.as_py())
                counts.append((block.rows[i + 1] - block.rows[i], sum(e - s for s, e in spans), len(spans)))
            values = [pa.array([int(c[k]) for c in counts], pa.int64()) for k in range(3)]
            kept = list(some.columns[:into])
            kept[at] = pa.array(texts, kept[at].type)
            yield pa.RecordBatch.from_arrays([*kept, pa.StructArray.from_arrays(values, fields=list(kind))], names=[*columns, name])

    return map_batches(joined, cut, schema)
