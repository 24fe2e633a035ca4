"""Remove every repeated string of 50 bytes exactly, by comparing suffixes through a difference cover.

Sorting all suffixes of a corpus means a row for every byte.  A difference cover avoids most of
them: of 31 neighbouring positions it samples 6, chosen so that for any two positions in any two
texts some shift below 31 moves both onto sampled ones.  So two suffixes that share 50 bytes also
share the 20 bytes at a position sampled in both.

1. Documents are dealt into parts by id.  Each part asks which of its sampled strings other parts
   have too.  It sends them as short marks in ascending order, of which only the gaps are stored,
   and gets one bit for each.
2. A position without any such string within reach cannot repeat.  The text around the others is cut
   into pieces: neighbouring positions whose 50 bytes have the same lowest hash of 20 bytes stay
   together.  Equal strings have equal lowest hashes, so they meet under that hash.  A part sends
   each different piece once, for the first of its documents that has it.
3. There the suffixes of all pieces are sorted by their first 50 bytes, and each learns whether a
   document with a smaller id has the same.

* A text is its UTF-8 bytes; a null text is empty.  Strings never cross documents, and are judged
  on the texts as given, not on what is left of them.
* Text may be cut within a character, so the rest is bytes.
* A document without an id keeps its text; repeated rows of one id don't remove each other's text.
* Strings are sorted and compared by hashes of 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.llm.text import TextBlock, blocks, row_of
from ratecraft.session import ship_package

LENGTH = 50
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)
NAMED = LENGTH - PERIOD + 1
#: Small enough for a core's cache: the numbers of a slice take many times its bytes.
SLICE_BYTES = 1 << 17
PART_BYTES = 8 << 20
#: Bits of a mark beyond those that number all sampled strings; chance hits only make more positions to compare.
SPARE_BITS = 9


def _sampled(block: TextBlock) -> np.ndarray:
    """The sampled positions that have a whole string to name."""
    rows, at = row_of(block.rows), np.arange(len(block.data))
    return at[np.isin((at - block.rows[rows]) % PERIOD, COVER) & (at + NAMED <= block.rows[1:][rows])]


def _joined(arrays: list[np.ndarray], kind: type = np.int64) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.zeros(0, kind)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _bits(column: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    """The first ``sizes[i]`` bits of each row i."""
    return _joined([np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=n) for x, n in zip(column, sizes)], np.uint8).astype(bool)


class _Marks:
    """How sampled strings are marked, and to which of 2 ** ``spread`` groups a mark or a piece of text goes."""

    def __init__(self, n_bytes: int):
        self.parts = n_bytes // PART_BYTES + 1
        self.spread = (self.parts - 1).bit_length()
        self.size = max(self.spread, (n_bytes * len(COVER) // PERIOD).bit_length()) + SPARE_BITS

    def of(self, block: TextBlock, at: np.ndarray) -> np.ndarray:
        return block.hashes(at, at + NAMED, fold=None) >> np.uint64(64 - self.size)

    def edges(self, marks: np.ndarray) -> np.ndarray:
        """Where each group begins in sorted ``marks``, and the end."""
        return np.searchsorted(marks, np.arange((1 << self.spread) + 1, dtype=np.uint64) << np.uint64(self.size - self.spread))


class _Part:
    """The documents of a part by id; those without an id count as empty."""

    def __init__(self, table: pa.Table, marks: _Marks):
        self.table, self.marks = table.sort_by([("id", "ascending"), ("text", "ascending")]), marks
        ids, texts = (self.table[c].combine_chunks() for c in ("id", "text"))
        self.blocks = [(low, block) for low, _, block in blocks(pc.if_else(ids.is_valid(), texts, pa.scalar(None, texts.type)), SLICE_BYTES)]
        self.sampled = [_sampled(block) for _, block in self.blocks]
        found = _joined([marks.of(block, at) for (_, block), at in zip(self.blocks, self.sampled)], np.uint64)
        self.found, self.where, self.counts = np.unique(found, return_inverse=True, return_counts=True)

    def pieces(self, shared: np.ndarray) -> None:
        """Cut out the text that may repeat, given which of the marks found are ``shared`` with other parts.

        Sets row, start (in the row) and code of each piece; and text, first (piece) and group of each code."""
        known, low = ((self.counts > 1) | shared)[self.where], 0
        rows, starts, groups, texts = [], [], [], []
        for (row, block), at in zip(self.blocks, self.sampled):
            near = np.zeros(len(block.data) + PERIOD, bool)
            near[at] = known[low:low + len(at)]
            low += len(at)
            before, owner = np.concatenate([[0], np.cumsum(near)]), row_of(block.rows)
            start = np.flatnonzero(np.arange(len(block.data)) + LENGTH <= block.rows[1:][owner])
            start = start[before[start + PERIOD] > before[start]]
            if not len(start):
                continue
            every = np.arange(len(block.data) - NAMED + 1)
            lowest, width = block.hashes(every, every + NAMED, fold=None), 1
            while width < PERIOD:
                step = min(width, PERIOD - width)
                lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
            lowest = lowest[start]
            head = np.flatnonzero(np.concatenate([[True], (np.diff(start) != 1) | (lowest[1:] != lowest[:-1])]))
            sizes = np.diff(np.append(head, len(start))) + LENGTH - 1
            data = block.data[_ranges(start[head], sizes)]
            texts.append(pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(head), [
                None, pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)])), pa.py_buffer(data)]))
            rows.append(row + owner[start[head]])
            starts.append(start[head] - block.rows[owner[start[head]]])
            groups.append((lowest[head] & np.uint64((1 << self.marks.spread) - 1)).astype(np.int64))
        self.row, self.start = _joined(rows), _joined(starts)
        coded = pa.concat_arrays(texts or [pa.array([], pa.large_binary())]).dictionary_encode()
        codes, first = np.unique(coded.indices.to_numpy(), return_index=True)
        order = np.argsort(_joined(groups)[first], kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.code, self.first, self.text = place[coded.indices.to_numpy()], first[order], coded.dictionary.take(pa.array(order))
        self.group = _joined(groups)[self.first]
        self.sizes = pc.binary_length(self.text).to_numpy()


def _pieces(table: pa.Table, replies: pa.Table, marks: _Marks) -> _Part:
    part = _Part(table, marks)
    edges, replies = marks.edges(part.found), replies.filter(pc.equal(replies["step"], 1)).sort_by("group")
    part.pieces(_bits(replies["bits"], np.diff(edges)[replies["group"].to_numpy()]))
    return part


def _share_marks(table: pa.Table) -> pa.Table:
    """One bit for each mark of each part: whether another part has it."""
    found = [np.cumsum(np.frombuffer(x.as_py(), np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0], dtype=np.int64) for x in table["gaps"]]
    every = np.sort(np.concatenate(found))
    shared = np.append(every[1:][every[1:] == every[:-1]], -1 if not len(every) else every[-1] + 1)
    bits = [np.packbits(shared[np.searchsorted(shared, x)] == x).tobytes() for x in found]
    return pa.table({"part": table["part"], "group": table["group"], "step": pa.array([1] * len(table), pa.int32()), "bits": pa.array(bits, pa.binary())})


def _compare(table: pa.Table) -> pa.Table:
    """One bit for each position of each part's pieces: whether a document with a smaller id has the same 50 bytes."""
    ids = pc.rank(pa.chunked_array([x.values for x in table["ids"]]), tiebreaker="dense").to_numpy().astype(np.int64)
    names, owners, counts, low = [], [], [], 0
    for text, sizes in zip(table["text"], table["sizes"]):
        data, sizes = np.frombuffer(text.as_py(), np.uint8), sizes.values.to_numpy().astype(np.int64)
        rows = np.concatenate([[0], np.cumsum(sizes)])
        cuts = np.unique(np.append(np.searchsorted(rows, np.arange(0, len(data), SLICE_BYTES)), len(sizes)))
        for a, b in zip(cuts, cuts[1:]):
            at = _ranges(rows[a:b] - rows[a], sizes[a:b] - LENGTH + 1)
            names.append(TextBlock(data[rows[a]:rows[b]], rows[a:b + 1] - rows[a]).hashes(at, at + LENGTH, fold=None))
        owners.append(np.repeat(ids[low:low + len(sizes)], sizes - LENGTH + 1))
        counts.append(len(owners[-1]))
        low += len(sizes)
    names, owners = np.concatenate(names), np.concatenate(owners)
    order = np.argsort(names)
    head = np.concatenate([[True], np.diff(names[order]) != 0])
    first = np.minimum.reduceat(owners[order], np.flatnonzero(head))
    repeats = np.empty(len(order), bool)
    repeats[order] = owners[order] > first[np.cumsum(head) - 1]
    bits = [np.packbits(x).tobytes() for x in np.split(repeats, np.cumsum(counts)[:-1])]
    return pa.table({"part": table["part"], "group": table["group"], "step": pa.array([2] * len(table), pa.int32()), "bits": pa.array(bits, pa.binary())})


def _removed(part: _Part, replies: pa.Table) -> Iterator[np.ndarray]:
    """Of each document, which bytes are removed."""
    replies, counts = replies.filter(pc.equal(replies["step"], 2)).sort_by("group"), part.sizes - LENGTH + 1
    per_group = np.bincount(part.group, counts, 1 << part.marks.spread).astype(np.int64)
    repeats = _bits(replies["bits"], per_group[replies["group"].to_numpy()])
    ids = pc.rank(part.table["id"], tiebreaker="dense").to_numpy()
    n = counts[part.code]
    hit = repeats[_ranges((np.cumsum(counts) - counts)[part.code], n)] | np.repeat(ids[part.row] > ids[part.row[part.first[part.code]]], n)
    at, rows = _ranges(part.start, n)[hit], np.repeat(part.row, n)[hit]
    edges = np.searchsorted(rows, np.arange(len(part.table) + 1))
    for size, a, b in zip(pc.fill_null(pc.binary_length(part.table["text"]), 0).to_numpy(), edges, edges[1:]):
        gone = np.zeros(size + 1, np.int64)
        gone[at[a:b]] += 1
        gone[at[a:b] + LENGTH] -= 1
        yield np.cumsum(gone[:-1]) > 0


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_bytes, spans (start and end of each removed run, one after the other) and kept, the
    remaining bytes."""
    ship_package(docs.sparkSession)
    marks = _Marks(docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn(
        "part", F.expr(f"CAST(pmod(xxhash64(id, IF(id IS NULL, text, NULL)), {marks.parts}) AS INT)"))
    id_field = texts.schema["id"]

    def ask(table: pa.Table) -> pa.Table:
        found = _Part(table, marks).found
        edges = marks.edges(found)
        groups = np.flatnonzero(np.diff(edges))
        gaps = [np.diff(found[edges[g]:edges[g + 1]], prepend=np.uint64(int(g) << (marks.size - marks.spread))).astype("<u4") for g in groups]
        return pa.table({"part": pa.array([table["part"][0].as_py()] * len(groups), pa.int32()), "group": pa.array(groups, pa.int32()),
                         "gaps": pa.array([x.view(np.uint8).reshape(-1, 4).T.tobytes() for x in gaps], pa.binary())})  # equal bytes side by side

    def send(texts: pa.Table, replies: pa.Table) -> pa.Table:
        part = _pieces(texts, replies, marks)
        edges = np.searchsorted(part.group, np.arange((1 << marks.spread) + 1))
        groups, ids = np.flatnonzero(np.diff(edges)), part.table["id"].combine_chunks().take(pa.array(part.row[part.first]))
        cut = lambda values: pa.ListArray.from_arrays(pa.array(np.append(edges[groups], len(values)), pa.int32()), values)
        return pa.table({
            "part": pa.array([texts["part"][0].as_py()] * len(groups), pa.int32()), "group": pa.array(groups, pa.int32()),
            "text": pa.array([b"".join(part.text[edges[g]:edges[g + 1]].to_pylist()) for g in groups], pa.binary()),
            "sizes": cut(pa.array(part.sizes, pa.int32())), "ids": cut(ids)})

    def cut(texts: pa.Table, replies: pa.Table) -> pa.Table:
        part, spans, kept = _pieces(texts, replies, marks), [], []
        for text, gone in zip(part.table["text"], _removed(part, replies)):
            spans.append(np.flatnonzero(np.diff(gone, prepend=False, append=False)))
            kept.append(np.frombuffer(text.as_buffer() or b"", np.uint8)[~gone].tobytes())
        return pa.table({"id": part.table["id"], "n_bytes": pc.fill_null(pc.binary_length(part.table["text"]), 0).cast(pa.int64()),
                         "spans": pa.array(spans, pa.list_(pa.int64())), "kept": pa.array(kept, pa.binary())})

    reply = "part int, group int, step int, bits binary"
    by_part = texts.groupBy("part")
    shared = by_part.applyInArrow(ask, "part int, group int, gaps binary").groupBy("group").applyInArrow(_share_marks, reply)
    pieces = by_part.cogroup(shared.groupBy("part")).applyInArrow(send, T.StructType([
        *(T.StructField(n, T.IntegerType()) for n in ("part", "group")), T.StructField("text", T.BinaryType()),
        T.StructField("sizes", T.ArrayType(T.IntegerType())), T.StructField("ids", T.ArrayType(id_field.dataType))]))
    replies = shared.unionByName(pieces.groupBy("group").applyInArrow(_compare, reply))
    return by_part.cogroup(replies.groupBy("part")).applyInArrow(cut, T.StructType([
        id_field, T.StructField("n_bytes", T.LongType()), T.StructField("spans", T.ArrayType(T.LongType())), T.StructField("kept", T.BinaryType())]))
