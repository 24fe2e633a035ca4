"""Pack tokenized documents into as few fixed-length training sequences as possible (best-two-fit).

Only lengths matter for packing, and there are at most ``max_tokens`` different ones.  So the
sequences are planned on a histogram of lengths: fill a sequence greedily with the longest
pieces that fit, then replace its smallest piece with two unpacked ones that fill the widened
gap more tightly, and repeat that mixture as often as the counts allow.  The plan's size depends
on the number of different lengths, not on the number of documents.  Every piece then finds its
place from its rank among the pieces of its length.

* A document is its token ids followed by an end id; a null or empty text is just the end id.
* Only a document longer than a sequence is cut; its first piece takes the remainder.
* Repeated rows are packed like any others.  No documents: no pieces.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.llm.text import blocks, map_batches
from ratecraft.session import Workspace, ship_package

MAX_TOKENS = 2048
CACHED_WORDS = 400_000

# How byte-level BPE splits a text into words before it merges bytes.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space that belongs to a longer run of white space, or ends the text.
_GAP = re.compile(r" (?:\s|$)")


def _merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """Byte strings by merge rank, or None if the tokenizer isn't plain byte-level BPE with ids in merge order."""
    model, split = definition["model"], definition.get("pre_tokenizer") or {}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges") or []]
    ids = [model["vocab"].get(a + b, -1) for a, b in merges]
    if not (ids and ids == sorted(ids) and ids[0] >= 0 and definition.get("normalizer") is None and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split.get("add_prefix_space")):
        return None
    # the vocabulary writes printable bytes as themselves and the others as the characters from 256 on
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {bytes(map(byte.__getitem__, t)): i for t, i in model["vocab"].items() if t in byte or i >= ids[0] and i <= ids[-1]}


class Encoder:
    """Texts to token ids, as little-endian unsigned 32-bit bytes.

    Byte-level BPE never merges across a single space between two words, so each
    word is encoded once and looked up afterwards; other tokenizers get whole texts.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        self.merger = None
        if ranks := _merge_ranks(json.loads(definition)):
            import tiktoken

            self.merger = tiktoken.Encoding("words", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.merger is None:
            return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return [self._merge(t) if _GAP.search(t) else self._look_up(t) for t in texts]

    def _merge(self, text: str) -> bytes:
        return array("I", self.merger.encode_ordinary(text)).tobytes()

    def _look_up(self, text: str) -> bytes:
        first, *words = text.split(" ")
        ids = list(map(self.known.get, words))
        if None in ids:
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            for i, (word, found) in enumerate(zip(words, ids)):
                if found is None:
                    ids[i] = self.known[word] = self._merge(" " + word)
        return self._merge(first) + b"".join(ids)


_encoders: dict[str, Encoder] = {}


def _encoder(definition: str) -> Encoder:
    """The encoder of this Python process, kept between batches and tasks."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = Encoder(definition)
    return _encoders[definition]


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 max_tokens: int = MAX_TOKENS, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """The pieces to pack: document, piece number, tokens before it, its length and the CRC-32 of its ids;
    ``with_ids`` adds the ids themselves as little-endian unsigned 32-bit bytes."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
                           *[T.StructField(n, T.LongType()) for n in ("start", "length", "ids_crc32")]]
                          + [T.StructField("ids", T.BinaryType())] * with_ids)

    def cut(batch):
        for low, high, block in blocks(batch.column(1)):
            owner, found = [], []
            texts = [block.row(i).decode() for i in range(len(block))]
            for i, ids in enumerate(_encoder(definition.value).encode(texts)):
                ids += end
                n = len(ids) // 4
                at = [0, *range((n - 1) % max_tokens + 1, n + 1, max_tokens)]
                owner += [low + i] * (len(at) - 1)
                found += [(k, a, b - a, zlib.crc32(ids[4 * a:4 * b]), ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(at, at[1:]))]
            columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), *columns[:4 + with_ids]], names=schema.names)

    return map_batches(docs.select(F.col(id_col), F.col(text_col)), cut, schema)


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Mixtures of lengths and how many sequences get each; ``counts[n]`` pieces have length n, the last n is a full sequence."""
    left, plan, size = counts.astype(np.int64).copy(), [], len(counts) - 1
    left[0] = 0
    while left.any():
        mixture, gap = [], size
        while gap and len(fits := np.flatnonzero(left[:gap + 1])):
            longest = int(fits[-1])
            n = int(min(gap // longest, left[longest]))
            mixture += [longest] * n
            left[longest] -= n
            gap -= n * longest
        room = gap + mixture[-1]
        below = np.maximum.accumulate(np.where(left[:room + 1] > 0, np.arange(len(left[:room + 1])), 0))
        one = np.flatnonzero(left[:room])
        if gap and len(one):
            other = below[room - one]
            alone = (other == one) & (left[one] < 2)
            other[alone] = below[one[alone] - 1]
            both = np.where(other > 0, one + other, 0)
            best = int(both.argmax())
            if both[best] > mixture[-1]:
                left[mixture.pop()] += 1
                for n in sorted((int(one[best]), int(other[best])), reverse=True):
                    mixture.append(n)
                    left[n] -= 1
        lengths, uses = np.unique(mixture, return_counts=True)
        again = int((left[lengths] // uses).min())
        left[lengths] -= again * uses
        plan.append((mixture, again + 1))
    return plan


def pack(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``pieces`` with the sequence and the offset there of each; offsets of a sequence leave no gaps."""
    spark, work = pieces.sparkSession, Workspace(pieces.sparkSession)
    ship_package(spark)
    pieces = work.save(pieces, "pieces")
    salt = F.xxhash64("doc_id", "piece")
    schema = T.StructType([*pieces.schema.fields, T.StructField("part", T.LongType()), T.StructField("rank", T.LongType())])

    def number(batches):
        part, seen = TaskContext.get().partitionId(), np.zeros(max_tokens + 1, np.int64)
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            order = np.argsort(lengths, kind="stable")
            ordered = lengths[order]
            rank = np.empty(len(lengths), np.int64)
            rank[order] = np.arange(len(lengths)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(lengths, minlength=max_tokens + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(lengths), part, np.int64)), pa.array(rank)],
                                             names=schema.names)

    # Neighbouring lengths share a partition and a frequent length spans several, so there are few pairs of both.
    ranked = work.save(pieces.repartitionByRange(F.col("length"), salt).mapInArrow(number, schema), "ranked")
    counted = np.array([tuple(r) for r in ranked.groupBy("length", "part").count().collect()], np.int64).reshape(-1, 3)
    counted = counted[np.lexsort((counted[:, 1], counted[:, 0]))]
    before = np.cumsum(counted[:, 2]) - counted[:, 2]
    before -= before[np.searchsorted(counted[:, 0], counted[:, 0])]

    taken, sequence, slots = np.zeros(max_tokens + 1, np.int64), 0, []
    for mixture, times in plan_sequences(np.bincount(counted[:, 0], counted[:, 2], max_tokens + 1)):
        offset = 0
        for n in mixture:
            slots.append((n << 48 | int(taken[n]), sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    slots = np.array(sorted(slots), np.int64).reshape(-1, 3)
    places = spark.sparkContext.broadcast((counted[:, 0] << 32 | counted[:, 1], before, slots))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batch):
        pairs, earlier, table = places.value
        length, part = batch.column("length").to_numpy(), batch.column("part").to_numpy()
        key = (length << 48) + batch.column("rank").to_numpy() + earlier[np.searchsorted(pairs, length << 32 | part)]
        at = np.searchsorted(table[:, 0], key, "right") - 1
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(table[at, 1] + key - table[at, 0]), pa.array(table[at, 2])],
                                         names=schema.names)

    return map_batches(ranked, place, schema)
