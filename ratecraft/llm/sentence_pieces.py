"""Encode texts with a SentencePiece model through a table of their distinct chunks, and decode them again.

A chunk is a word with the white-space marks before it.  If no piece of the model has a mark behind
another character, no piece and no merge reaches over the border of two chunks.  So each task keeps a
table of the chunks it has met, has the model segment each of them once, and joins their ids back in
the order of the text.  Texts never leave their task: nothing is shuffled, and a text costs little
more than a look-up for each word.

* A null text is empty, and an empty text has no ids.
* A table with ``TABLE_CHUNKS`` chunks is emptied and starts again, so its memory does not grow with the corpus.
* Long texts are looked up ``WINDOW`` characters at a time.
* Repeated rows give repeated results.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ratecraft.llm.text import free_name, map_batches

MARK = "▁"
TABLE_CHUNKS = 1 << 18
WINDOW = 1 << 20
#: Ids that are sent on at a time.
SLICE_IDS = 1 << 20
_CHUNK, _BORDER = re.compile(r" +[^ ]*"), re.compile(r"(?<! ) ")


class ChunkTable:
    """The ids of each chunk met so far, as the bytes of 32-bit numbers."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        kinds = [(i, self.model.id_to_piece(i)) for i in range(self.model.vocab_size())]
        if any(re.search(f"[^{MARK}]{MARK}", piece) for _, piece in kinds) or self.model.encode("  a") == self.model.encode("a"):
            raise ValueError("pieces of this model reach over white space, or it drops white space")
        self.pieces = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else b"" if self.model.is_control(i)
                       else piece.replace(MARK, " ").encode() for i, piece in kinds]
        self.ids: dict[str, bytes] = {}

    def _learn(self, chunks: set[str]) -> None:
        """Segment the chunks that the table lacks."""
        if len(self.ids) >= TABLE_CHUNKS:
            self.ids = {}
        new = list(chunks.difference(self.ids))
        for chunk, ids in zip(new, self.model.encode([c[1:] for c in new], num_threads=1)):  # the model adds the first mark
            self.ids[chunk] = array("i", ids).tobytes()
        if " " in chunks:  # but not to nothing
            self.ids[" "] = array("i", [self.model.piece_to_id(MARK)]).tobytes()

    def _join(self, parts: list[str]) -> list[bytes]:
        chunks = [_CHUNK.findall(p) for p in parts]
        self._learn(set().union(*chunks))
        return [b"".join(map(self.ids.__getitem__, c)) for c in chunks]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        marked = [" " + t.replace(MARK, " ") if t else "" for t in texts]
        found = self._join([t if len(t) <= WINDOW else "" for t in marked])
        for i, text in enumerate(marked):
            if len(text) > WINDOW:
                found[i] = b"".join(self._join([part])[0] for part in _parts(text))
        return [np.frombuffer(x, np.int32) for x in found]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; those of broken characters are left to the model."""
        ids = ids.tolist()
        try:
            if self.model.unk_id() in ids:
                return self.model.decode(ids)
            return b"".join(map(self.pieces.__getitem__, ids)).decode().removeprefix(" ")
        except UnicodeDecodeError:
            return self.model.decode(ids)


def _parts(text: str) -> Iterator[str]:
    """A text in parts of at least ``WINDOW`` characters that end where a chunk does."""
    at = 0
    while at < len(text):
        border = _BORDER.search(text, at + WINDOW)
        end = border.start() if border else len(text)
        yield text[at:end]
        at = end


@lru_cache(maxsize=1)
def _table(model_file: str) -> ChunkTable:
    return ChunkTable(model_file)


def _slices(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring rows with about ``SLICE_IDS`` in all."""
    total, low = np.cumsum(sizes), 0
    while low < len(sizes):
        high = max(low + 1, int(np.searchsorted(total, (total[low - 1] if low else 0) + SLICE_IDS, "right")))
        yield low, high
        low = high


def encode_texts(docs: DataFrame, model_file: str, text_col: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with one more column, the ids of each text, without begin or end ids."""
    name, at = free_name(docs, ids), docs.columns.index(text_col)

    def encode(batch):
        texts = batch.column(at)
        for low, high in _slices(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)):
            found = _table(model_file).encode([t or "" for t in texts[low:high].to_pylist()])
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pa.array(np.concatenate(found), pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.slice(low, high - low).columns, lists], names=[*batch.schema.names, name])

    return map_batches(docs, encode, T.StructType([*docs.schema.fields, T.StructField(name, T.ArrayType(T.IntegerType()))]))


def decode_ids(encoded: DataFrame, model_file: str, ids_col: str = "ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with one more column, the text of each row's ids; null ids give an empty text."""
    name, at = free_name(encoded, text), encoded.columns.index(ids_col)

    def decode(batch):
        lists = batch.column(at)
        for low, high in _slices(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)):
            texts = [_table(model_file).decode(x.values.to_numpy()) if x.is_valid else "" for x in lists[low:high]]
            yield pa.RecordBatch.from_arrays([*batch.slice(low, high - low).columns, pa.array(texts, pa.string())], names=[*batch.schema.names, name])

    return map_batches(encoded, decode, T.StructType([*encoded.schema.fields, T.StructField(name, T.StringType())]))
