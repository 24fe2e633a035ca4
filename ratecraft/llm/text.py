"""Whole columns of text as one run of UTF-8 bytes, with words and hashes found by NumPy.

Arrow keeps a text column as one buffer plus row offsets.  The helpers here work on
that buffer a few megabytes at a time, so a task's memory does not depend on how many
rows a batch has.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ratecraft.session import ship_package

SLICE_BYTES = 2 << 20

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
SPACES = np.isin(_BYTES, [32, 9, 10, 11, 12, 13])
#: Words that end at white space, and words of letters, digits and non-ASCII characters.
SPACED_WORD = ~SPACES
PLAIN_WORD = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((LOWER >= 97) & (LOWER <= 122))

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20240229).integers(1 << 62, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            t = np.full(size, base, np.uint64)
            t[0] = 1
            tables.append(np.multiply.accumulate(t))
        _powers = (tables[0], tables[1])
    return _powers[0][:n], _powers[1][:n]


class TextBlock:
    """Some rows of a text column: ``data`` holds their bytes, row i is ``data[rows[i]:rows[i + 1]]``."""

    def __init__(self, data: np.ndarray, rows: np.ndarray):
        self.data, self.rows = data, rows

    def __len__(self) -> int:
        return len(self.rows) - 1

    def row(self, i: int) -> bytes:
        return self.data[self.rows[i]:self.rows[i + 1]].tobytes()

    def words(self, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the number of the first word of each row (and of the end)."""
        mask = is_word[self.data]
        begin, stop = mask.copy(), mask.copy()
        begin[1:] &= ~mask[:-1]
        stop[:-1] &= ~mask[1:]
        edges = self.rows[(self.rows > 0) & (self.rows < len(mask))]
        begin[edges] = mask[edges]
        stop[edges - 1] = mask[edges - 1]
        starts = np.flatnonzero(begin)
        return starts, np.flatnonzero(stop) + 1, np.searchsorted(starts, self.rows)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray | None = LOWER) -> np.ndarray:
        """A 64-bit hash of each byte range; ``fold`` maps bytes first (A-Z to a-z by default)."""
        codes = _CODES if fold is None else _CODES[fold]
        powers, inverses = _power_tables(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(codes[self.data] * powers[:-1], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * inverses[starts])


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` consecutive hashes, also of those that span two rows."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = hashes[:len(hashes) - n + 1].copy()
    for k in range(1, n):
        total = total * np.uint64(_BASE) + hashes[k:len(hashes) - n + 1 + k]
    return mix(total)


def row_of(first: np.ndarray) -> np.ndarray:
    """The row of each item, from the number of each row's first item."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def within_rows(first: np.ndarray, n: int) -> np.ndarray:
    """Which runs of ``n`` items (see ``runs``) lie within one row."""
    total = max(0, int(first[-1]) - n + 1)
    rows = row_of(first)
    return rows[:total] == rows[n - 1:] if total else np.zeros(0, bool)


def blocks(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, TextBlock]]:
    """Cut a text column into row ranges of about ``limit`` bytes; a longer text is a range of its own."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, values = column.buffers()
    rows = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(rows, rows[low] + limit, "right")) - 1)
        high = min(high, len(column))
        yield low, high, TextBlock(data[rows[low]:rows[high]], rows[low:high + 1] - rows[low])
        low = high


def map_batches(df: DataFrame, make: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
                schema: T.StructType | str) -> DataFrame:
    """Apply ``make`` to every Arrow batch of ``df``."""

    def run(batches):
        for batch in batches:
            yield from make(batch)

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
