"""Broadcast decisions backed by a measured size.

A dimension table is broadcast only when its rows are known to fit a bound in
bytes; otherwise the join is left to a shuffle (and adaptive execution).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 128 << 20
#: Of a row, beside its columns, and of a column; a vector has as much for each of its numbers.
ROW_BYTES, COLUMN_BYTES = 16, 8


def bounded_broadcast(df: DataFrame, n_rows: int | None = None, max_bytes: int = MAX_BROADCAST_BYTES, vector: str | None = None) -> DataFrame:
    """``broadcast(df)`` when its rows take at most ``max_bytes``, else ``df`` unchanged.

    The columns hold numbers or short names; ``vector`` names an array column, whose length counts too."""
    n = df.count() if n_rows is None else n_rows
    found = df.select(F.size(vector)).first() if vector else None
    width = len(df.columns) + (found[0] if found else 0)
    return F.broadcast(df) if n * (ROW_BYTES + COLUMN_BYTES * width) <= max_bytes else df
