"""Drop most of the rows that a join on a key is going to drop, before they are shuffled.

Every wanted key sets one bit of a bitmap of fixed size, so it can be broadcast however many keys there are.  A row
whose bit isn't set has no wanted key.  A few others pass by chance, about one in ``BITS`` / wanted keys, so the exact
join must follow.  With many more keys than bits nearly all rows pass, which costs time but changes no result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27


def likely_wanted(rows: DataFrame, wanted: DataFrame, key: str, bits: int = BITS) -> DataFrame:
    """The rows whose ``key`` is in ``wanted``, and few others; ``key`` has the same type in both."""
    place = F.expr(f"pmod(xxhash64({key}), {bits}L) + 1").alias("place")
    maps = (wanted.select(place).select(F.bitmap_bucket_number("place").alias("part"), F.bitmap_bit_position("place").alias("bit"))
            .repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("map")))
    columns = [rows[c] for c in rows.columns]
    placed = rows.select(F.struct(*columns).alias("row"), place).select("row", F.bitmap_bucket_number("place").alias("part"), F.bitmap_bit_position("place").alias("bit"))
    is_set = F.expr("getbit(CAST(conv(hex(substring(map, CAST(bit DIV 8 AS INT) + 1, 1)), 16, 10) AS INT), CAST(bit % 8 AS INT)) = 1")
    return placed.join(F.broadcast(maps), "part").where(is_set).select("row.*")
