"""Cut a corpus into shards of bounded size with extendible hashing.

Every row has a hash.  A shard is a prefix of its bits: all rows start in one shard, and only a
shard above the byte limit splits on one more bit.  A directory with one cell per prefix of a
fixed depth says which shard a row belongs to; several cells may share a shard.  Cells that are
still above the limit get a deeper directory of their own.

* A row's size is that of its text in bytes plus ``ROW_BYTES``; a null text counts as empty.
* A single row above the limit is a shard of its own.
* Rows with the same id and text have the same hash and cannot be parted by bits; they are counted and cut by number.
* No rows: no shards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.text import free_name
from ratecraft.session import Workspace

SHARD_BYTES = 64 << 20
ROW_BYTES = 64
HASH_BITS = 63


def _first_bits(code: str, bits: str) -> F.Column:
    return F.expr(f"shiftrightunsigned(shiftrightunsigned(`{code}`, 1), {HASH_BITS} - {bits})")


def _shard_name(prefix: F.Column, depth: F.Column) -> F.Column:
    return F.concat(F.lit("b"), F.when(depth == 0, "").otherwise(F.lpad(F.bin(prefix), depth, "0")))


def _directory(sizes: DataFrame, above: int, depth: int, limit: int) -> DataFrame:
    """cell and the shard of each, or null if the cell itself is above the limit; the shards are deeper than ``above``."""
    cells = sizes.groupBy(_first_bits("code", str(depth)).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n_rows"))
    nested = cells.select("*", F.explode(F.sequence(F.lit(above), F.lit(depth))).alias("depth")).withColumn(
        "prefix", F.expr(f"shiftrightunsigned(cell, {depth} - depth)"))
    fitting = nested.groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes"), F.sum("n_rows").alias("n_rows")).where(
        (F.col("bytes") <= limit) | (F.col("n_rows") == 1))
    shard = F.struct(_shard_name(F.col("prefix"), F.col("depth")).alias("name"), "bytes", "n_rows")
    return nested.select("cell", "depth", "prefix").join(fitting, ["depth", "prefix"], "left").groupBy("cell").agg(
        F.min_by(shard, F.when(F.col("bytes").isNotNull(), F.col("depth"))).alias("shard"))


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = SHARD_BYTES,
                  shard: str = "shard") -> DataFrame:
    """``docs`` with one more column, a struct: name, bytes and n_rows of the row's shard."""
    work, name, code, cell = Workspace(docs.sparkSession), *(free_name(docs, n) for n in (shard, "code", "cell"))
    coded = docs.withColumn(code, F.xxhash64(id_col, text_col))
    size = (F.coalesce(F.octet_length(text_col), F.lit(0)) + ROW_BYTES).cast("long")
    sizes = work.save(coded.select(F.col(code).alias("code"), size.alias("bytes")), "sizes")
    total = sizes.agg(F.sum("bytes")).first()[0] or 0

    parts, above, depth = [], 0, min(HASH_BITS, (total // limit).bit_length() + 3)
    while True:
        directory = work.save(_directory(sizes, above, depth, limit), f"directory-{depth}")
        here = coded.withColumn(cell, _first_bits(code, str(depth)))
        shards = directory.where("shard IS NOT NULL").withColumnsRenamed({"cell": cell, "shard": name})
        parts.append(here.join(shards, cell).drop(cell, code))
        full = directory.where("shard IS NULL").select(F.col("cell").alias(cell))
        if full.isEmpty():
            break
        coded = here.join(full, cell, "left_semi").drop(cell)
        if depth == HASH_BITS:
            parts.append(_cut_copies(coded, code, size, limit, name))
            break
        sizes = sizes.withColumn(cell, _first_bits("code", str(depth))).join(full, cell, "left_semi").drop(cell)
        above, depth = depth + 1, min(HASH_BITS, depth + 12)
    return reduce(DataFrame.unionByName, parts)


def _cut_copies(coded: DataFrame, code: str, size: F.Column, limit: int, name: str) -> DataFrame:
    """Number the copies of each row, and give every shard as many as fit."""
    copies, number = free_name(coded, "copies"), free_name(coded, "number")
    columns = [F.col(f"`{c}`") for c in coded.columns]
    counted = coded.groupBy(*columns).agg(F.count("*").alias(copies))
    fit = F.greatest(F.lit(1), F.floor(F.lit(limit) / size))
    numbered = counted.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col(copies) - 1)).alias(number))
    rows = F.least(fit, F.col(copies) - F.floor(F.col(number) / fit) * fit)
    title = F.concat(F.lit("b"), F.lpad(F.bin(F.shiftrightunsigned(code, 1)), HASH_BITS, "0"), F.lit("-"), F.hex(F.xxhash64(*columns)),
                     F.lit("-"), F.floor(F.col(number) / fit))
    shard = F.struct(title.alias("name"), (rows * size).alias("bytes"), rows.alias("n_rows"))
    return numbered.withColumn(name, shard).drop(code, copies, number)


def write_shards(sharded: DataFrame, path: str, shard: str = "shard") -> None:
    """Write each shard of ``sharded`` (see ``assign_shards``) to a folder of its own, as one file."""
    folder = free_name(sharded, "shard_name")
    sharded.withColumn(folder, F.col(f"{shard}.name")).repartition(F.col(folder)).write.partitionBy(folder).parquet(path)
