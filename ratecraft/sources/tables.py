"""The stored input tables of a data folder.

A data folder holds one Parquet table per name: ``ratings``, ``titles``,
``rating_lines``, ``title_lines`` and ``archives``.  Readers select only the
documented columns so that scans prune everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COLUMNS = {
    "ratings": ["user_id", "item_id", "rating", "epoch_s", "received_at"],
    "titles": ["item_id", "title", "genres"],
    "rating_lines": ["file", "line_no", "value"],
    "title_lines": ["file", "line_no", "value"],
    "archives": ["path", "modification_time", "length", "content"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table, keeping its documented columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*COLUMNS[name]) if name in COLUMNS else df


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "titles")
