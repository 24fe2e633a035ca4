"""Lines of text exports in storage, with the file and number of each.

Spark reads a large file in splits, so no task knows how many lines come before its own.  The lines are
stored with their split and their place in it; the lines of each split are counted, and the counts of the
splits before it give a line's number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.session import Workspace


def read_lines(spark: SparkSession, folder: str, work: Workspace | None = None) -> DataFrame:
    """file, line_no (from 1) and value of every line of the text files in ``folder``.

    A line ends at a line feed and nowhere else.  Subfolders named ``file=...`` give the files their names; without them
    a file is named by its path.  No files, or only empty ones: no lines."""
    reader = spark.read.option("lineSep", "\n")
    named = "file" in reader.text(folder).columns
    found = reader.schema("value string, file string").text(folder) if named else reader.text(folder)  # so that 007 is no number
    name = F.col("file" if named else "_metadata.file_path")
    placed = (work or Workspace(spark)).save(found.select(
        name.alias("file"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"), "value"), "text-lines")
    before = Window.partitionBy("file").orderBy("path", "start").rowsBetween(Window.unboundedPreceding, -1)
    splits = placed.groupBy("file", "path", "start").agg(F.count("*").alias("n"), F.min("place").alias("first")).withColumn(
        "before", F.coalesce(F.sum("n").over(before), F.lit(0)))  # one row per split
    return placed.join(splits.drop("n", "file"), ["path", "start"]).select(
        "file", (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), "value")
