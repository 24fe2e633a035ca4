"""Zip archives as a source: the lines of named members of every archive.

Archives arrive as rows (path, modification_time, length, content), the shape
of Spark's ``binaryFile`` source.  A zip cannot be split, so each archive is
read whole by one task; archives are spread over tasks by a shuffle on their
path, and each task yields its lines in bounded batches through
``mapInPandas``.  Line semantics: a line ends at a line feed, which is
removed; a carriage return, a byte-order mark and every other character stay;
a final line feed does not start another line.
"""

from __future__ import annotations

import io
import zipfile
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.session import ship_package

RATINGS_MEMBER = "export/ratings.dat"
TITLES_MEMBER = "export/titles.dat"
LINES_PER_BATCH = 50_000
ARCHIVES_PER_TASK = 4

LINES_SCHEMA = "path string, line_no bigint, value string"
STATUS_SCHEMA = "path string, status string, members array<string>"


def read_binary_files(spark: SparkSession, folder: str, pattern: str = "*.zip") -> DataFrame:
    """Uploaded archives straight from storage through Spark's ``binaryFile`` source."""
    return (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )


#: What reading a damaged, truncated or encrypted archive or member raises.
UNREADABLE = (zipfile.BadZipFile, zlib.error, OSError, EOFError, ValueError, NotImplementedError, RuntimeError)


def _open(content: bytes):
    """The archive, or None when its directory cannot be read (not a zip, or truncated)."""
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except UNREADABLE:
        return None


def member_lines(content: bytes, member: str):
    """The member's lines as a list of strings, or None when the archive or member cannot be read."""
    zf = _open(content)
    if zf is None or member not in zf.namelist():
        return None
    try:
        raw = zf.read(member)
    except UNREADABLE:
        return None
    text = raw.decode("utf-8", errors="replace")
    lines = text.split("\n")
    if text.endswith("\n"):
        lines.pop()
    if text == "":
        lines = []
    return lines


def _spread(archives: DataFrame) -> DataFrame:
    n = archives.count()
    parts = max(1, -(-n // ARCHIVES_PER_TASK))
    return archives.select("path", "content").repartition(parts, "path")


def read_member(archives: DataFrame, member: str = RATINGS_MEMBER) -> DataFrame:
    """path, line_no (from 1), value for every line of ``member`` in every readable archive."""
    ship_package(archives.sparkSession)

    def lines(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                found = member_lines(bytes(content), member)
                if not found:
                    continue
                for start in range(0, len(found), LINES_PER_BATCH):
                    chunk = found[start:start + LINES_PER_BATCH]
                    yield pd.DataFrame({
                        "path": path,
                        "line_no": pd.Series(range(start + 1, start + 1 + len(chunk)), dtype="int64"),
                        "value": chunk,
                    })

    return _spread(archives).mapInPandas(lines, LINES_SCHEMA)


def archive_status(archives: DataFrame, member: str = RATINGS_MEMBER) -> DataFrame:
    """path, status ('ok', 'unreadable' or 'missing_member') and the member names of every archive."""
    ship_package(archives.sparkSession)

    def status(batches):
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                zf = _open(bytes(content))
                if zf is None:
                    out.append((path, "unreadable", None))
                    continue
                names = zf.namelist()
                if member not in names:
                    found = "missing_member"
                else:  # a damaged member only shows when it is read
                    found = "unreadable" if member_lines(bytes(content), member) is None else "ok"
                out.append((path, found, names))
            yield pd.DataFrame(out, columns=["path", "status", "members"])

    return _spread(archives).mapInPandas(status, STATUS_SCHEMA)
