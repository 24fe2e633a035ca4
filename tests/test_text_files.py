"""Text exports read in splits against the same lines in order.  All lines are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ratecraft.plans.exports import IMPORT_EXPORTS_SQL, import_exports
from ratecraft.sources.tables import read_table
from ratecraft.sources.text_files import read_lines
from tests.conftest import assert_frames_match, data_dir, duck


def _write(folder, name, lines):
    os.makedirs(f"{folder}/{name}")
    with open(f"{folder}/{name}/part.txt", "w", encoding="utf-8", newline="") as file:
        file.writelines(f"{line}\n" for line in lines)


@pytest.fixture
def small_splits(spark):
    """Splits of 1,000 bytes, several of them in a task."""
    kept = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    spark.conf.set("spark.sql.files.openCostInBytes", "10")
    yield
    for k, v in kept.items():
        spark.conf.set(k, v)


def test_numbers_of_lines_in_several_splits(spark, scratch_dir, small_splits):
    texts = {"a.dat": [f"line {k} " + "é" * (k % 70) + "\r" * (k % 2) for k in range(400)], "b.dat": ["", "x\ty", "", "z"], "007": ["one"] * 900}
    for name, lines in texts.items():
        _write(scratch_dir, f"file={name}", lines)
    found = {}
    for r in read_lines(spark, scratch_dir).orderBy("file", "line_no").collect():
        found.setdefault(r.file, []).append((r.line_no, r.value))
    assert found == {name: list(enumerate(lines, 1)) for name, lines in texts.items()}


def test_import_equals_sql_over_the_stored_lines(spark, scratch_dir):
    d = data_dir("sf0.001")
    for table in ("rating_lines", "title_lines"):
        read_table(spark, d, table).repartition("file").sortWithinPartitions("file", "line_no").select("file", "value").write.partitionBy(
            "file").text(f"{scratch_dir}/{table}")
    found = import_exports(spark, f"{scratch_dir}/rating_lines", f"{scratch_dir}/title_lines")
    assert_frames_match(found.toPandas(), duck(d).execute(IMPORT_EXPORTS_SQL).df())
    assert not found.where(F.col("title").isNotNull()).isEmpty()
