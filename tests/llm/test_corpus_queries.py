"""Every corpus query and the whole pipeline on folders made up for the test: empty, odd and with every row twice."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from ratecraft.llm import queries
from tests.conftest import data_dir

JOBS = [queries.decontaminate_documents, queries.apply_quality_rules, queries.pack_documents, queries.score_document_quality,
        queries.extract_page_text, queries.group_near_duplicates, queries.shard_documents, queries.remove_repeated_passages,
        queries.score_document_likelihood, queries.remove_repeated_strings, queries.draw_benchmark_like_documents, queries.encode_documents]
TABLES = ["documents", "pages", "benchmark", "labels"]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Tables without rows, and some rows of the small tables given twice."""
    found = {}
    for name in ("empty", "doubled"):
        found[name] = str(tmp_path_factory.mktemp(name))
        for table in TABLES:
            stored = spark.read.parquet(os.path.join(data_dir("odd"), f"{table}.parquet"))
            rows = stored.limit(0) if name == "empty" else stored.where(f"{stored.columns[0]} IS NULL OR pmod(xxhash64({stored.columns[0]}), 5) = 0")
            rows.unionByName(rows).write.parquet(f"{found[name]}/{table}.parquet")
    return found


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_query_on_empty_and_doubled_tables(spark, folders, job):
    assert job(spark, folders["empty"]).count() == 0
    table = "pages" if job is queries.extract_page_text else "documents"
    n = spark.read.parquet(f"{folders['doubled']}/{table}.parquet").count()
    found = job(spark, folders["doubled"])
    assert found.count() == n if "piece" not in found.columns else found.where("piece = 0").count() == n


def test_pipeline_on_empty_and_doubled_tables(spark, folders):
    assert corpus_pipeline.run(spark, folders["empty"]).count() == 0
    found = corpus_pipeline.run(spark, folders["doubled"])
    assert found.count() == found.select("doc_id", "piece").distinct().count() > 0
