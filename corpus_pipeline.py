"""From raw documents to packed training sequences, in five stages.

Each stage gets all documents that the one before kept, as written to Parquet.  Run it with

    import corpus_pipeline
    sequences = corpus_pipeline.run(spark, "/data/folder")

on a folder with the Parquet tables ``documents``, ``labels`` and ``benchmark``; the environment
variable TOKENIZER_DIR names the folder of the tokenizer file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import decontamination, near_duplicates, packing, quality_rules, substring_dedup
from ratecraft.llm.text import free_name
from ratecraft.session import Workspace
from ratecraft.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the counting rules or are mostly boilerplate; null and empty texts go too."""
    return quality_rules.keep_good(docs, quality_rules.fit_lines(docs, read_table(spark, data_dir, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one row of repeated ones; rows without an id stay."""
    found = near_duplicates.near_duplicates(docs)
    copies = Workspace(spark).save(found.where(F.col("id") != F.col("class")).select(F.col("id").alias("doc_id")).distinct(), "copies")
    left = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():  # so that texts are only moved if some rows are repeated
        return left
    return left.join(repeated, "doc_id", "left_anti").unionByName(
        left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document with nothing else goes."""
    name = free_name(docs, "removed")
    cut = substring_dedup.remove_repeats(docs, removed=name)
    left = cut.where(F.col(name)["n_removed"].isNull() | (F.col(name)["n_removed"] == 0) | (F.trim("text") != "")).drop(name)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items in at least a twentieth of their words."""
    return decontamination.without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each document, or piece of a long one, in training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    work, docs = Workspace(spark), read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
