"""The corpus operators over a data folder's tables, one row per document, piece or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import (
    decontamination, html_text, importance, lattice_model, near_duplicates, packing,
    quality_classifier, quality_rules, sentence_pieces, sharding, substring_dedup, suffix_dedup,
)
from ratecraft.session import Workspace
from ratecraft.sources.tables import read_table


def decontaminate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "findings.n_words", "findings.n_hit",
        F.size("findings.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("findings.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    field = quality_rules.fit_lines(docs, read_table(spark, data_dir, "labels"))
    return quality_rules.measure_quality(docs, field).select(
        "doc_id", *[f"measures.{n}" for n in quality_rules.MEASURES.names if n != "content_share"],
        quality_rules.fails_rules().alias("base_failed"), quality_rules.is_kept().alias("kept"), "measures.content_share",
    )


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document, or piece of a long one, in training sequences of 2,048 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.token_pieces(read_table(spark, data_dir, "documents"), tokenizer))


def score_document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """The quality score of each document, from a network that never sees the labels of a quarter of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = quality_classifier.fit_classifier(docs, read_table(spark, data_dir, "labels"), where=~held_out)
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of each document, named by its smallest document."""
    found = near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("class").alias("class_id"), "n_links")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents in shards of at most 64 MiB of text, and tell the shard of each."""
    path, sharded = Workspace(spark).path("document-shards"), sharding.assign_shards(read_table(spark, data_dir, "documents"))
    sharding.write_shards(sharded, path)
    return spark.read.schema(sharded.schema).parquet(path).select("doc_id", F.col("shard.name").alias("shard"), F.col("shard.bytes").alias("shard_bytes"),
                                           F.col("shard.n_rows").alias("shard_rows"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without passages that an earlier document has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(docs).select("doc_id", "removed.*", "text")


def score_document_likelihood(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The log probability of each document, from a model that learns from six sevenths of them."""
    held_out = lambda c: F.crc32(F.col(c).cast("string").cast("binary")) % 7 == 2
    vocabulary = lattice_model.read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    scored = lattice_model.score_texts(read_table(spark, data_dir, "documents"), ~held_out("doc_id"), vocabulary)
    return scored.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 50-byte strings that an earlier document has."""
    found = suffix_dedup.remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        (F.size("spans") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def draw_benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter of all longer documents that looks most like the benchmark, ranked, and the weight and score of every document."""
    found = importance.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The number and checksum of each document's token ids, and the checksum of the text they decode to."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentence_pieces.encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), model).drop("text")
    return sentence_pieces.decode_ids(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
