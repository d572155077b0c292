"""Corpus queries over a folder of tables: each applies one operator to its whole table.

Every function takes ``(spark, folder)`` and returns one row per document or
page, with digests of the operator's outputs where those are long.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandlake.llm import (
    alignment, decontaminate, disclosure, hyperminhash, jaccard, language, pieces, quality, shards, toxicity, urls, warc,
)
from sandlake.llm.texts import held_out
from sandlake.sources.tables import new_work_dir, read_table

PIECE_MODEL, BYTE_MODEL = "piece_bpe_32k.model", "byte_bpe_50k.json"


def piece_model_file() -> str:
    """The piece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def byte_model_file() -> str:
    """The byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_MODEL)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, root, "documents")
    model = language.train(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify_languages(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics, base rules and the trees' verdict for every document."""
    docs = read_table(spark, root, "documents")
    model = quality.train(docs, read_table(spark, root, "labels"))
    found = quality.judge_quality(docs, model, keep=["doc_id"])
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "quality_score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and offending sentences of every document."""
    docs = read_table(spark, root, "documents")
    model = toxicity.train(docs, read_table(spark, root, "labels"))
    found = toxicity.score_toxicity(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "offending")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its piece ids and of the text decoded from them."""
    docs = read_table(spark, root, "documents")
    return pieces.encode_pieces(docs, piece_model_file(), keep=["doc_id"], ids=False)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words and items of the benchmark that occur in each document."""
    docs = read_table(spark, root, "documents")
    return decontaminate.find_benchmark_text(docs, read_table(spark, root, "benchmark"), keep=["doc_id"])


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes."""
    docs = read_table(spark, root, "documents")
    rows = docs.select("doc_id", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), shards.byte_size().alias("bytes"))
    return shards.assign_shards(rows, 8, F.col("bytes")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the address of every page."""
    return urls.judge_urls(read_table(spark, root, "pages"), urls.rule_table(spark))


def page_captures(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC archives, read back and assembled to one row per capture."""
    path = new_work_dir(spark, "archive")
    warc.write_archive(read_table(spark, root, "pages"), path)
    captures = warc.assemble_captures(warc.read_archive(spark, path, payloads=False))
    field = lambda name: F.col("metadata.fields")[name].cast("long")
    return captures.select(
        field("page-id").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), field("refers-to-page-id").alias("refers_to"),
        F.col("response.target_uri").alias("target_uri"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of five-word shingles and its class of near copies."""
    return jaccard.similar_classes(read_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of three-word shingles, its class of near-duplicates and whether it is the one to keep."""
    return hyperminhash.near_duplicates(read_table(spark, root, "documents"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary lie on each other in every document."""
    return alignment.align_tokens(read_table(spark, root, "documents"), byte_model_file(), piece_model_file()).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers in every document, and the words near them that would disclose them."""
    found = disclosure.find_personal_data(read_table(spark, root, "documents"))
    count = lambda kind: F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(k) for k in disclosure.KINDS), F.sha2(disclosure.listed("base"), 256).alias("base_sha256"),
        disclosure.listed("concat(base, terms)").alias("spans"))
