"""Cleans a corpus of documents for training, in stages that each write their result.

Toxic documents go, one document of each class of near copies stays, documents
with benchmark passages go, personal data is taken out of the texts, and what
remains is encoded into pieces.  Every stage reads all that the one before kept.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandlake.llm import decontaminate, disclosure, jaccard, pieces, queries, toxicity
from sandlake.llm.texts import for_join, written
from sandlake.sources.tables import read_table

Documents = DataFrame


def where_judged(docs: Documents, judge: Callable[..., DataFrame], verdict: str) -> Documents:
    """The rows of ``docs`` that meet ``verdict``, a condition on the columns that ``judge`` adds.

    Meanwhile the documents' own columns have other names, so none is mistaken for a result or replaced by one.
    """
    own = {c: f"_own_{i}" for i, c in enumerate(docs.columns)}
    judged = judge(docs.toDF(*own.values()), keep=list(own.values()), text=own["text"])
    return judged.where(verdict).select(*(F.col(now).alias(name) for name, now in own.items()))


def drop_toxic(spark: SparkSession, docs: Documents, sf_dir: str) -> Documents:
    """Documents below the toxicity threshold."""
    model = toxicity.train(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return where_judged(docs, partial(toxicity.score_toxicity, model=model), "predicted = 0")


def drop_near_copies(spark: SparkSession, docs: Documents, sf_dir: str) -> Documents:
    """One document of each class of near copies, that with the least doc_id.

    Rows are told apart by a number of their own, so a null or repeated doc_id neither saves a copy nor drops another text.
    """
    rows = written(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
                               F.monotonically_increasing_id().alias("row")), "numbered")
    classes = jaccard.similar_classes(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    copied = written(classes.where("component_id <> doc_id").select(F.col("doc_id").alias("row"), "component_id"), "copies")
    grouped = copied.union(copied.select(F.col("component_id").alias("row"), "component_id").distinct())
    order = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row")
    placed = written(rows.join(grouped, "row").select("row", "component_id", order.alias("place")), "placed")
    kept = placed.groupBy("component_id").agg(F.min("place").alias("first")).select(F.col("first.row").alias("row"))
    # Only the numbers of the dropped rows go to the texts, which are not shuffled for it.
    dropped = for_join(written(placed.select("row").join(kept, "row", "left_anti"), "dropped"))
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: Documents, sf_dir: str) -> Documents:
    """Documents that share no run of ten words with the benchmark."""
    return where_judged(docs, partial(decontaminate.find_benchmark_text, benchmark=read_table(spark, sf_dir, "benchmark")),
                        "not contaminated")


def remove_personal_data(spark: SparkSession, docs: Documents, sf_dir: str) -> Documents:
    """Documents with identifiers, and words that disclose them, taken out of the text."""
    return disclosure.remove_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: Documents, sf_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return pieces.encode_pieces(docs, queries.piece_model_file(), keep=["doc_id", "lang", "source"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", remove_personal_data),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"), spark)
    return docs
