"""The cleaning pipeline over a small folder of tables made up here, odd rows included."""

from __future__ import annotations

import gc
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sandlake.llm.texts import written
from tests.llm.test_corpus_operators import text

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, component_id string"


def written_tables(spark, folder: str, rows: list[tuple]) -> str:
    benchmark = [("b1", text(900, 30)), ("b2", None)]
    labels = [(i, 1, int(i % 4 == 0)) for i in range(200)] + [(None, 1, 1), (3, None, None)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def documents() -> list[tuple]:
    """Toxic, copied, leaked and clean documents, then null, empty, repeated and very long ones."""
    insult = ". kar grobian lon."  # made up for the test
    rows = [(i, text(i, 60) + (insult if i % 4 == 0 else "."), "a", "s", 1, "x") for i in range(200)]
    copy = text(1, 60).split()
    copy[random.Random(1).randrange(55, 60)] = "zu"
    return rows + [
        (200, " ".join(copy), "a", "s", 1, "x"), (201, text(1, 60) + ".", None, None, None, None),
        (202, text(202, 30) + " " + text(900, 30), "a", "s", 1, "x"), (203, text(203, 40) + " me@site.org", "a", "s", 1, "x"),
        (204, None, None, None, None, None), (205, "", "a", "s", 0, "x"), (206, text(206, 30_000), "a", "s", 1, "x"),
        (None, text(207, 50), "a", "s", 1, "x"),
    ]


def test_each_stage_drops_what_it_should_and_nothing_else(spark, tmp_path, documents):
    folder = written_tables(spark, str(tmp_path), documents)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids, kept = {r[0] for r in documents}, {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        out.write.parquet(f"{folder}/{name.replace(' ', '_')}")
        docs = spark.read.parquet(f"{folder}/{name.replace(' ', '_')}")
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
        if name != "pieces":
            assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    assert ids - set(kept["toxicity"]) == {i for i in range(200) if i % 4 == 0}
    assert set(kept["toxicity"]) - set(kept["near copies"]) == {200, 201}
    assert set(kept["near copies"]) - set(kept["benchmark leaks"]) == {202}
    assert set(kept["personal data"]) == set(kept["benchmark leaks"]) == set(kept["pieces"])
    assert kept["personal data"][203]["text"].endswith("[EMAIL]") and kept["personal data"][204]["text"] is None
    assert kept["pieces"][204]["n_tokens"] == kept["pieces"][205]["n_tokens"] == 0 < kept["pieces"][206]["n_tokens"]


def test_dropping_copies_does_not_shuffle_the_texts(spark, tmp_path, documents):
    """As with many copies: their list is larger than what is broadcast unasked."""
    docs = spark.createDataFrame(documents, COLUMNS)
    unasked = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
        assert len(documents) - kept.count() == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", unasked)


def test_an_empty_table_stays_empty(spark, tmp_path):
    assert corpus_pipeline.run(spark, written_tables(spark, str(tmp_path), [])).count() == 0


def test_columns_and_rows_of_the_caller_pass_every_stage(spark, tmp_path, documents):
    """Columns named like results, and doc_ids that are null or shared by different texts."""
    folder = written_tables(spark, str(tmp_path), documents)
    copy = text(301, 60)
    rows = [(1, text(301, 60), 0.1, 5, "a"), (1, text(302, 60), 0.2, 6, "b"), (None, text(303, 60), 0.3, 7, "c"), (2, copy, 0.4, 8, "d"),
            (None, copy, 0.5, 9, "e"), (2, text(304, 60), 0.6, 10, "f"), (3, None, 0.7, 11, "g"), (3, None, 0.8, 12, "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Score double, n_words int, offending string") \
        .withColumn("n_chars", F.length("text").cast("long"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, folder), "stage")
        assert docs.columns == ["doc_id", "text", "Score", "n_words", "offending", "n_chars"]
    assert {tuple(r)[:5] for r in docs.collect()} == {r for r in rows if r[4] not in "de"}


def test_filters_hand_each_text_over_once(spark, tmp_path, documents):
    """Large texts are most of what a worker holds, so a filter that keeps them must not carry a second copy."""
    folder = written_tables(spark, str(tmp_path), documents)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_benchmark_leaks):
        plan = stage(spark, docs, folder)._jdf.queryExecution().optimizedPlan()
        while plan.nodeName() != "MapInArrow":
            plan = plan.children().head()
        assert plan.children().head().output().size() == len(docs.columns)


def test_later_steps_find_no_encoder_in_the_workers(spark, tmp_path, documents):
    """The last stage's encoder and the words it remembers must not take memory from what runs next."""
    def encoders(batches):
        list(batches)
        gc.collect()
        held = sum(type(x).__name__ == "PieceEncoder" for x in gc.get_objects())
        yield pa.RecordBatch.from_pydict({"held": pa.array([held], type=pa.int64())})

    assert corpus_pipeline.encode(spark, spark.createDataFrame(documents, COLUMNS), str(tmp_path)).count() == len(documents)
    assert {r["held"] for r in spark.range(0, 8, 1, 8).mapInArrow(encoders, "held long").collect()} == {0}
