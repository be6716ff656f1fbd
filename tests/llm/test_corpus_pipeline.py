"""The corpus pipeline over small tables: what each stage keeps, and the whole run."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import DOCS

ITEMS = "item_id string, text string"


def write_tables(docs, items, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    items.write.parquet(f"{folder}/benchmark.parquet")


@pytest.fixture()
def corpus(spark, documents, scratch):
    # A made-up benchmark question, and a document that quotes most of it.
    question = "how many made up apples does each of the twelve children carry home after the long walk"
    quoted = documents.where("doc_id = 3").select(
        F.lit(2000).cast("long").alias("doc_id"),
        F.concat("text", F.lit(" " + question.upper()[10:])).alias("text"), "lang", "source", "extra",
    )
    write_tables(documents.unionAll(quoted), spark.createDataFrame([("q1", question), ("q2", None)], ITEMS), scratch)
    return scratch


def test_stages_drop_only_what_they_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    dropped = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, corpus)
        assert kept.columns == docs.columns
        dropped[name] = {r.doc_id for r in docs.join(kept, "doc_id", "left_anti").collect()}
        docs = kept
    assert dropped == {"language": {1000, 1001, 1002, 1003}, "near-duplicates": {1006, 1007}, "decontamination": {2000}}


def test_run_mixes_and_shuffles_what_is_left(spark, corpus):
    found = corpus_pipeline.run(spark, corpus)
    rows = found.collect()
    assert found.columns == [*DOCS.replace(" long", "").replace(" string", "").replace(" int", "").split(", "), "shard", "slot"]
    assert {r.doc_id for r in rows} <= {*range(240), 1004, 1005}
    by_shard = [sorted(r.slot for r in rows if r.shard == k) for k in range(8)]
    assert all(slots == list(range(len(slots))) for slots in by_shard) and sum(map(len, by_shard)) == len(rows)


def test_documents_stay_where_no_language_is_named(spark, documents):
    unnamed = documents.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_languages(spark, unnamed, "")
    assert kept.count() == documents.count() - 4


def test_run_over_empty_tables(spark, no_documents, scratch):
    write_tables(no_documents, spark.createDataFrame([], ITEMS), scratch)
    assert corpus_pipeline.run(spark, scratch).collect() == []
