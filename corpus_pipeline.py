"""A corpus from raw documents to shuffled shards, in stages that are each stored.

Every stage takes the session, the documents that the stage before it kept and
the folder of input tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, language_id, mixing, sharding, simhash
from strata.llm.common import stored
from strata.sources import read_table


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that can be told; those without a letter go.

    Where no document names its language, there is nothing to learn from and all texts with letters stay.
    """
    model = language_id.train_language_model(docs)
    if model is None:
        return docs.where(language_id.has_letters("text"))
    found = language_id.identify_language(model)
    return docs.where(found["lang"] != language_id.UNDETERMINED)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    groups = simhash.near_duplicates(docs).where("doc_id != component_id").select(F.col("doc_id").alias("_copy_id"))
    return docs.join(groups, docs["doc_id"] == groups["_copy_id"], "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark, not even in altered words."""
    found = decontamination.find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    leaks = found.phrases.select("doc_id").unionAll(found.near.select("doc_id")).distinct().select(F.col("doc_id").alias("_leak_id"))
    return docs.join(leaks, docs["doc_id"] == leaks["_leak_id"], "left_anti")


def to_target_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix of sources; a document that the mix repeats stands in it more than once."""
    return mixing.mix_documents(docs)


def into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents in random order, with their ``shard`` and ``slot``."""
    return sharding.shard_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_languages),
    ("near-duplicates", without_near_copies),
    ("decontamination", without_benchmark),
    ("mixing", to_target_weights),
    ("sharding", into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents; each writes what it keeps before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
