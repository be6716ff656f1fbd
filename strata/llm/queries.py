"""The corpus operators applied to whole tables, each with its production settings.

Every function takes the session and the folder of tables and returns one row
per document, vector or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    decontamination,
    embeddings,
    html_text,
    language_id,
    lm_scoring,
    mixing,
    packing,
    quality,
    sharding,
    simhash,
    token_counts,
    whitening,
)
from strata.sources import read_table


def mix_of_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    return mixing.mix_report(read_table(spark, tables_dir, "documents"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words that belong to passages of the benchmark."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return decontamination.contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near_items",
    )


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each document in eight shuffled shards of equal length, with a checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shard_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest document that near-duplicate links reach from it."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen the quarter that is held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify_language(model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, by a model that has not seen the labels of the fifth that is held out."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.train_quality_model(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", html_text.extract_text().alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near-duplicates each vector has, and the smallest vector that their links reach."""
    return embeddings.near_vectors(read_table(spark, tables_dir, "embeddings"))


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The number of tokens of every document; the vocabulary is a file of ranked pieces."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    scores = token_counts.read_vocabulary(vocabulary)
    return read_table(spark, tables_dir, "documents").select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_counts.token_count(scores).alias("n_tokens"),
    )


def document_probabilities(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The probability of every document, by models that have not seen the seventh that is held out."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    seen = docs.where(~held_out)
    counts = lm_scoring.count_words(seen)
    model = lm_scoring.train_language_model(seen, lm_scoring.read_pieces(vocabulary), counts)
    return lm_scoring.score_texts(docs, counts, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(counts.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where the tokens of every document stand in sequences of 2,048 tokens, with a checksum of each piece."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(tokenizer, encoding="utf-8") as file:
        pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), file.read())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector in the four components with the most variance, scaled to unit variance."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors)
    return whitening.whiten(vectors, model).select(
        "vec_id", "component", F.lit(model and model.n).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(model and model.identity_error).cast("double").alias("identity_error"),
    )
