"""Shuffle a corpus into shards of equal length with a two-pass external shuffle.

The first pass scatters the documents by a seeded hash over buckets that fit in
a task's memory; the second shuffles each bucket with Fisher-Yates.  The buckets
laid end to end are one random order of the whole corpus, and documents are
dealt from it to the shards in turn.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from strata.llm.common import spread


def shard_documents(docs: DataFrame, shards: int = 8, bucket_bytes: int = 32 << 20, seed: int = 7) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps, in each shard).

    Shards differ by one document at most.  ``docs`` has ``doc_id`` and
    ``text``; both may be NULL, and all columns are kept, except that earlier
    ``shard`` and ``slot`` columns are replaced.  The order depends on the seed
    and the documents only.  Rows that agree in both columns share a bucket, so
    they should be few beside ``bucket_bytes``.
    """
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    buckets = int(total // bucket_bytes) + 1
    bucket = (spread("doc_id", F.crc32("text"), seed=seed) % buckets).cast("int")
    held = docs.groupBy(bucket.alias("bucket")).count()
    # One number per bucket: where its documents start in the order of the whole corpus.
    starts = np.zeros(buckets + 1, np.int64)
    for row in held.toLocalIterator():
        starts[row["bucket"] + 1] = row["count"]
    starts = starts.cumsum()

    def shuffled(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        at = key[0].as_py()
        rows = rows.drop_columns(["_bucket"])
        # A repeated task may receive its rows in another order; sort them before the dice are thrown.
        rows = rows.take(pc.sort_indices(rows, [("doc_id", "ascending"), ("text", "ascending")]))
        order = np.arange(rows.num_rows)
        np.random.default_rng([seed, at]).shuffle(order)
        place = starts[at] + np.arange(rows.num_rows)
        return rows.take(pa.array(order)).append_column("_place", pa.array(place))

    schema = StructType([*docs.schema.fields, StructField("_place", LongType())])
    placed = docs.withColumn("_bucket", bucket).groupBy("_bucket").applyInArrow(shuffled, schema)
    return placed.withColumns(
        {"shard": (F.col("_place") % shards).cast("int"), "slot": F.floor(F.col("_place") / shards)}
    ).drop("_place")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a folder ``shard=N`` of its own, its files in slot order."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
