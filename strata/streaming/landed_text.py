"""Typing landed text incrementally, with the batch rules and quarantine."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.operators.landed_text import LINE_STATUS, rejects_view, split_landed_lines, typed_view
from strata.sinks import commit_versions
from strata.sources import parquet_scan
from strata.streaming.history import read_buckets, write_buckets
from strata.streaming.layers import landed_stream, stream_layer

LATEST = "latest"


def checked_lines_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    path: str,
    checkpoint: str,
    int_fields: Mapping[str, str],
    header: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Check landed lines as they arrive; store them split by ``line_status``.

    The same classification as the batch load.  De-duplication across
    batches is a streaming ``dropDuplicates`` over whole lines: its state
    holds one entry per distinct line ever seen, kept in the checkpoint, so
    a file delivered again -- in the same batch or months later -- is loaded
    once.  For very large histories run the session with the RocksDB state
    store (``spark.sql.streaming.stateStore.providerClass``), which keeps that
    state on local disk rather than in executor memory.
    """
    lines = landed_stream(spark, landing_dir, schema, max_files_per_trigger=max_files_per_trigger)
    checked = split_landed_lines(lines, int_fields, header)
    return stream_layer(checked, path, checkpoint, partition_by=[LINE_STATUS], processing_time=processing_time)


def checked_schema(spark: SparkSession, schema: StructType, int_fields: Mapping[str, str]) -> StructType:
    """Schema of the table that a checked-lines stream writes from lines of ``schema``."""
    return split_landed_lines(spark.createDataFrame([], schema), int_fields).schema


def read_checked_lines(
    spark: SparkSession, path: str, schema: StructType, int_fields: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """(load, quarantine) from the table that a checked-lines stream wrote.

    ``schema`` is that of the landed lines.  A table without any line yet, as
    when only header lines landed, gives two empty results.
    """
    stored = parquet_scan(spark, path, schema=checked_schema(spark, schema, int_fields))
    return typed_view(stored, schema.names, int_fields), rejects_view(stored, schema.names)


def merge_latest(rows: DataFrame, root: str, key: str, order: Sequence[str], buckets: int = 64) -> None:
    """Merge rows into the table under ``root`` that has the latest row of each ``key``.

    Latest is the greatest by ``order``, NULL lowest and text by its UTF-8
    bytes, so neither repeated rows nor their order of arrival matter.  Only the
    buckets of keys that occur in ``rows`` are written anew, and readers see them
    change all at once.  The number of ``buckets`` must stay the same.
    """
    spark = rows.sparkSession
    latest = F.max(F.struct(*order)).alias("latest")
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")
    # Rows are reduced before the shuffle, so a key with a large share of them costs one row per task.
    new = rows.groupBy(bucket, key).agg(latest).select("bucket", key, "latest.*").persist()
    try:
        touched = [row.bucket for row in new.select("bucket").distinct().collect()]
        if touched:
            known = read_latest(spark, root, new.drop("bucket").schema, touched).withColumn("bucket", bucket)
            merged = known.unionByName(new).groupBy("bucket", key).agg(latest).select("bucket", key, "latest.*")
            commit_versions(spark, root, write_buckets(merged, root, LATEST, touched))
    finally:
        new.unpersist()


def read_latest(spark: SparkSession, root: str, schema: StructType, buckets: Sequence[int] | None = None) -> DataFrame:
    """The latest rows under ``root`` as of the last merged batch; ``schema`` has the key and the columns that order them."""
    return read_buckets(spark, root, LATEST, schema, buckets)


def latest_rows_stream(
    rows: DataFrame, key: str, order: Sequence[str], root: str, checkpoint: str, buckets: int = 64,
    prepare: Callable[[DataFrame], DataFrame] | None = None, processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the latest row of each ``key`` under ``root`` while ``rows``, a stream, brings new ones.

    See :func:`merge_latest`; :func:`read_latest` returns the result.  ``prepare``
    works on each micro-batch first, for example to join a table as it stands then.
    A batch that failed is repeated from the checkpoint, which changes nothing twice.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(prepare(batch) if prepare else batch, root, key, order, buckets)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()
