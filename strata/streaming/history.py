"""Keep the history of a value while dated rows arrive in any order.

For every key and day the decisive row is kept, in buckets of keys.  A micro-batch
merges its rows into the buckets it touches, works out their periods anew, and makes
both current in one step.  Merging the same rows again changes nothing, so a
repeated batch and a file delivered twice do no harm.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.sinks import Version, commit_versions, current_versions, write_version

DAYS, PERIODS = "days", "periods"


def read_folders(spark: SparkSession, root: str, schema: StructType, versions: Iterable[Version]) -> DataFrame:
    """The rows of some versions together."""
    return spark.read.schema(schema).parquet(*(f"{root.rstrip('/')}/{version.folder}" for version in versions))


def read_buckets(spark: SparkSession, root: str, table: str, schema: StructType, buckets: Sequence[int] | None = None) -> DataFrame:
    """The current rows of some buckets, or of all."""
    wanted = None if buckets is None else {f"{table}/{bucket}" for bucket in buckets}
    found = [v for name, v in current_versions(spark, root).items() if name.startswith(f"{table}/") and (wanted is None or name in wanted)]
    return read_folders(spark, root, schema, found) if found else spark.createDataFrame([], schema)


def write_buckets(rows: DataFrame, root: str, table: str, buckets: Sequence[int]) -> dict[str, Version]:
    """Write the rows of whole buckets, each to a folder of its own."""
    # Gathered by bucket, so that each one gets few files; adaptive execution splits large ones.
    whole = write_version(rows.hint("rebalance", "bucket"), root, table, partition_by=["bucket"])
    return {f"{table}/{bucket}": Version(f"{whole.folder}/bucket={bucket}", "parquet", whole.columns) for bucket in buckets}


def periods(days: DataFrame, key: str, value: str) -> DataFrame:
    """Unbroken periods with one value from its days: ``key, value, valid_from, valid_to`` and other columns.

    ``days`` has one row per key and ``day``.  A value holds until a later day
    brings another one; NULL is a value like any other.  The last period of a key
    ends with NULL.
    """
    order = Window.partitionBy("bucket", key).orderBy("day")
    changed = (F.row_number().over(order) == 1) | ~F.col(value).eqNullSafe(F.lag(value).over(order))
    starts = days.withColumn("changed", changed).where("changed")
    return starts.select("bucket", key, value, F.col("day").alias("valid_from"), F.lead("day").over(order).alias("valid_to"))


def merge_history(rows: DataFrame, root: str, key: str, value: str, order: Sequence[str], buckets: int = 64) -> None:
    """Merge rows with ``key, day, value`` and the columns of ``order`` into the history under ``root``.

    Of the rows of one key and day the greatest by ``order`` and then ``value``
    decides, NULL lowest and text by its UTF-8 bytes.  Rows without a day are
    left out.  The number of ``buckets`` must stay the same.
    """
    spark = rows.sparkSession
    decisive = F.max(F.struct(*order, value)).alias("latest")
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")
    # A key with many rows is reduced to its days before the shuffle.
    new = rows.where("day IS NOT NULL").groupBy(bucket, key, "day").agg(decisive).select("bucket", key, "day", "latest.*").persist()
    try:
        touched = [row.bucket for row in new.select("bucket").distinct().collect()]
        if not touched:
            return
        schema = StructType([field for field in new.schema if field.name != "bucket"])
        known = read_buckets(spark, root, DAYS, schema, touched).withColumn("bucket", bucket)
        merged = known.unionByName(new).groupBy("bucket", key, "day").agg(decisive).select("bucket", key, "day", "latest.*")
        days = write_buckets(merged, root, DAYS, touched)
        stored = read_folders(spark, root, schema, days.values())
        # Both tables change together.
        commit_versions(spark, root, {**days, **write_buckets(periods(stored.withColumn("bucket", bucket), key, value), root, PERIODS, touched)})
    finally:
        new.unpersist()


def read_history(spark: SparkSession, root: str, key: str, value: str) -> DataFrame:
    """The periods under ``root`` as of the last merged batch: ``key, value, valid_from, valid_to``; keys and values are text."""
    schema = f"`{key}` string, `{value}` string, valid_from date, valid_to date"
    return read_buckets(spark, root, PERIODS, spark.createDataFrame([], schema).schema)


def value_on(history: DataFrame, day: str) -> DataFrame:
    """The periods that cover a day, given as ``yyyy-mm-dd``."""
    at = F.lit(day).cast("date")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def history_stream(
    rows: DataFrame, root: str, checkpoint: str, key: str, value: str, order: Sequence[str],
    buckets: int = 64, processing_time: str | None = None,
) -> StreamingQuery:
    """Follow a stream of dated rows with :func:`merge_history`.

    Rows without a ``day`` are kept apart under ``root``; :func:`read_undated` returns them.
    """

    def merge(batch: DataFrame, batch_id: int, merged=partial(merge_history, root=root, key=key, value=value, order=order, buckets=buckets)) -> None:
        merged(batch)
        undated = batch.where("day IS NULL")
        if not undated.isEmpty():
            commit_versions(batch.sparkSession, root, {f"undated/{batch_id}": write_version(undated, root, "undated")})

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def read_undated(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Rows that a history stream set aside because they had no day; ``schema`` is that of the stream."""
    return read_buckets(spark, root, "undated", schema)
