"""Daily activity per sending system, kept up to date while the feed lands.

A day closes some hours after it ends.  Whether a row is late depends on its own
times only, so it doesn't matter how rows fall into batches.  Every micro-batch
merges its rows into the days it touches and stores late rows apart; the tables and
the number of the batch change in one step, so a repeated batch is taken once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions import utc_day
from strata.sinks import Version, commit_versions, current_versions, write_version
from strata.streaming.history import read_buckets, read_folders, write_buckets

IDS, ACTIVITY, LATE = "day_ids", "daily_activity", "late_rows"
DAY_MICROSECONDS = 86_400_000_000
#: Stands for the day of rows without an emission time, which never closes.
NO_DAY = -(1 << 30)


def is_late(grace_hours: int = 24) -> Column:
    """Whether a row landed when its day of emission had been over for ``grace_hours``."""
    closes = (F.floor(F.unix_micros("emitted_at") / DAY_MICROSECONDS) + 1) * DAY_MICROSECONDS + grace_hours * 3_600_000_000
    return F.coalesce(F.unix_micros("landed_at") >= closes, F.lit(False))


def merge_activity(rows: DataFrame, root: str, batch_id: int, grace_hours: int = 24) -> None:
    """Merge one batch of feed rows into the activity under ``root``, unless it was merged before.

    Batches are numbered by their stream, so a ``root`` belongs to one checkpoint.
    """
    spark = rows.sparkSession
    versions = current_versions(spark, root)
    if "batch" in versions and int(versions["batch"].folder) >= batch_id:
        return
    marked = rows.withColumn("late", is_late(grace_hours)).persist()
    try:
        day = F.coalesce(F.unix_date(utc_day("emitted_at")), F.lit(NO_DAY)).alias("bucket")
        counts = (F.sum("rows").alias("rows"), F.max("last_landed_at").alias("last_landed_at"))
        new = marked.where("NOT late").groupBy(day, "source", "id").agg(F.count("*").alias("rows"), F.max("landed_at").alias("last_landed_at"))
        touched = [row.bucket for row in new.select("bucket").distinct().collect()]
        changed = {"batch": Version(str(batch_id), "", "")}
        if touched:
            # The ids of open days are kept, so that one seen in two batches counts once.
            new = new.withColumn("day", F.col("bucket"))
            known = read_buckets(spark, root, IDS, new.drop("bucket").schema, touched).withColumn("bucket", F.col("day"))
            merged = known.unionByName(new).groupBy("bucket", "day", "source", "id").agg(*counts)
            ids = write_buckets(merged, root, IDS, touched)
            days = read_folders(spark, root, new.drop("bucket").schema, ids.values()).groupBy("day", "source").agg(*counts, F.count("id").alias("records")).withColumn("bucket", F.col("day"))
            changed |= {**ids, **write_buckets(days, root, ACTIVITY, touched)}
        late = marked.where("late").drop("late")
        if not late.isEmpty():
            changed[f"{LATE}/{batch_id}"] = write_version(late, root, LATE)
        commit_versions(spark, root, changed)
    finally:
        marked.unpersist()


def read_late_rows(spark: SparkSession, root: str, feed: DataFrame) -> DataFrame:
    """Rows that landed after their day had closed, as they landed; ``feed`` gives the columns."""
    return read_buckets(spark, root, LATE, feed.schema)


def read_activity(spark: SparkSession, root: str, feed: DataFrame) -> DataFrame:
    """``source, day, rows, records, last_landed_at, late_rows`` as of the last merged batch."""
    days = read_buckets(spark, root, ACTIVITY, spark.createDataFrame([], "day int, source string, rows long, last_landed_at timestamp, records long").schema)
    late = read_late_rows(spark, root, feed).groupBy(F.unix_date(utc_day("emitted_at")).alias("day"), "source").agg(F.count("*").alias("late_rows"))
    both = days.withColumn("late_rows", F.lit(0).cast("long")).unionByName(late, allowMissingColumns=True)
    total = both.groupBy("source", "day").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("rows", "records")),
        F.max("last_landed_at").alias("last_landed_at"), F.sum("late_rows").alias("late_rows"),
    )
    named = F.when(F.col("day") != NO_DAY, F.date_from_unix_date("day")).alias("day")
    return total.select("source", named, "rows", "records", "last_landed_at", "late_rows")


def activity_stream(
    rows: DataFrame, root: str, checkpoint: str, grace_hours: int = 24, processing_time: str | None = None
) -> StreamingQuery:
    """Follow a stream of feed rows with :func:`merge_activity`."""
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: merge_activity(batch, root, batch_id, grace_hours)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()
