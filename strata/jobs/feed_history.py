"""The number feed over time: files land late, are replayed and are withdrawn.

At an instant the feed holds every row that has landed, except those of files
that their source has taken back since.  The incremental refresh brings stored
layers from one instant to the next; the comparison shows what a refresh changed.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType, TimestampType

from strata.functions import stamp_value, utc_day
from strata.jobs.numbers import BRONZE, ID_FACTOR, SILVER, read_feed, read_targets, refresh_target
from strata.operators import scale_column
from strata.plans import default_target, layer_path, materialize, read_upstream
from strata.session import work_folder
from strata.sinks import replace_partitions
from strata.sources import parquet_scan, read_table

# Two instants of the feed: half way, and after all of it has landed.
HALF_WAY = datetime(2026, 2, 16, tzinfo=timezone.utc)
ALL_LANDED = datetime(2026, 4, 12, tzinfo=timezone.utc)

# Column that partitions the incremental layers: the UTC day on which a row landed.
LANDED_DAY = "landed_day"
FEED_ROW = ["id", "source", "emitted_at", "landed_at", "file_name"]
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _with_notices(feed: DataFrame, withdrawals: DataFrame, at: datetime) -> DataFrame:
    """Rows landed up to ``at`` with ``withdrawn_until``, the latest notice for their file by then."""
    notices = withdrawals.where(F.col("withdrawn_at") <= stamp_value(at))
    latest = notices.groupBy(F.col("file_name").alias("notice_file")).agg(F.max("withdrawn_at").alias("withdrawn_until"))
    landed = feed.where(F.col("landed_at") <= stamp_value(at))
    return landed.join(latest, landed["file_name"] == latest["notice_file"], "left").drop("notice_file")


def _is_held() -> Column:
    return F.col("withdrawn_until").isNull() | (F.col("landed_at") > F.col("withdrawn_until"))


def feed_at(feed: DataFrame, withdrawals: DataFrame, at: datetime) -> DataFrame:
    """The feed rows held at ``at``: landed by then, and not withdrawn since they landed."""
    return _with_notices(feed, withdrawals, at).where(_is_held()).drop("withdrawn_until")


def _refreshed_at(spark: SparkSession, root: str) -> list[int]:
    """The instants, in microseconds, up to which refreshes under ``root`` have taken the feed."""
    log = layer_path(root, "refreshes")
    spark.createDataFrame([], "taken_us bigint").write.mode("ignore").parquet(log)
    return sorted(row.taken_us for row in spark.read.parquet(log).distinct().collect())


def refresh_from_feed(
    spark: SparkSession, feed: DataFrame, withdrawals: DataFrame, root: str, at: datetime
) -> DataFrame:
    """Bring the stored bronze and silver under ``root`` up to date with the feed at ``at``.

    The layers are partitioned by landing day.  Only days on which rows landed
    or were withdrawn since the last refresh are written again, from the feed;
    a row's stamp is the first refresh after it landed, so rows still held keep
    theirs.  The instant is recorded last: after a failure the next refresh
    writes the same days again, and no row is lost or doubled.  Refreshing again
    at the same instant changes nothing, and an earlier instant is refused.
    Returns the stored silver.
    """
    now = (at - _EPOCH) // timedelta(microseconds=1)
    taken = _refreshed_at(spark, root)
    if taken and now < taken[-1]:
        raise ValueError(f"the layers under {root} already hold the feed of a later instant than {at}")
    bronze_schema = StructType(
        [*feed.schema.fields, StructField("ts", TimestampType()), StructField(LANDED_DAY, DateType())]
    )
    silver_schema = scale_column(spark.createDataFrame([], bronze_schema), "id", ID_FACTOR, "double_id").schema
    if not taken or now > taken[-1]:
        last = F.timestamp_micros(F.lit(taken[-1] if taken else -(1 << 62)))
        changed = (F.col("landed_at") > last) | F.coalesce(F.col("withdrawn_until") > last, F.lit(False))
        days = (
            _with_notices(feed.select("file_name", "landed_at"), withdrawals, at)
            .groupBy(utc_day("landed_at").alias("day"))
            .agg(F.bool_or(changed).alias("changed"), F.bool_or(_is_held()).alias("held"))
            .where("changed")
            .collect()
        )
        held, gone = [d.day for d in days if d.held], [d.day for d in days if not d.held]
        first_after = F.array_min(F.filter(F.lit([*taken, now]), lambda t: t >= F.unix_micros("landed_at")))
        # An instant, as a date would start at midnight of the session's time zone.
        start = stamp_value(datetime.combine(min(held), time(), timezone.utc)) if held else F.lit(None)
        rows = feed_at(feed.where(F.col("landed_at") >= start), withdrawals, at)
        stamped = rows.withColumn("ts", F.timestamp_micros(first_after)).withColumn(LANDED_DAY, utc_day("landed_at"))
        replace_partitions(stamped, layer_path(root, BRONZE), LANDED_DAY, held, gone)
        bronze = parquet_scan(spark, layer_path(root, BRONZE), schema=bronze_schema)
        silver = scale_column(bronze, "id", ID_FACTOR, "double_id")
        replace_partitions(silver, layer_path(root, SILVER), LANDED_DAY, held, gone)
        record = spark.createDataFrame([(now,)], "taken_us bigint")
        record.write.mode("append").parquet(layer_path(root, "refreshes"))
    return parquet_scan(spark, layer_path(root, SILVER), schema=silver_schema).drop(LANDED_DAY)


def _feed_at_sql(at: str) -> str:
    return f"""
  SELECT * FROM number_feed f WHERE landed_at <= TIMESTAMPTZ '{at}' AND NOT EXISTS (
    SELECT 1 FROM feed_withdrawals w
    WHERE w.file_name = f.file_name AND f.landed_at <= w.withdrawn_at AND w.withdrawn_at <= TIMESTAMPTZ '{at}')
"""


INCREMENTAL_SILVER_SQL = f"""
SELECT id, source, emitted_at, landed_at, file_name,
       CASE WHEN landed_at <= TIMESTAMPTZ '2026-02-16 00:00:00+00' THEN TIMESTAMPTZ '2026-02-16 00:00:00+00'
            ELSE TIMESTAMPTZ '2026-04-12 00:00:00+00' END AS ts, id * 2 AS double_id
FROM ({_feed_at_sql("2026-04-12 00:00:00+00")})
"""


def numbers_incremental_refresh(
    spark: SparkSession,
    tables_dir: str,
    instants: tuple[datetime, ...] = (HALF_WAY, ALL_LANDED),
    root: str | None = None,
) -> DataFrame:
    """Refresh the stored layers at each instant in turn, taking only what changed; return stored silver."""
    root = root or work_folder(spark, "numbers_incremental")
    feed, withdrawals = read_feed(spark, tables_dir), read_table(spark, tables_dir, "feed_withdrawals")
    for at in instants:
        silver = refresh_from_feed(spark, feed, withdrawals, root, at)
    return silver


def layer_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What changed between two silver tables: one row per distinct feed row and change.

    ``rows`` counts the copies concerned: ``restamped`` ones are in both tables,
    ``added`` ones only in the second and ``removed`` ones only in the first.  A
    replay is a row that either table also holds with an earlier landing.
    """
    sides = before.select(*FEED_ROW, F.col("ts").alias("ts_before"), F.lit(None).cast("timestamp").alias("ts_after"))
    sides = sides.unionAll(after.select(*FEED_ROW, F.lit(None).cast("timestamp"), "ts"))
    counted = sides.groupBy(*FEED_ROW).agg(
        F.count("ts_before").alias("n_before"),
        F.count("ts_after").alias("n_after"),
        F.max("ts_before").alias("ts_before"),
        F.max("ts_after").alias("ts_after"),
    )
    deliveries = Window.partitionBy("id", "source", "emitted_at", "file_name")
    marked = counted.withColumn("is_replay", F.col("landed_at") > F.min("landed_at").over(deliveries))
    both, none = F.least("n_before", "n_after"), F.lit(None).cast("timestamp")

    def change(name: str, rows: Column, ts_before: Column, ts_after: Column) -> Column:
        return F.struct(
            F.lit(name).alias("change"), rows.alias("rows"), ts_before.alias("ts_before"), ts_after.alias("ts_after")
        )

    changes = F.array(
        change("restamped", both, F.col("ts_before"), F.col("ts_after")),
        change("added", F.col("n_after") - both, none, F.col("ts_after")),
        change("removed", F.col("n_before") - both, F.col("ts_before"), none),
    )
    found = marked.select(*FEED_ROW, "is_replay", F.inline(F.filter(changes, lambda c: c["rows"] > 0)))
    return found.select(*FEED_ROW, "change", "rows", "ts_before", "ts_after", "is_replay")


LAYER_CHANGES_SQL = f"""
WITH sides AS (
  SELECT *, 1 AS first, 0 AS second FROM ({_feed_at_sql("2026-02-16 00:00:00+00")})
  UNION ALL SELECT *, 0, 1 FROM ({_feed_at_sql("2026-04-12 00:00:00+00")})
), counted AS (
  SELECT id, source, emitted_at, landed_at, file_name, sum(first) AS n1, sum(second) AS n2 FROM sides GROUP BY ALL
), marked AS (
  SELECT *, landed_at > min(landed_at) OVER (PARTITION BY id, source, emitted_at, file_name) AS is_replay FROM counted
)
SELECT id, source, emitted_at, landed_at, file_name, change, rows,
       CASE WHEN change <> 'added' THEN TIMESTAMPTZ '2026-02-16 00:00:00+00' END AS ts_before,
       CASE WHEN change <> 'removed' THEN TIMESTAMPTZ '2026-04-12 00:00:00+00' END AS ts_after, is_replay
FROM (SELECT *, 'restamped' AS change, least(n1, n2) AS rows FROM marked
      UNION ALL SELECT *, 'added', n2 - least(n1, n2) FROM marked
      UNION ALL SELECT *, 'removed', n1 - least(n1, n2) FROM marked)
WHERE rows > 0
"""


def numbers_layer_changes(
    spark: SparkSession,
    tables_dir: str,
    first: datetime = HALF_WAY,
    second: datetime = ALL_LANDED,
    storage_base: str | None = None,
) -> DataFrame:
    """Refresh the default target in full at two instants and show what the second refresh changed.

    The second refresh replaces the target's tables, so the first silver is
    kept as a table of its own for the comparison.
    """
    target = default_target(read_targets(spark, tables_dir))
    feed, withdrawals = read_feed(spark, tables_dir), read_table(spark, tables_dir, "feed_withdrawals")
    kept = work_folder(spark, "numbers_changes")
    base = storage_base or f"{kept}/storage"
    silver = refresh_target(spark, feed_at(feed, withdrawals, first), target, base, first)[SILVER]
    materialize(silver, kept, "silver_before")
    silver = refresh_target(spark, feed_at(feed, withdrawals, second), target, base, second)[SILVER]
    return layer_changes(read_upstream(spark, kept, "silver_before"), silver)
