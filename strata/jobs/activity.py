"""Activity of the sending systems over time, from the number feed."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import utc_day
from strata.jobs.numbers import read_feed
from strata.operators import joined_spans, within_spans
from strata.plans import materialize, read_upstream
from strata.session import work_folder
from strata.sources import read_table

#: Sizes of the sketches: errors of about 0.7 % in distinct ids and 0.4 % in ranks.
ID_SKETCH, DELAY_SKETCH = 14, 800


def daily_summaries(feed: DataFrame) -> DataFrame:
    """One small row per source and UTC day of emission, from which any range of days can be answered.

    It holds the number of rows, a sketch of the distinct ids and one of the
    landing delays in seconds.  Rows without an emission time are left out.
    """
    delay = (F.unix_micros("landed_at") - F.unix_micros("emitted_at")) / F.lit(1e6)
    timed = feed.where("emitted_at IS NOT NULL").select("source", utc_day("emitted_at").alias("day"), "id", delay.alias("delay"))
    return timed.groupBy("source", "day").agg(
        F.count("*").alias("rows"), F.hll_sketch_agg("id", ID_SKETCH).alias("ids"), F.kll_sketch_agg_double("delay", DELAY_SKETCH).alias("delays")
    )


def rolling_activity(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Activity over the ``days`` days that end with each source's active days.

    Returns ``source, day, rows, records`` (distinct ids, estimated) and
    ``delay_p50, delay_p95`` (estimated), from stored summaries alone.
    """
    active = summaries.select(F.col("source").alias("_source"), F.col("day").alias("_day"))
    reached = summaries.withColumn("until", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    counted = reached.join(active, F.col("source").eqNullSafe(F.col("_source")) & (F.col("until") == F.col("_day")))
    merged = counted.groupBy("source", F.col("until").alias("day")).agg(
        F.sum("rows").alias("rows"), F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("records"), F.kll_merge_agg_double("delays").alias("delays")
    )
    quantile = lambda share: F.kll_sketch_get_quantile_double("delays", F.lit(share))
    return merged.select("source", "day", "rows", "records", quantile(0.5).alias("delay_p50"), quantile(0.95).alias("delay_p95"))


def numbers_rolling_activity(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store a summary per source and day, and answer rolling 28-day activity and landing delays from them."""
    root = root or work_folder(spark, "numbers_summaries")
    materialize(daily_summaries(read_feed(spark, tables_dir)), root, "daily_summaries")
    return rolling_activity(read_upstream(spark, root, "daily_summaries"))


FIRST_REFRESH = datetime(2026, 1, 5, tzinfo=timezone.utc)
LAST_REFRESH = datetime(2026, 4, 12, tzinfo=timezone.utc)

SERVED_WITHDRAWALS_SQL = """
WITH refreshes AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-01-05 00:00:00+00', TIMESTAMPTZ '2026-04-12 00:00:00+00', INTERVAL 1 HOUR)) AS refreshed_at
), spans AS (
  SELECT f.id, f.file_name, f.landed_at, (SELECT min(withdrawn_at) FROM feed_withdrawals w WHERE w.file_name = f.file_name AND w.withdrawn_at >= f.landed_at) AS until
  FROM number_feed f
)
SELECT refreshed_at, count(landed_at) AS rows, count(until) AS withdrawn_rows,
       count(DISTINCT CASE WHEN until IS NOT NULL THEN id END) AS withdrawn_ids,
       count(DISTINCT CASE WHEN until IS NOT NULL THEN file_name END) AS withdrawn_files
FROM refreshes LEFT JOIN spans ON landed_at <= refreshed_at AND (until IS NULL OR until > refreshed_at) GROUP BY 1
"""


def served_withdrawals(
    feed: DataFrame, withdrawals: DataFrame, first: datetime = FIRST_REFRESH, last: datetime = LAST_REFRESH
) -> DataFrame:
    """For each hourly refresh, the rows it served and how many of them were taken back later.

    A row is served from the first refresh after its landing until the first one
    after the next notice for its file.  Every such span adds one where it begins and
    takes one away where it ends; running sums over the refreshes give all counts,
    without comparing rows with refreshes.  Ids and files count once per refresh.
    """
    spark, hour = feed.sparkSession, 3_600_000_000
    start = int(first.timestamp()) * 1_000_000
    count = (last - first) // timedelta(hours=1) + 1
    refresh = lambda at: F.least(F.greatest(F.ceil((F.unix_micros(at) - start) / hour), F.lit(0)), F.lit(count))
    notices = withdrawals.groupBy(F.col("file_name").alias("_file")).agg(F.collect_set("withdrawn_at").alias("notices"))
    taken_back = F.array_min(F.filter("notices", lambda notice: notice >= F.col("landed_at")))
    spans = (
        feed.join(notices, F.col("file_name") == F.col("_file"), "left").withColumn("taken_back", taken_back)
        .select("id", "file_name", refresh("landed_at").alias("first"), F.when(F.col("taken_back").isNotNull(), refresh("taken_back")).alias("until"))
    )
    withdrawn = spans.where("first < until")
    parts = {
        "rows": spans.withColumn("until", F.coalesce("until", F.lit(count))).where("first < until"),
        "withdrawn_rows": withdrawn,
        "withdrawn_ids": joined_spans(withdrawn, "id"),
        "withdrawn_files": joined_spans(withdrawn, "file_name"),
    }
    steps = None
    for name, found in parts.items():
        ends = F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("step")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("step")))
        part = found.select(F.inline(ends)).groupBy("at").agg(F.sum("step").alias("step")).select("at", F.lit(name).alias("count_of"), "step")
        steps = part if steps is None else steps.unionAll(part)
    changes = steps.groupBy("at").pivot("count_of", list(parts)).agg(F.sum("step"))
    # One row for each refresh, whatever the size of the feed.
    until_now = Window.orderBy("refresh").rowsBetween(Window.unboundedPreceding, 0)
    refreshes = spark.range(count).select(F.col("id").alias("refresh")).join(changes, F.col("refresh") == F.col("at"), "left")
    totals = [F.coalesce(F.sum(name).over(until_now), F.lit(0)).alias(name) for name in parts]
    return refreshes.select(F.timestamp_micros(F.lit(start) + F.col("refresh") * hour).alias("refreshed_at"), *totals)


def numbers_served_withdrawals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hourly refresh of the feed's span, the rows it served and those that were later taken back."""
    return served_withdrawals(read_feed(spark, tables_dir), read_table(spark, tables_dir, "feed_withdrawals"))


ROWS_TO_RECHECK_SQL = """
WITH spans AS (
  SELECT DISTINCT source, landed_at - INTERVAL 2 HOUR AS first, landed_at + INTERVAL 2 HOUR AS until
  FROM number_feed f
  WHERE source IS NOT NULL AND EXISTS (FROM feed_withdrawals w WHERE w.file_name = f.file_name AND w.withdrawn_at >= f.landed_at)
), marked AS (
  SELECT *, coalesce(first > max(until) OVER (PARTITION BY source ORDER BY first ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS apart
  FROM spans
), numbered AS (
  SELECT *, sum(apart::INT) OVER (PARTITION BY source ORDER BY first ROWS UNBOUNDED PRECEDING) AS period FROM marked
), periods AS (
  SELECT source, min(first) AS suspect_from, max(until) AS suspect_until FROM numbered GROUP BY source, period
)
SELECT f.id, f.source, f.file_name, f.landed_at, p.suspect_from, p.suspect_until
FROM number_feed f JOIN periods p ON f.source = p.source AND f.landed_at >= p.suspect_from AND f.landed_at < p.suspect_until
"""


def rows_to_recheck(feed: DataFrame, withdrawals: DataFrame, around: timedelta = timedelta(hours=2)) -> DataFrame:
    """Feed rows that landed shortly before or after a file that their source took back later.

    A suspect period reaches from ``around`` before such a file's landing to as long
    after it; periods of one source that overlap or touch are one.  Returns ``id,
    source, file_name, landed_at, suspect_from, suspect_until``, with a row at most
    once.
    """
    notices = withdrawals.groupBy(F.col("file_name").alias("_file")).agg(F.max("withdrawn_at").alias("withdrawn_at"))
    taken_back = (F.col("file_name") == F.col("_file")) & (F.col("withdrawn_at") >= F.col("landed_at"))
    landings = feed.join(notices, taken_back, "left_semi").select("source", F.unix_micros("landed_at").alias("at")).distinct()
    reach = around // timedelta(microseconds=1)
    spans = landings.select("source", F.timestamp_micros(F.col("at") - reach).alias("first"), F.timestamp_micros(F.col("at") + reach).alias("until"))
    found = within_spans(feed.select("id", "source", "file_name", "landed_at"), joined_spans(spans, "source"), "source", "landed_at")
    return found.withColumnsRenamed({"first": "suspect_from", "until": "suspect_until"})


def numbers_rows_to_recheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows to check again, because their source sent a file around the same time that it later withdrew."""
    return rows_to_recheck(read_feed(spark, tables_dir), read_table(spark, tables_dir, "feed_withdrawals"))


ACTIVITY_STREAM_SQL = """
WITH feed AS (
  SELECT *, CAST(emitted_at AS DATE) AS day, coalesce(landed_at >= date_trunc('day', emitted_at) + INTERVAL 48 HOUR, false) AS late FROM number_feed
)
SELECT source, day, count(*) FILTER (WHERE NOT late) AS rows, count(DISTINCT id) FILTER (WHERE NOT late) AS records,
       max(landed_at) FILTER (WHERE NOT late) AS last_landed_at, count(*) FILTER (WHERE late) AS late_rows
FROM feed GROUP BY source, day
"""
