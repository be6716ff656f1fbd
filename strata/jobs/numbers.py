"""The stamped id job and the layered numbers refresh.

Bronze lands the number feed (or a generated id range as long as it) with a
load stamp; silver is stored bronze plus twice the id.  Each deployment
target keeps its layers under its own storage root, and a target's layers
can be published by name in its catalog schema or exported as files.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import utc_day
from strata.jobs.stamps import load_instant
from strata.operators import count_by, preview, scale_column, stamp_rows
from strata.plans import (
    Layer,
    Target,
    counted_layers,
    default_target,
    find_target,
    layer_path,
    load_targets,
    refresh_layers,
    run_side_by_side,
    silver_enrich,
    storage_location,
)
from strata.plans.layers import bronze_ingest
from strata.session import work_folder
from strata.sinks import check_identifier, export_tables, publish_tables
from strata.sources import read_table, sized_range

BRONZE = "bronze_numbers"
SILVER = "silver_numbers"
LAYER_NAMES = {"bronze": BRONZE, "silver": SILVER}
# Factor of the silver layer's derived id.
ID_FACTOR = 2

_STAMP_SQL = "TIMESTAMPTZ '2024-06-01 00:00:00+00'"


def number_layers(at: datetime | None) -> list[Layer]:
    """Bronze: the source plus load stamp ``ts``; silver: bronze plus ``double_id``."""
    at = load_instant(at)
    return [
        Layer(BRONZE, lambda src: stamp_rows(src, "ts", at)),
        Layer(SILVER, lambda bronze: scale_column(bronze, "id", ID_FACTOR, "double_id")),
    ]


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number feed: every landed source row, replays and repeats included."""
    return read_table(spark, tables_dir, "number_feed")


def read_targets(spark: SparkSession, tables_dir: str) -> list[Target]:
    """The deployment targets, as configuration values."""
    return load_targets(read_table(spark, tables_dir, "targets"))


def refresh_target(
    spark: SparkSession, source: DataFrame, target: Target, storage_base: str, at: datetime | None, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """Refresh the numbers layers of one target under its own storage root."""
    root = storage_location(storage_base, target.storage_root)
    return refresh_layers(spark, source, number_layers(at), root, fmt)


def refresh_and_count(
    spark: SparkSession, source: DataFrame, target: Target, storage_base: str, at: datetime | None, fmt: str = "parquet"
) -> dict[str, int]:
    """Refresh one target and return the rows of each stored table, counted while writing."""
    layers, counts = counted_layers(number_layers(at))
    refresh_layers(spark, source, layers, storage_location(storage_base, target.storage_root), fmt)
    return {name: seen.get["rows"] for name, seen in counts.items()}


STAMPED_IDS_SQL = f"""
SELECT CAST(unnest(range(0, (SELECT count(*) FROM number_feed))) AS BIGINT) AS id, {_STAMP_SQL} AS ts
"""


def stamped_id_job(
    spark: SparkSession, tables_dir: str, at: datetime | None = None, show: bool = True
) -> DataFrame:
    """Ids 0..N-1, N the number feed's row count, all with one stamp; stores nothing."""
    ids = stamp_rows(sized_range(spark, read_feed(spark, tables_dir)).toDF("id"), "ts", load_instant(at))
    if show:
        preview(ids).show()
    return ids


ID_RANGE_SQL = "SELECT CAST(unnest(range(0, (SELECT count(*) FROM number_feed))) AS BIGINT) AS id"


def id_range(spark: SparkSession, tables_dir: str, start: int = 0) -> DataFrame:
    """The half-open id range [start, start + N), N the number feed's row count."""
    return sized_range(spark, read_feed(spark, tables_dir), start)


FEED_ROWS_PER_SOURCE_SQL = "SELECT source, count(*) AS count FROM number_feed GROUP BY source"


def feed_rows_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed rows per sending system, repeats and replays included."""
    return count_by(read_feed(spark, tables_dir).select("source"), "source")


FEED_ROWS_PER_FILE_SQL = """
SELECT file_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM number_feed GROUP BY file_name
"""


def feed_rows_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per landed file and distinct non-NULL ids among them.

    Spark plans the distinct count as two aggregates, first on
    (file_name, id) and then on file_name, each partial before its shuffle.
    """
    return (
        read_feed(spark, tables_dir)
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("distinct_ids"))
    )


# A feed row counts as late when it lands more than this long after emission.
LATE_AFTER_SECONDS = 3600

FEED_LANDING_DELAY_SQL = """
SELECT source, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(emitted_at) > 3600000000) AS late_rows,
       max(epoch_us(landed_at) - epoch_us(emitted_at)) / 1e6 AS max_delay_seconds
FROM number_feed GROUP BY source
"""


def feed_landing_delay(spark: SparkSession, tables_dir: str, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per sending system: rows, rows landing late, and the longest delay.

    The delay is ``landed_at - emitted_at``; it tells how long a streaming
    bronze layer keyed on emission time must wait (its watermark) before
    closing a window.  A row without an emission time has no delay.
    """
    delay_us = F.unix_micros("landed_at") - F.unix_micros("emitted_at")
    feed = read_feed(spark, tables_dir).select("source", delay_us.alias("delay_us"))
    return feed.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay_us") > late_after_seconds * 1_000_000, True)).alias("late_rows"),
        (F.max("delay_us") / F.lit(1e6)).alias("max_delay_seconds"),
    )


FEED_REPLAYED_FILES_SQL = """
WITH per_row AS (
  SELECT file_name, count(*) AS copies FROM number_feed GROUP BY file_name, id, source, emitted_at
)
SELECT file_name, sum(copies) AS rows, count(*) AS distinct_rows, sum(copies) - count(*) AS repeated_rows
FROM per_row GROUP BY file_name HAVING sum(copies) > count(*)
"""


def feed_replayed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose rows landed more than once: replays and double deliveries.

    Rows are the same delivery when they agree on everything but
    ``landed_at``.  Per such file: the rows landed, the distinct rows among
    them, and how many landings repeated a row.  Aggregating per row first
    spreads every file over all partitions before the per-file count.
    """
    per_row = read_feed(spark, tables_dir).groupBy("file_name", "id", "source", "emitted_at").agg(
        F.count(F.lit(1)).alias("copies")
    )
    per_file = per_row.groupBy("file_name").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_file.where(F.col("rows") > F.col("distinct_rows")).withColumn(
        "repeated_rows", F.col("rows") - F.col("distinct_rows")
    )


RANGE_SILVER_SQL = f"""
SELECT id, {_STAMP_SQL} AS ts, id * 2 AS double_id
FROM (SELECT CAST(unnest(range(0, (SELECT count(*) FROM number_feed))) AS BIGINT) AS id)
"""


def numbers_range_refresh(
    spark: SparkSession,
    tables_dir: str,
    at: datetime | None = None,
    root: str | None = None,
    target: str | None = None,
    storage_base: str | None = None,
) -> DataFrame:
    """The refresh over a generated id range as long as the feed; returns stored silver.

    The layers go under ``root``, or under the storage root of deployment
    ``target`` when one is named, or else into a new work folder.
    """
    if root is None and target is not None:
        chosen = find_target(read_targets(spark, tables_dir), target)
        root = storage_location(storage_base or work_folder(spark, "numbers_storage"), chosen.storage_root)
    root = root or work_folder(spark, "numbers_range")
    ids = sized_range(spark, read_feed(spark, tables_dir)).toDF("id")
    return refresh_layers(spark, ids, number_layers(at), root)[SILVER]


FEED_SILVER_SQL = f"""
SELECT id, source, emitted_at, landed_at, file_name, {_STAMP_SQL} AS ts, id * 2 AS double_id FROM number_feed
"""
FEED_BRONZE_SQL = f"SELECT id, source, emitted_at, landed_at, file_name, {_STAMP_SQL} AS ts FROM number_feed"


def numbers_layer_refresh(
    spark: SparkSession,
    tables_dir: str,
    at: datetime | None = None,
    target: str | None = None,
    storage_base: str | None = None,
) -> DataFrame:
    """Refresh the number feed's layers for one target (default: the default one)."""
    targets = read_targets(spark, tables_dir)
    chosen = find_target(targets, target) if target else default_target(targets)
    base = storage_base or work_folder(spark, "numbers_storage")
    return refresh_target(spark, read_feed(spark, tables_dir), chosen, base, at)[SILVER]


UNIQUE = "silver_numbers_unique"


def unique_deliveries(silver: DataFrame) -> DataFrame:
    """One row per delivery: rows equal in all but ``landed_at`` collapse.

    A replayed file or a double delivery lands the same row again; here it
    counts once, with the first landing time and the number of landings.
    The aggregate runs partially before its shuffle, so a row landed many
    times sends one partial row per task.
    """
    return silver.groupBy("id", "source", "emitted_at", "file_name", "ts", "double_id").agg(
        F.min("landed_at").alias("first_landed_at"), F.count(F.lit(1)).alias("landings")
    ).select("id", "source", "emitted_at", "file_name", "first_landed_at", "landings", "ts", "double_id")


UNIQUE_SILVER_SQL = f"""
SELECT id, source, emitted_at, file_name, min(landed_at) AS first_landed_at, count(*) AS landings,
       {_STAMP_SQL} AS ts, id * 2 AS double_id
FROM number_feed GROUP BY id, source, emitted_at, file_name
"""


def numbers_silver_unique(
    spark: SparkSession,
    tables_dir: str,
    at: datetime | None = None,
    target: str | None = None,
    storage_base: str | None = None,
) -> DataFrame:
    """Refresh a target's layers plus a de-duplicated silver; return it as stored.

    Bronze and silver keep every landed row, as landed.  This third layer,
    built from stored silver, holds each delivery once, for readers that
    must not count replays twice.
    """
    targets = read_targets(spark, tables_dir)
    chosen = find_target(targets, target) if target else default_target(targets)
    base = storage_base or work_folder(spark, "numbers_unique")
    root = storage_location(base, chosen.storage_root)
    layers = number_layers(at) + [Layer(UNIQUE, unique_deliveries)]
    return refresh_layers(spark, read_feed(spark, tables_dir), layers, root)[UNIQUE]


GOLD = "gold_numbers"


def daily_activity(silver: DataFrame) -> DataFrame:
    """Rows and distinct ids per sending system and UTC day of emission.

    Replays and double deliveries raise ``rows`` but not ``records``.  The day
    does not depend on the session's time zone; rows without an emission time
    form a day NULL.
    """
    return silver.groupBy("source", utc_day("emitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("records"),
        F.max("landed_at").alias("last_landed_at"),
        F.max("ts").alias("ts"),
    )


DAILY_ACTIVITY_SQL = """
SELECT source, CAST(emitted_at AS DATE) AS day, count(*) AS rows, count(DISTINCT id) AS records,
       max(landed_at) AS last_landed_at, TIMESTAMPTZ '2024-06-01 00:00:00+00' AS ts
FROM number_feed GROUP BY 1, 2
"""


def numbers_gold_layer(
    spark: SparkSession,
    tables_dir: str,
    at: datetime | None = None,
    target: str | None = None,
    storage_base: str | None = None,
) -> DataFrame:
    """Refresh a target's layers plus daily activity per sending system; return it as stored."""
    targets = read_targets(spark, tables_dir)
    chosen = find_target(targets, target) if target else default_target(targets)
    root = storage_location(storage_base or work_folder(spark, "numbers_gold"), chosen.storage_root)
    layers = number_layers(at) + [Layer(GOLD, daily_activity)]
    return refresh_layers(spark, read_feed(spark, tables_dir), layers, root)[GOLD]


def numbers_bronze_layer(
    spark: SparkSession, tables_dir: str, at: datetime | None = None, root: str | None = None
) -> DataFrame:
    """The feed landed unchanged with one load stamp, stored as bronze_numbers."""
    root = root or work_folder(spark, "numbers_bronze")
    return bronze_ingest(read_feed(spark, tables_dir), root, BRONZE, "ts", load_instant(at))


def numbers_silver_layer(
    spark: SparkSession, tables_dir: str, at: datetime | None = None, root: str | None = None
) -> DataFrame:
    """Stored bronze plus twice the id, stored as silver_numbers."""
    root = root or work_folder(spark, "numbers_silver")
    bronze_ingest(read_feed(spark, tables_dir), root, BRONZE, "ts", load_instant(at))
    return silver_enrich(spark, root, BRONZE, SILVER, number_layers(at)[1].build)


def stored_layer_summary(spark: SparkSession, located: list[tuple[str, str, str]]) -> DataFrame:
    """Per (target, layer, path): stored rows and the single stamp found there.

    Each table is reduced to one row by its own aggregate before the union,
    so the result has one row per table whatever the table sizes.  A table
    holding more than one stamp fails the query.
    """
    parts = []
    for target, layer, path in located:
        table = spark.read.parquet(path)
        parts.append(
            table.agg(F.count(F.lit(1)).alias("rows"), F.min("ts").alias("lo"), F.max("ts").alias("hi")).select(
                F.lit(target).alias("target"), F.lit(layer).alias("layer"), "rows", "lo", "hi"
            )
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    single = F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(
        F.raise_error(F.concat(F.lit("more than one stamp in "), F.col("target"), F.lit("/"), F.col("layer")))
    )
    return union.select("target", "layer", "rows", single.alias("ts"))


TARGET_ISOLATION_SQL = """
SELECT target, layer, (SELECT count(*) FROM number_feed) AS rows,
       CASE target WHEN 'dev' THEN TIMESTAMPTZ '2024-06-03 00:00:00+00'
                   ELSE TIMESTAMPTZ '2024-06-02 00:00:00+00' END AS ts
FROM (VALUES ('dev', 'bronze'), ('dev', 'silver'), ('prod', 'bronze'), ('prod', 'silver')) v(target, layer)
"""


def numbers_target_isolation(spark: SparkSession, tables_dir: str, storage_base: str | None = None) -> DataFrame:
    """Refresh dev and prod, then dev again; report rows and stamp per stored table."""
    targets = read_targets(spark, tables_dir)
    base = storage_base or work_folder(spark, "numbers_targets")
    feed = read_feed(spark, tables_dir)
    dev, prod = find_target(targets, "dev"), find_target(targets, "prod")
    first = load_instant()
    # dev and prod share nothing, so their first refreshes run side by side;
    # dev's second refresh then replaces its first.
    run_side_by_side(
        {
            "dev": lambda: refresh_target(spark, feed, dev, base, first),
            "prod": lambda: refresh_target(spark, feed, prod, base, first + timedelta(days=1)),
        }
    )
    refresh_target(spark, feed, dev, base, first + timedelta(days=2))
    located = []
    for name in ("dev", "prod"):
        root = storage_location(base, find_target(targets, name).storage_root)
        for layer, table in LAYER_NAMES.items():
            located.append((name, layer, layer_path(root, table)))
    return stored_layer_summary(spark, located)


ALL_TARGETS_SQL = """
SELECT t.target, l.layer, t.storage_root || '/' || l.layer || '_numbers' AS storage_path,
       (SELECT count(*) FROM number_feed) AS rows
FROM targets t CROSS JOIN (VALUES ('bronze'), ('silver')) l(layer)
"""


def numbers_refresh_all_targets(
    spark: SparkSession,
    tables_dir: str,
    at: datetime | None = None,
    storage_base: str | None = None,
    max_parallel: int = 8,
) -> DataFrame:
    """Refresh every target's layers in its own storage; report rows per table.

    Targets are independent, so up to ``max_parallel`` of them refresh at
    once, each from its own driver thread (Spark schedules the concurrent
    jobs side by side); within a target the layers stay in order.  A failing
    layer stops that target's later layers; the other targets are still
    refreshed, and the job then raises: the one failure as it was, or
    several as :class:`~strata.plans.TasksFailedError` keyed by target.  Rows
    are counted while they are written.
    """
    at = load_instant(at)
    targets = read_targets(spark, tables_dir)
    base = storage_base or work_folder(spark, "numbers_all_targets")
    feed = read_feed(spark, tables_dir)
    rows = run_side_by_side(
        {t.target: (lambda t=t: refresh_and_count(spark, feed, t, base, at)) for t in targets}, max_parallel
    )
    report = [
        (t.target, layer, f"{t.storage_root.rstrip('/')}/{table}", rows[t.target][table])
        for t in targets
        for layer, table in LAYER_NAMES.items()
    ]
    return spark.createDataFrame(report, "target string, layer string, storage_path string, rows bigint")


def numbers_publish_schema(
    spark: SparkSession,
    tables_dir: str,
    at: datetime | None = None,
    target: str | None = None,
    storage_base: str | None = None,
) -> DataFrame:
    """Refresh a target and publish both layers in its schema; read silver by name.

    An invalid or missing schema name fails before anything is refreshed or
    published.
    """
    targets = read_targets(spark, tables_dir)
    chosen = find_target(targets, target) if target else default_target(targets)
    schema = check_identifier(chosen.schema_name, "schema")
    base = storage_base or work_folder(spark, "numbers_publish")
    refresh_target(spark, read_feed(spark, tables_dir), chosen, base, at)
    root = storage_location(base, chosen.storage_root)
    names = publish_tables(
        spark,
        {BRONZE: layer_path(root, BRONZE), SILVER: layer_path(root, SILVER)},
        schema,
        location=f"{base}/catalog/{schema}.db",
    )
    return spark.table(names[SILVER])


def numbers_publish_catalog(
    spark: SparkSession,
    tables_dir: str,
    at: datetime | None = None,
    target: str | None = None,
    storage_base: str | None = None,
) -> DataFrame:
    """Publish a target's layers into its catalog and schema; list what was published.

    A target without a catalog publishes into the session's current catalog.
    The catalog must be configured in the session
    (``spark.sql.catalog.<name>``).  Returns one row per published table:
    target, catalog, schema_name, table_name and the rows read by name.
    """
    targets = read_targets(spark, tables_dir)
    chosen = find_target(targets, target) if target else default_target(targets)
    schema = check_identifier(chosen.schema_name, "schema")
    catalog = check_identifier(chosen.catalog or spark.catalog.currentCatalog(), "catalog")
    base = storage_base or work_folder(spark, "numbers_catalog")
    refresh_target(spark, read_feed(spark, tables_dir), chosen, base, at)
    root = storage_location(base, chosen.storage_root)
    names = publish_tables(
        spark,
        {BRONZE: layer_path(root, BRONZE), SILVER: layer_path(root, SILVER)},
        schema,
        catalog=catalog,
        location=f"{base}/catalog/{catalog}/{schema}.db",
    )
    parts = [
        spark.table(full)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit(chosen.target).alias("target"),
            F.lit(catalog).alias("catalog"),
            F.lit(schema).alias("schema_name"),
            F.lit(name).alias("table_name"),
            "rows",
        )
        for name, full in names.items()
    ]
    return parts[0].unionByName(parts[1])


def table_export_download(
    spark: SparkSession,
    tables_dir: str,
    export_dir: str | None = None,
    at: datetime | None = None,
    fmt: str = "csv",
    storage_base: str | None = None,
) -> DataFrame:
    """Refresh the default target and extract its stored layers to files.

    Each layer is written as header-carrying CSV (or ``fmt``) part files
    under ``export_dir/<table>`` by :func:`strata.sinks.export_tables`; the
    files can then be copied anywhere for inspection.  Returns one row per
    exported table with its name, format, path and the rows written.
    """
    chosen = default_target(read_targets(spark, tables_dir))
    base = storage_base or work_folder(spark, "numbers_export")
    stored = refresh_target(spark, read_feed(spark, tables_dir), chosen, base, at)
    return export_tables(spark, stored, export_dir or f"{base}/export", fmt)
