"""The same operators applied to the shared sales and events tables.

Each job is one operator, or one storage step, on a real table: labels and
flags against a threshold, derived and scaled columns, load stamps, grouped
counts, stored layers, overwrites and previews.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.stamps import load_instant
from strata.operators import bucket_counts, count_by, preview, rename_columns, scale_column, sessions, stamp_rows
from strata.plans import Layer, layer_path, materialize, read_upstream, refresh_layers, run_side_by_side
from strata.plans.layers import bronze_ingest, silver_enrich
from strata.session import work_folder
from strata.sinks import clustered_overwrite, parquet_overwrite, publish_tables, table_overwrite
from strata.sources import parquet_scan, read_table, table_path, table_scan
from strata.functions import below_threshold, threshold_label

# Threshold and labels of the size and quantity bands.
BAND_THRESHOLD = 30
SMALL = "small"
LARGE = "large"
_STAMP_SQL = "TIMESTAMPTZ '2024-06-01 00:00:00+00'"

LINEITEM_QUANTITY_BANDS_SQL = """
SELECT CASE WHEN l_quantity < 30 THEN 'small' ELSE 'large' END AS band, count(*) AS count FROM lineitem GROUP BY 1
"""


def lineitem_quantity_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line items per quantity band: small below 30, large otherwise (NULL and NaN too).

    Reads only ``l_quantity``; one shuffle of at most two partial counts per task.
    """
    return bucket_counts(read_table(spark, tables_dir, "lineitem"), "l_quantity", BAND_THRESHOLD, SMALL, LARGE)


PART_SIZE_BANDS_SQL = "SELECT p_partkey, CASE WHEN p_size < 30 THEN 'small' ELSE 'large' END AS band FROM part"


def part_size_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every part with its size band."""
    part = read_table(spark, tables_dir, "part")
    return part.select("p_partkey", threshold_label("p_size", BAND_THRESHOLD, SMALL, LARGE).alias("band"))


PART_SMALL_FLAGS_SQL = "SELECT p_partkey, p_size < 30 AS is_small FROM part"


def part_small_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every part with ``is_small = p_size < 30``."""
    part = read_table(spark, tables_dir, "part")
    return part.select("p_partkey", below_threshold("p_size", BAND_THRESHOLD).alias("is_small"))


PART_PAIR_SIZE_SQL = "SELECT *, CAST(p_size * 2 AS INTEGER) AS pair_size FROM part"


def part_pair_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every part plus ``pair_size = 2 * p_size`` as INT (overflow fails)."""
    return scale_column(read_table(spark, tables_dir, "part"), "p_size", 2, "pair_size")


EVENTS_ID_DOUBLED_SQL = "SELECT event_id, event_id * 2 AS double_id FROM events"


def events_id_doubled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event's id and twice it as BIGINT (overflow fails)."""
    return scale_column(read_table(spark, tables_dir, "events").select("event_id"), "event_id", 2, "double_id")


EVENTS_TYPE_COUNTS_SQL = "SELECT event_type, count(*) AS count FROM events GROUP BY event_type"


def events_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per event type."""
    return count_by(read_table(spark, tables_dir, "events").select("event_type"), "event_type")


ORDERS_LOAD_STAMP_SQL = f"SELECT o_orderkey, {_STAMP_SQL} AS loaded_at FROM orders"


def orders_load_stamp(spark: SparkSession, tables_dir: str, at: datetime | None = None) -> DataFrame:
    """Every order key with one load instant."""
    return stamp_rows(read_table(spark, tables_dir, "orders").select("o_orderkey"), "loaded_at", load_instant(at))


EVENTS_BRONZE_SQL = f"SELECT *, {_STAMP_SQL} AS loaded_at FROM events"


def events_bronze_landing(
    spark: SparkSession, tables_dir: str, at: datetime | None = None, root: str | None = None
) -> DataFrame:
    """Events landed as bronze with a ``loaded_at`` stamp; their own ``ts`` is kept."""
    root = root or work_folder(spark, "events_bronze")
    return bronze_ingest(read_table(spark, tables_dir, "events"), root, "bronze_events", "loaded_at", load_instant(at))


EVENTS_SILVER_SQL = f"SELECT *, {_STAMP_SQL} AS loaded_at, event_id * 2 AS double_id FROM events"


def events_silver_enrich(
    spark: SparkSession, tables_dir: str, at: datetime | None = None, root: str | None = None
) -> DataFrame:
    """Stored bronze events plus ``double_id``, stored as silver."""
    root = root or work_folder(spark, "events_silver")
    bronze_ingest(read_table(spark, tables_dir, "events"), root, "bronze_events", "loaded_at", load_instant(at))
    return silver_enrich(
        spark, root, "bronze_events", "silver_events", lambda b: scale_column(b, "event_id", 2, "double_id")
    )


def orders_layers(at: datetime | None) -> list[Layer]:
    return [
        Layer("bronze_orders", lambda src: stamp_rows(src, "loaded_at", at)),
        Layer("silver_orders", lambda b: scale_column(b, "o_orderkey", 2, "double_id")),
    ]


ORDERS_SILVER_SQL = f"SELECT *, {_STAMP_SQL} AS loaded_at, o_orderkey * 2 AS double_id FROM orders"
# Stamp of the earlier refresh that the second one replaces.
EARLIER_STAMP = datetime(2024, 5, 1, tzinfo=timezone.utc)


def orders_layer_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Refresh order layers twice under one root; the second replaces the first."""
    root = root or work_folder(spark, "orders_layers")
    orders = read_table(spark, tables_dir, "orders")
    refresh_layers(spark, orders, orders_layers(EARLIER_STAMP), root)
    return refresh_layers(spark, orders, orders_layers(load_instant()), root)["silver_orders"]


ORDERS_COLUMN_SCAN_SQL = "SELECT o_orderkey, o_orderstatus, o_totalprice FROM orders"


def orders_column_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three stored columns of orders; the scan reads no others."""
    return parquet_scan(spark, table_path(tables_dir, "orders"), ["o_orderkey", "o_orderstatus", "o_totalprice"])


PART_SMALL_OVERWRITE_SQL = "SELECT * FROM part WHERE p_size < 30"


def part_small_overwrite(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store all parts, overwrite the folder with the small ones, read it back."""
    path = path or f"{work_folder(spark, 'part_overwrite')}/part"
    part = read_table(spark, tables_dir, "part")
    parquet_overwrite(part, path)
    parquet_overwrite(part.where(F.col("p_size") < BAND_THRESHOLD), path)
    return parquet_scan(spark, path)


CUSTOMER_TABLE_OVERWRITE_SQL = "SELECT * FROM customer WHERE c_nationkey < 10"


def customer_table_overwrite(
    spark: SparkSession,
    tables_dir: str,
    fmt: str = "delta",
    fallback: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Store customers as a table, replace them with nations below 10, read back."""
    path = path or f"{work_folder(spark, 'customer_table')}/customer"
    customer = read_table(spark, tables_dir, "customer")
    used = table_overwrite(customer, path, fmt, fallback)
    table_overwrite(customer.where(F.col("c_nationkey") < 10), path, used)
    return table_scan(spark, path, used)


SUPPLIER_TABLE_SCAN_SQL = "SELECT * FROM supplier"


def supplier_table_scan(
    spark: SparkSession,
    tables_dir: str,
    fmt: str = "delta",
    fallback: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Store suppliers as a table and read its latest state in the format used."""
    path = path or f"{work_folder(spark, 'supplier_table')}/supplier"
    used = table_overwrite(read_table(spark, tables_dir, "supplier"), path, fmt, fallback)
    return table_scan(spark, path, used)


CUSTOMER_UPSTREAM_SQL = "SELECT * FROM customer"


def customer_upstream_read(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store customer and supplier under one root; read customer back by name."""
    root = root or work_folder(spark, "upstream")
    run_side_by_side(
        {
            name: (lambda n=name: materialize(read_table(spark, tables_dir, n), root, n))
            for name in ("customer", "supplier")
        }
    )
    return read_upstream(spark, root, "customer")


ORDERS_STATUS_COUNTS_SQL = "SELECT o_orderstatus, count(*) AS count FROM orders GROUP BY o_orderstatus"


def orders_status_counts_stored(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Orders per status, stored as a named table and read back."""
    root = root or work_folder(spark, "order_counts")
    counts = count_by(read_table(spark, tables_dir, "orders").select("o_orderstatus"), "o_orderstatus")
    materialize(counts, root, "orders_status_counts")
    return read_upstream(spark, root, "orders_status_counts")


PART_PREVIEW_SQL = "SELECT * FROM part ORDER BY p_partkey LIMIT 20"


def part_preview_by_key(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` parts with the smallest keys."""
    return preview(read_table(spark, tables_dir, "part"), n, ["p_partkey"])


NATION_RENAMED_SQL = "SELECT n_nationkey AS id, n_name AS name, n_regionkey AS region_id FROM nation"


def nation_renamed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nation with its columns renamed by position."""
    return rename_columns(read_table(spark, tables_dir, "nation"), ["id", "name", "region_id"])


EVENTS_PUBLISHED_SQL = "SELECT event_id, event_type, event_id * 2 AS double_id FROM events"


def events_published_enriched(
    spark: SparkSession, tables_dir: str, schema: str | None = None, root: str | None = None
) -> DataFrame:
    """Publish enriched events in a schema; read them back by qualified name."""
    root = root or work_folder(spark, "events_published")
    schema = schema or f"strata_events_{uuid.uuid4().hex[:12]}"
    enriched = scale_column(read_table(spark, tables_dir, "events"), "event_id", 2, "double_id")
    path = materialize(enriched, root, "events_enriched")
    names = publish_tables(spark, {"events_enriched": path}, schema, location=f"{root}/catalog/{schema}.db")
    return spark.table(names["events_enriched"]).select("event_id", "event_type", "double_id")


EVENTS_USER_SESSIONS_SQL = """
WITH marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 8 HOUR, true) AS begins
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events, count(DISTINCT event_type) AS event_types
FROM numbered GROUP BY user_id, session
"""


def events_user_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 8 * 3600) -> DataFrame:
    """Each user's events in sessions that a pause of more than ``gap_seconds`` separates."""
    found = sessions(read_table(spark, tables_dir, "events"), "user_id", "ts", "event_type", gap_seconds)
    return found.withColumnRenamed("kinds", "event_types")


def orders_clustered_layer(spark: SparkSession, tables_dir: str, files: int = 64, root: str | None = None) -> DataFrame:
    """Store orders so that a lookup by customer or by date reads few files; return them with their ``file``."""
    path = layer_path(root or work_folder(spark, "orders_clustered"), "orders_clustered")
    clustered_overwrite(read_table(spark, tables_dir, "orders"), path, "o_custkey", "o_orderdate", files, "o_orderkey")
    stored = parquet_scan(spark, path)
    return stored.select(*stored.columns, F.col("_metadata.file_name").alias("file"))
