"""Number layers that readers can rely on while refreshes fail or are checked.

The layers find their upstream tables by name, and a refresh can be audited before
anyone sees it.  Both keep every table in complete versions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.numbers import BRONZE, GOLD, ID_FACTOR, SILVER, read_feed
from strata.jobs.stamps import load_instant
from strata.operators import scale_column, stamp_rows
from strata.plans import NamedLayer
from strata.session import work_folder
from strata.sinks import commit_versions, read_version, write_version

FILES = "silver_files"
#: Rows that landed this long after their file's first one are not in the gold layer.
PROMPT_MICROSECONDS = 3_600_000_000


def files_layer(bronze: DataFrame) -> DataFrame:
    """Each feed file with its first landing and the load stamp."""
    return bronze.groupBy("file_name").agg(F.min("landed_at").alias("first_landed_at"), F.max("ts").alias("ts"))


def prompt_rows(silver: DataFrame, files: DataFrame) -> DataFrame:
    """Silver rows that landed less than an hour after their file did first; replays fall out."""
    first = files.select(F.col("file_name").alias("_file"), "first_landed_at")
    joined = silver.join(first, F.col("file_name") == F.col("_file"))
    delay = F.unix_micros("landed_at") - F.unix_micros("first_landed_at")
    return joined.where(delay < PROMPT_MICROSECONDS).select(silver.columns)


def number_graph(feed: DataFrame, at: datetime | None = None) -> list[NamedLayer]:
    """Bronze, two silver layers built from it, and gold from both."""
    at = load_instant(at)
    return [
        NamedLayer(GOLD, prompt_rows, (SILVER, FILES)),
        NamedLayer(FILES, files_layer, (BRONZE,)),
        NamedLayer(SILVER, lambda bronze: scale_column(bronze, "id", ID_FACTOR, "double_id"), (BRONZE,)),
        NamedLayer(BRONZE, lambda: stamp_rows(feed, "ts", at)),
    ]


#: Share of rows that may fail a rule: at most one in this many.
ONE_IN = 100


def audit_rows(df: DataFrame, columns: Sequence[str], rules: Mapping[str, Column]) -> DataFrame:
    """How many rows fail each rule: ``rule, rows, failed, passed``; an empty table passes.

    Rows equal in ``columns`` are judged together: a rule says how many of their
    ``copies`` fail.  A rule passes if at most one row in ``ONE_IN`` fails it.
    """
    kinds = df.groupBy(*columns).agg(F.count("*").alias("copies"))
    none = F.lit(0).cast("long")
    totals = kinds.agg(
        F.coalesce(F.sum("copies"), none).alias("rows"),
        *(F.coalesce(F.sum(failed.cast("long")), none).alias(f"_{rule}") for rule, failed in rules.items()),
    )
    pairs = F.array(*(F.struct(F.lit(rule).alias("rule"), F.col(f"_{rule}").alias("failed")) for rule in rules))
    found = totals.select("rows", F.inline(pairs))
    return found.select("rule", "rows", "failed", (F.col("failed") * ONE_IN <= F.col("rows")).alias("passed"))


def feed_rules() -> dict[str, Column]:
    """What silver must hold to be published."""
    copies = F.col("copies")
    in_order = F.coalesce(F.col("emitted_at") <= F.col("landed_at"), F.lit(False))
    return {
        "id_filled": F.when(F.col("id").isNull(), copies).otherwise(0),
        "emitted_first": F.when(in_order, 0).otherwise(copies),
        "delivered_once": copies - 1,
    }


AUDITED_REFRESH_SQL = """
WITH kinds AS (SELECT id, emitted_at, landed_at, count(*) AS copies FROM number_feed GROUP BY id, source, emitted_at, landed_at, file_name),
failures AS (
  SELECT 'id_filled' AS rule, sum(copies) FILTER (WHERE id IS NULL) AS failed FROM kinds
  UNION ALL SELECT 'emitted_first', sum(copies) FILTER (WHERE emitted_at IS NULL OR emitted_at > landed_at) FROM kinds
  UNION ALL SELECT 'delivered_once', sum(copies - 1) FROM kinds
), judged AS (
  SELECT rule, (SELECT count(*) FROM number_feed) AS rows, CAST(coalesce(failed, 0) AS BIGINT) AS failed FROM failures
)
SELECT *, failed * 100 <= rows AS passed, (SELECT bool_and(failed * 100 <= rows) FROM judged) AS published FROM judged
"""


def refresh_audited(
    spark: SparkSession, feed: DataFrame, root: str, at: datetime | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Build bronze and silver out of readers' sight and publish both at once if silver passes every rule.

    Otherwise readers keep the earlier version of both.  Returns the audit, with
    ``published`` on every row.
    """
    bronze = write_version(stamp_rows(feed, "ts", load_instant(at)), root, BRONZE, fmt)
    built = scale_column(read_version(spark, root, bronze), "id", ID_FACTOR, "double_id")
    silver = write_version(built, root, SILVER, fmt)
    audit = audit_rows(read_version(spark, root, silver), feed.columns, feed_rules()).collect()
    published = all(row.passed for row in audit)
    if published:
        commit_versions(spark, root, {BRONZE: bronze, SILVER: silver})
    columns = "rule string, rows long, failed long, passed boolean, published boolean"
    return spark.createDataFrame([(*row, published) for row in audit], columns)


def numbers_audited_refresh(
    spark: SparkSession, tables_dir: str, at: datetime | None = None, root: str | None = None
) -> DataFrame:
    """Refresh the number layers and publish them only if silver passes its audit; return the audit."""
    return refresh_audited(spark, read_feed(spark, tables_dir), root or work_folder(spark, "numbers_audited"), at)
