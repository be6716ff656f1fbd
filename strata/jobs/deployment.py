"""The deployed bundle: the stamped id job, then the layered refresh of one target."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.numbers import BRONZE, SILVER, read_feed, read_targets, refresh_and_count, stamped_id_job
from strata.jobs.stamps import load_instant
from strata.plans import default_target, find_target, storage_location, stored_format
from strata.session import work_folder

log = logging.getLogger(__name__)


def run_deployment(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    at: datetime | None = None,
    storage_base: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Run the bundle for one target (default: the default one) and report each step.

    One row per step: where its table is stored (NULL for the id job, which
    stores nothing), its rows and the run's stamp.  An unknown target fails
    before anything is written, and the first failing step stops the run.
    """
    targets = read_targets(spark, tables_dir)
    chosen = find_target(targets, target) if target is not None else default_target(targets)
    at = load_instant(at)
    base = storage_base or work_folder(spark, "deployment")
    steps = [("notebook_job", None, stamped_id_job(spark, tables_dir, at).count(), at)]
    rows = refresh_and_count(spark, read_feed(spark, tables_dir), chosen, base, at, fmt)
    used = stored_format(spark, storage_location(base, chosen.storage_root), SILVER, fmt)
    log.info("stored the layers of %r as %r", chosen.target, used)
    steps += [(name, f"{chosen.storage_root.rstrip('/')}/{name}", rows[name], at) for name in (BRONZE, SILVER)]
    return spark.createDataFrame(steps, "step string, storage_path string, rows bigint, ts timestamp")


PRODUCTION_RUN_SQL = """
WITH feed AS (SELECT count(*) AS rows FROM number_feed)
SELECT step, CASE WHEN step <> 'notebook_job' THEN storage_root || '/' || step END AS storage_path, rows,
       TIMESTAMPTZ '2024-06-01 00:00:00+00' AS ts
FROM feed, targets, (VALUES ('notebook_job'), ('bronze_numbers'), ('silver_numbers')) s(step)
WHERE target = 'prod'
"""


def production_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run of the production target, into a new work folder."""
    return run_deployment(spark, tables_dir, "prod")
