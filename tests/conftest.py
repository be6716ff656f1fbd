"""Shared fixtures: one local Spark session and the folder of test tables.

The table folder comes from the TEST_DATA_DIR environment variable, which
names the folder holding sf0.001, sf0.01 and sf0.1 (and the small ``odd``
copy with NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import time

import duckdb
import pytest
from pyspark.sql import SparkSession

# Spark returns timestamps in the Python process's local zone; pin it to UTC
# so that collected instants compare as written.
os.environ["TZ"] = "UTC"
# Loads are stamped with one fixed instant, 2024-06-01 00:00 UTC.
os.environ["SOURCE_DATE_EPOCH"] = "1717200000"
time.tzset()

TABLES = [
    "region", "nation", "customer", "supplier", "part", "orders", "lineitem", "events",
    "people", "people_lines", "people_deliveries", "number_feed", "feed_withdrawals", "targets",
]


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(data_root) -> str:
    odd = data_root / "odd"
    if not odd.exists():
        odd = data_root.parent / "odd"
    if not odd.exists():
        pytest.skip("no odd table folder next to the scale folders")
    return str(odd)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("strata-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Use the session's shared checkpoint folder when one is configured;
    # otherwise give this test session its own.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-tests-"))
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def no_table_fallback(monkeypatch):
    monkeypatch.delenv("STRATA_TABLE_FALLBACK", raising=False)


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con
