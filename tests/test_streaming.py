"""Streaming layers over landing files that the tests write themselves."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from strata.jobs.people_text import PEOPLE_INT_FIELDS, PEOPLE_LINE_HEADER
from strata.operators import scale_column, stamp_rows
from strata.plans import layer_path
from strata.sinks import current_versions
from strata.streaming import (
    bronze_stream,
    checked_lines_stream,
    landed_stream,
    latest_rows_stream,
    read_checked_lines,
    read_latest,
    run_until_caught_up,
    silver_stream,
)
from strata.streaming.layers import checkpoint_path

FEED_SCHEMA = "id bigint, source string"


def _land(spark, rows, landing):
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _run(spark, landing, root, schema):
    bronze_schema = stamp_rows(spark.createDataFrame([], schema), "ts").schema
    run_until_caught_up(bronze_stream(spark, landing, schema, root, "bronze", max_files_per_trigger=1))
    run_until_caught_up(
        silver_stream(spark, root, "bronze", bronze_schema, "silver", lambda b: scale_column(b, "id", 2, "double_id"),
                      max_files_per_trigger=1)
    )


def test_stream_restart_takes_every_row_once(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/root"
    # Made-up feed rows: a NULL id and an exact repeat across files.
    batches = [[(1, "a"), (2, "a")], [(None, "b"), (1, "a")], [(3, "c")], [(4, "a"), (4, "a")]]
    schema = spark.createDataFrame([], FEED_SCHEMA).schema
    start = datetime.now(timezone.utc)
    for rows in batches[:2]:
        _land(spark, rows, landing)
    _run(spark, landing, root, schema)
    for rows in batches[2:]:
        _land(spark, rows, landing)
    _run(spark, landing, root, schema)
    end = datetime.now(timezone.utc)

    silver = spark.read.parquet(layer_path(root, "silver"))
    bronze = spark.read.parquet(layer_path(root, "bronze"))
    want = [(r[0], r[1], None if r[0] is None else 2 * r[0]) for rows in batches for r in rows]
    got = [(r.id, r.source, r.double_id) for r in silver.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert bronze.count() == silver.count() == sum(map(len, batches))

    stamps = [r.ts for r in bronze.select("ts").distinct().collect()]
    assert len(stamps) >= 2
    for ts in stamps:
        assert start.replace(tzinfo=None) <= ts <= end.replace(tzinfo=None)
    # Silver carries bronze's stamp: every (id, source, ts) of silver is in bronze.
    joined = silver.select("id", "source", "ts").exceptAll(bronze.select("id", "source", "ts"))
    assert joined.count() == 0


def test_people_lines_stream_matches_batch_rules(spark, scratch):
    landing = f"{scratch}/landing"
    path, ckpt = f"{scratch}/checked", checkpoint_path(scratch, "checked")
    schema = "file_name string, line_no bigint, name string, age string, role string"
    # Made-up landed lines: a header, dirty ages and a file delivered twice.
    first = [
        ("f1.csv", 1, "name", "age", "role"),
        ("f1.csv", 2, "Ann", " 28", "Clerk"),
        ("f1.csv", 3, "Bo", "28.0", "Clerk"),
        ("f1.csv", 4, "Cy", None, "Nurse"),
    ]
    second = [("f2.csv", 1, "name", "age", "role"), ("f2.csv", 2, "Di", "+31", None)]
    for rows in (first, second, first):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
    lines_schema = spark.createDataFrame([], schema).schema
    query = checked_lines_stream(
        spark, landing, lines_schema, path, ckpt, PEOPLE_INT_FIELDS, PEOPLE_LINE_HEADER, max_files_per_trigger=1,
    )
    run_until_caught_up(query)
    load, rejects = read_checked_lines(spark, path, lines_schema, PEOPLE_INT_FIELDS)
    assert sorted(map(tuple, load.collect()), key=repr) == sorted(
        [("f1.csv", 2, "Ann", 28, "Clerk"), ("f1.csv", 4, "Cy", None, "Nurse"), ("f2.csv", 2, "Di", 31, None)], key=repr
    )
    assert [tuple(r) for r in rejects.collect()] == [("f1.csv", 3, "Bo", "28.0", "Clerk")]
    assert load.schema["age"].dataType.simpleString() == "int"
    # A restart with the same checkpoint takes nothing twice.
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(landing)
    run_until_caught_up(
        checked_lines_stream(
            spark, landing, lines_schema, path, ckpt, PEOPLE_INT_FIELDS, PEOPLE_LINE_HEADER
        )
    )
    load, rejects = read_checked_lines(spark, path, lines_schema, PEOPLE_INT_FIELDS)
    assert load.count() == 3 and rejects.count() == 1
    assert load.where(F.col("name") == "Ann").count() == 1


def test_bronze_stream_on_a_schedule(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/root"
    schema = spark.createDataFrame([], FEED_SCHEMA).schema
    _land(spark, [(1, "a"), (2, "b")], landing)
    query = bronze_stream(spark, landing, schema, root, "bronze", processing_time="1 second")
    try:
        query.processAllAvailable()
        _land(spark, [(3, "c")], landing)
        query.processAllAvailable()
    finally:
        query.stop()
    stored = spark.read.parquet(layer_path(root, "bronze"))
    assert sorted(r.id for r in stored.collect()) == [1, 2, 3]
    assert stored.where(F.col("ts").isNull()).count() == 0


def test_stream_restarts_after_a_failed_batch(spark, scratch):
    import os

    import pandas as pd

    from strata.streaming import landed_stream, stream_layer

    landing, path, ckpt = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/checkpoint"
    marker = f"{scratch}/failed-once"
    _land(spark, [(i, "a") for i in range(50)], landing)
    _land(spark, [(i, "b") for i in range(50, 80)], landing)

    @F.pandas_udf("bigint")
    def fail_once(ids: pd.Series) -> pd.Series:
        if not os.path.exists(marker):
            open(marker, "w").close()
            raise RuntimeError("made-up failure of a micro-batch")
        return ids

    schema = spark.createDataFrame([], FEED_SCHEMA).schema

    def start():
        rows = landed_stream(spark, landing, schema).withColumn("id", fail_once("id"))
        return stream_layer(stamp_rows(rows, "ts"), path, ckpt)

    with pytest.raises(Exception):
        run_until_caught_up(start())
    run_until_caught_up(start())
    stored = spark.read.parquet(path)
    assert stored.count() == 80
    assert sorted(r.id for r in stored.select("id").collect()) == list(range(80))


def test_two_targets_can_stream_at_once(spark, scratch):
    landing = f"{scratch}/landing"
    schema = spark.createDataFrame([], FEED_SCHEMA).schema
    _land(spark, [(1, "a")], landing)
    queries = [
        bronze_stream(spark, landing, schema, f"{scratch}/{target}", "bronze", processing_time="1 second")
        for target in ("dev", "prod")
    ]
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    for target in ("dev", "prod"):
        assert spark.read.parquet(layer_path(f"{scratch}/{target}", "bronze")).count() == 1


def test_latest_rows_follow_late_and_repeated_files(spark, scratch):
    landing, path, ckpt = f"{scratch}/landing", f"{scratch}/latest", checkpoint_path(scratch, "latest")
    schema = spark.createDataFrame([], "name string, day int, role string").schema

    def land_and_run(*rows):
        if rows:
            spark.createDataFrame(rows, schema).write.mode("append").parquet(landing)
        stream = landed_stream(spark, landing, schema)
        run_until_caught_up(latest_rows_stream(stream, "name", ["day", "role"], path, ckpt))
        return {r.name: (r.day, r.role) for r in read_latest(spark, path, schema).collect()}

    spark.createDataFrame([], schema).write.parquet(landing)
    assert land_and_run() == {}
    # Made-up people: a missing name is a name of its own, a missing day comes before all others.
    assert land_and_run(("Ann", 2, "b"), ("Ann", None, "z"), (None, 1, "a")) == {"Ann": (2, "b"), None: (1, "a")}
    # A row that arrives late changes nothing, nor does a repeated one; a tie goes by the next column.
    latest = land_and_run(("Ann", 1, "c"), ("Ann", 2, "b"), (None, 1, "b"), ("Bo", None, None))
    assert latest == {"Ann": (2, "b"), None: (1, "b"), "Bo": (None, None)}
    assert land_and_run() == latest
    # Only the bucket of the one name that comes now is written anew.
    before = current_versions(spark, path)
    assert land_and_run(("Bo", 1, "d")) == {**latest, "Bo": (1, "d")}
    changed = [name for name, version in current_versions(spark, path).items() if before.get(name) != version]
    assert len(changed) == 1 and len(before) > 1
