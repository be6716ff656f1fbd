import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from strata.errors import LayerFailedError
from strata.jobs.numbers import number_layers
from strata.plans import (
    Layer,
    Target,
    default_target,
    find_target,
    layer_path,
    load_targets,
    read_upstream,
    refresh_layers,
    storage_location,
)
from strata.plans.layers import bronze_ingest, materialize, silver_enrich

AT = datetime(2024, 6, 1, tzinfo=timezone.utc)


def test_pipeline_golden(spark, scratch):
    stored = refresh_layers(spark, spark.range(0, 10), number_layers(AT), scratch)
    bronze = stored["bronze_numbers"].collect()
    silver = stored["silver_numbers"].orderBy("id").collect()
    assert sorted(r.id for r in bronze) == list(range(10))
    assert [r.double_id for r in silver] == list(range(0, 20, 2))
    assert {r.ts for r in bronze} == {r.ts for r in silver} and len({r.ts for r in silver}) == 1
    assert stored["silver_numbers"].columns == ["id", "ts", "double_id"]


def test_silver_keeps_bronze_stamp_under_real_clock(spark, scratch):
    source = spark.range(0, 2000, 1, 8)
    stored = refresh_layers(spark, source, number_layers(None), scratch)
    bronze_stamps = {r.ts for r in stored["bronze_numbers"].select("ts").distinct().collect()}
    silver_stamps = {r.ts for r in stored["silver_numbers"].select("ts").distinct().collect()}
    assert len(bronze_stamps) == 1 and bronze_stamps == silver_stamps


def test_refresh_twice_replaces(spark, scratch):
    refresh_layers(spark, spark.range(0, 10), number_layers(datetime(2024, 5, 1, tzinfo=timezone.utc)), scratch)
    stored = refresh_layers(spark, spark.range(0, 10), number_layers(AT), scratch)
    for table in stored.values():
        assert table.count() == 10
        assert {r.ts for r in table.select("ts").distinct().collect()} == {AT.replace(tzinfo=None)}


def test_failing_layer_stops_the_refresh(spark, scratch):
    def broken(df):
        return df.withColumn("boom", F.raise_error(F.lit("made-up failure")).cast("int"))

    layers = [number_layers(AT)[0], Layer("middle", broken), Layer("last", lambda df: df)]
    with pytest.raises(LayerFailedError) as info:
        refresh_layers(spark, spark.range(5), layers, scratch)
    assert info.value.layer == "middle"
    assert not os.path.exists(layer_path(scratch, "last"))
    assert read_upstream(spark, scratch, "bronze_numbers").count() == 5


def test_targets_are_isolated(spark, scratch):
    dev = Target("dev", True, "development", "/w/dev", "/pipelines/demo-dev", None, "demo_dev")
    prod = Target("prod", False, "production", "/w/prod", "/pipelines/demo-prod", "main", "demo_prod")
    for target, day in ((dev, 1), (prod, 2), (dev, 3)):
        root = storage_location(scratch, target.storage_root)
        refresh_layers(spark, spark.range(7), number_layers(datetime(2024, 6, day, tzinfo=timezone.utc)), root)
    for target, day in ((dev, 3), (prod, 2)):
        root = storage_location(scratch, target.storage_root)
        for name in ("bronze_numbers", "silver_numbers"):
            table = read_upstream(spark, root, name)
            assert table.count() == 7
            assert {r.ts.day for r in table.select("ts").distinct().collect()} == {day}
    assert storage_location("s3a://bucket/", "/pipelines/demo-Dev2") == "s3a://bucket/pipelines/demo-Dev2"


def test_bronze_and_silver_helpers(spark, scratch, small_tables):
    events = spark.read.parquet(f"{small_tables}/events.parquet")
    bronze = bronze_ingest(events, scratch, "bronze_events", "loaded_at", AT)
    assert bronze.columns == events.columns + ["loaded_at"]
    with pytest.raises(Exception):
        bronze_ingest(events, scratch, "bronze_events", "ts", AT)
    silver = silver_enrich(spark, scratch, "bronze_events", "silver_events", lambda b: b.withColumn("n", F.lit(1)))
    assert silver.count() == events.count()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_upstream(spark, scratch, "never_stored")
    materialize(spark.range(3), scratch, "three")
    assert read_upstream(spark, scratch, "three").count() == 3


def test_load_targets(spark, small_tables):
    targets = load_targets(spark.read.parquet(f"{small_tables}/targets.parquet"))
    assert default_target(targets).target == "dev"
    assert find_target(targets, "Dev2").target == "Dev2"
    with pytest.raises(KeyError):
        find_target(targets, "DEV")


def test_side_by_side_runs_all_and_reports_failures(spark):
    from strata.plans import TasksFailedError, run_side_by_side

    done = run_side_by_side({"a": lambda: spark.range(5).count(), "b": lambda: spark.range(7).count()})
    assert done == {"a": 5, "b": 7}

    def fails():
        raise ValueError("made-up failure")

    with pytest.raises(ValueError):
        run_side_by_side({"ok": lambda: spark.range(3).count(), "bad": fails})
    with pytest.raises(TasksFailedError) as info:
        run_side_by_side({"ok": lambda: spark.range(3).count(), "bad": fails, "worse": fails})
    assert set(info.value.failures) == {"bad", "worse"}


@pytest.mark.parametrize("name", ["../outside", "a/b", "", ".hidden"])
def test_layer_names_stay_inside_the_root(scratch, name):
    from strata.errors import InvalidNameError

    with pytest.raises(InvalidNameError):
        layer_path(scratch, name)
