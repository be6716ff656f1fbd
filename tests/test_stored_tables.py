"""Stored tables keep every row and value: overwrites, partitions, streams and exports."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.errors import SelfOverwriteError
from strata.jobs.people_text import PEOPLE_INT_FIELDS, PEOPLE_LINE_HEADER
from strata.operators import count_by, load_landed_text, threshold_sweep
from strata.plans import Layer, load_targets, refresh_layers, storage_location
from strata.sinks import parquet_overwrite, publish_tables
from strata.sinks.export import CSV_OPTIONS, export_tables
from strata.streaming import bronze_stream, run_until_caught_up


def test_overwrite_refuses_cached_and_subquery_readers(spark, scratch):
    path = f"{scratch}/kept"
    spark.range(5).write.parquet(path)
    cached = spark.read.parquet(path).cache()
    cached.count()
    spark.read.parquet(path).createOrReplaceTempView("kept_rows")
    within = spark.sql("SELECT id FROM range(9) WHERE id < (SELECT max(id) FROM kept_rows)")
    for reader in (cached, within):
        with pytest.raises(SelfOverwriteError):
            parquet_overwrite(reader, path)
    cached.unpersist()
    assert spark.read.parquet(path).count() == 5


def test_partitioned_layers_keep_types_and_may_be_empty(spark, scratch):
    layers = [Layer("parts", lambda rows: rows, partition_by=("code",))]
    rows = spark.createDataFrame([("007", 1), ("8", 2)], "code string, n int")
    assert sorted(map(tuple, refresh_layers(spark, rows, layers, scratch)["parts"].collect())) == [("007", 1), ("8", 2)]
    assert refresh_layers(spark, rows.limit(0), layers, scratch)["parts"].count() == 0


@pytest.mark.parametrize("lines", [[], [("f.csv", 1, "name", "age", "role")]])
def test_text_load_without_data_lines(spark, scratch, lines):
    landed = spark.createDataFrame(lines, "file_name string, line_no bigint, name string, age string, role string")
    load, rejects = load_landed_text(landed, f"{scratch}/text", PEOPLE_INT_FIELDS, PEOPLE_LINE_HEADER)
    assert load.count() == 0 and rejects.count() == 0


def test_published_partitioned_table_has_its_rows(spark, scratch):
    for run in (1, 2):
        path = f"{scratch}/run{run}"
        spark.range(6 * run).withColumn("part", F.col("id") % 3).write.partitionBy("part").parquet(path)
        name = publish_tables(spark, {"split_rows": path}, "stored_tables")["split_rows"]
        assert spark.table(name).count() == 6 * run
    spark.sql("DROP SCHEMA stored_tables CASCADE")


def test_stream_takes_files_with_old_dates(spark, scratch):
    landing = f"{scratch}/landing"
    for k in range(3):
        spark.range(k, k + 1).coalesce(1).write.mode("append").parquet(landing)
    oldest = next(f for f in os.listdir(landing) if f.endswith(".parquet"))
    os.utime(f"{landing}/{oldest}", (1e9, 1e9))
    run_until_caught_up(bronze_stream(spark, landing, spark.range(1).schema, f"{scratch}/root", "rows"))
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/root/rows").collect()) == [0, 1, 2]


def test_csv_export_reads_back_as_stored(spark, scratch):
    values = [(" Ann ",), (None,), ("",), ('say "hi", Bo',), ("two\nlines",)]
    tables = {
        "one": spark.createDataFrame(values, "name string"),
        "two": spark.createDataFrame([(v[0], k) for k, v in enumerate(values)], "name string, n int"),
    }
    for row in export_tables(spark, tables, scratch).collect():
        back = spark.read.schema(tables[row.table_name].schema).options(**CSV_OPTIONS).csv(row.export_path)
        assert row.rows == len(values)
        assert sorted(map(repr, back.collect())) == sorted(map(repr, tables[row.table_name].collect()))


def test_targets_must_not_share_storage(spark, small_tables):
    targets = spark.read.parquet(f"{small_tables}/targets.parquet")
    with pytest.raises(ValueError, match="storage root"):
        load_targets(targets.withColumn("storage_root", F.lit("/pipelines/same")))
    assert storage_location("/base", "dbfs:/pipelines/demo-dev") == "dbfs:/pipelines/demo-dev"


def test_counts_compare_exactly(spark):
    values = spark.createDataFrame([(Decimal("29.99999999999999999999"),), (Decimal(30),), (None,)], "v decimal(38,20)")
    swept = {r.threshold: (r.below, r.otherwise) for r in threshold_sweep(values, "v", 29, 31).collect()}
    assert swept == {29: (0, 3), 30: (1, 2), 31: (2, 1)}
    with pytest.raises(ValueError):
        count_by(spark.createDataFrame([(1,)], "Count int"), "Count")
