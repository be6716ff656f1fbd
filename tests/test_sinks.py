import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.errors import FormatMismatchError, FormatUnavailableError, InvalidNameError, SelfOverwriteError
from strata.sinks import check_identifier, parquet_overwrite, publish_tables, table_overwrite
from strata.sources import parquet_scan, table_scan


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_overwrite_replaces_rows_and_schema(spark, scratch):
    path = f"{scratch}/t"
    parquet_overwrite(spark.createDataFrame([(1, "a")], "x int, y string"), path)
    parquet_overwrite(spark.createDataFrame([(2.5,)], "z double"), path)
    back = parquet_scan(spark, path)
    assert back.columns == ["z"] and _rows(back) == [(2.5,)]


def test_empty_input_keeps_columns(spark, scratch):
    path = f"{scratch}/e"
    parquet_overwrite(spark.createDataFrame([], "x int, y string"), path)
    back = parquet_scan(spark, path)
    assert back.columns == ["x", "y"] and back.count() == 0


def test_self_overwrite_refused_and_data_intact(spark, scratch):
    path = f"{scratch}/s"
    parquet_overwrite(spark.range(10), path)
    reading = parquet_scan(spark, path).where("id < 5")
    with pytest.raises(SelfOverwriteError):
        parquet_overwrite(reading, path)
    with pytest.raises(SelfOverwriteError):
        parquet_overwrite(reading, scratch)
    with pytest.raises(SelfOverwriteError):
        table_overwrite(reading, path, "parquet")
    assert parquet_scan(spark, path).count() == 10


def test_self_overwrite_guard_decodes_paths(spark, scratch):
    path = f"{scratch}/with space/t"
    parquet_overwrite(spark.range(4), path)
    with pytest.raises(SelfOverwriteError):
        parquet_overwrite(parquet_scan(spark, path), path)
    parquet_overwrite(parquet_scan(spark, path), f"{scratch}/with space/t2")
    assert parquet_scan(spark, path).count() == 4


def test_missing_format_raises_or_falls_back(spark, scratch):
    df = spark.range(3)
    with pytest.raises(FormatUnavailableError):
        table_overwrite(df, f"{scratch}/d", "no.such.format")
    assert not os.path.exists(f"{scratch}/d")
    used = table_overwrite(df, f"{scratch}/d", "no.such.format", fallback="parquet")
    assert used == "parquet"
    assert _rows(table_scan(spark, f"{scratch}/d", used)) == [(0,), (1,), (2,)]
    with pytest.raises(Exception):
        table_scan(spark, f"{scratch}/d", "json").collect()
    with pytest.raises(FormatMismatchError):
        table_scan(spark, f"{scratch}/d", "csv")
    spark.range(2).write.csv(f"{scratch}/c")
    assert table_scan(spark, f"{scratch}/c", "csv").count() == 2
    with pytest.raises(Exception):
        table_scan(spark, f"{scratch}/c", "parquet").collect()


def test_delta_round_trip_when_installed(spark, scratch):
    df = spark.range(4)
    try:
        used = table_overwrite(df, f"{scratch}/delta", "delta")
    except FormatUnavailableError:
        pytest.skip("no Delta connector in this session")
    assert used == "delta"
    assert table_scan(spark, f"{scratch}/delta").count() == 4


def test_round_trip_of_many_types(spark, scratch):
    df = spark.createDataFrame(
        [
            (Decimal("12.34"), dt.date(2024, 2, 29), dt.timedelta(days=1, seconds=5), b"\x00\xff", (1, "s"), [1, None], {"k": 1.5}),
            (None, None, None, None, None, None, None),
        ],
        "d decimal(10,2), dd date, iv interval day to second, b binary, s struct<a:int,b:string>, "
        "a array<int>, m map<string,double>",
    )
    path = f"{scratch}/types"
    parquet_overwrite(df, path)
    back = parquet_scan(spark, path)
    assert [f.dataType for f in back.schema] == [f.dataType for f in df.schema]
    assert [tuple(r) for r in back.orderBy(F.col("d").asc_nulls_last()).collect()] == [
        tuple(r) for r in df.orderBy(F.col("d").asc_nulls_last()).collect()
    ]


def test_identifier_rule():
    assert check_identifier("numbers_demo_dev") == "numbers_demo_dev"
    for bad in ("numbers_demo_qa-east", None, "", "a b", "x.y"):
        with pytest.raises(InvalidNameError, match="INVALID_SCHEMA_OR_RELATION_NAME"):
            check_identifier(bad)


def test_publish_registers_external_tables(spark, scratch):
    path = f"{scratch}/stored"
    parquet_overwrite(spark.range(5), path)
    names = publish_tables(spark, {"numbers": path}, "strata_test_publish", location=f"{scratch}/schema.db")
    assert spark.table(names["numbers"]).count() == 5
    parquet_overwrite(spark.range(2), f"{scratch}/stored2")
    names = publish_tables(spark, {"numbers": f"{scratch}/stored2"}, "strata_test_publish")
    assert spark.table(names["numbers"]).count() == 2
    parquet_overwrite(spark.range(3).selectExpr("id", "'x' AS tag"), f"{scratch}/stored3")
    names = publish_tables(spark, {"numbers": f"{scratch}/stored3"}, "strata_test_publish")
    assert spark.table(names["numbers"]).columns == ["id", "tag"] and spark.table(names["numbers"]).count() == 3
    assert parquet_scan(spark, path).count() == 5
    with pytest.raises(InvalidNameError):
        publish_tables(spark, {"numbers": path}, "has-hyphen")
    assert "has-hyphen" not in [d.name for d in spark.catalog.listDatabases()]
