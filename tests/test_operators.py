from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.errors import ColumnExistsError
from tests.helpers import physical_plan
from strata.operators import (
    bucket_by_threshold,
    bucket_counts,
    count_by,
    derive_column,
    preview,
    rename_columns,
    scale_column,
    stamp_rows,
    threshold_sweep,
)

# The four people of the interactive analysis, as literal rows.
PEOPLE = [("Alice", 25, "Engineer"), ("Bob", 30, "Manager"), ("Charlie", 35, "Analyst"), ("Diana", 28, "Designer")]


def test_people_golden_labels_and_counts(spark):
    df = spark.createDataFrame(PEOPLE, "name string, age int, role string")
    labelled = bucket_by_threshold(df, "age", 30, "Young", "Experienced", "age_group")
    assert {r.name: r.age_group for r in labelled.collect()} == {
        "Alice": "Young", "Bob": "Experienced", "Charlie": "Experienced", "Diana": "Young"
    }
    counts = count_by(labelled, "age_group")
    assert counts.schema.simpleString() == "struct<age_group:string,count:bigint>"
    assert sorted(map(tuple, counts.collect())) == [("Experienced", 2), ("Young", 2)]


def test_rename_arity_mismatch_raises(spark):
    df = spark.range(3).select("id", F.lit("a").alias("b"))
    assert rename_columns(df, ["x", "y"]).columns == ["x", "y"]
    with pytest.raises(Exception, match="ASSIGNMENT_ARITY_MISMATCH|arity|number of columns"):
        rename_columns(df, ["only"]).collect()


@pytest.mark.parametrize("name", ["ts", "TS"])
def test_derive_refuses_existing_name_unless_replace(spark, name):
    df = spark.range(2).withColumn("ts", F.lit(1))
    with pytest.raises(ColumnExistsError):
        stamp_rows(df, name)
    replaced = derive_column(df, name, F.lit(7), replace=True)
    assert replaced.columns == ["id", name]
    assert {r[name] for r in replaced.collect()} == {7}


def test_replacing_a_column_may_read_it(spark):
    df = spark.createDataFrame([(1, 10)], "id int, ts int")
    out = derive_column(df, "TS", F.col("ts") + 1, replace=True)
    assert out.columns == ["id", "TS"]
    assert [tuple(r) for r in out.collect()] == [(1, 11)]


def test_count_by_null_key_and_empty(spark):
    df = spark.createDataFrame([("a",), (None,), (None,)], "k string")
    assert sorted(map(tuple, count_by(df, "k").collect()), key=repr) == sorted([("a", 1), (None, 2)], key=repr)
    assert count_by(df.limit(0), "k").collect() == []
    with pytest.raises(ValueError):
        count_by(df, "count")


def test_bucket_counts_reads_one_column(spark, small_tables):
    lineitem = spark.read.parquet(f"{small_tables}/lineitem.parquet")
    plan = physical_plan(bucket_counts(lineitem, "l_quantity", 30, "small", "large"))
    assert "ReadSchema: struct<l_quantity:double>" in plan


def test_scale_column_overflow(spark):
    df = spark.createDataFrame([(2**62,)], "x bigint")
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
        scale_column(df, "x", 2, "y").collect()


def test_preview_orders_by_utf8_bytes_nulls_first(spark):
    # Made-up names that differ only in case, accents and blanks.
    rows = [("b",), ("B",), (None,), ("é",), ("é",), (" a",), ("a",)]
    df = spark.createDataFrame(rows, "name string")
    got = [r.name for r in preview(df, 20, [F.col("name").asc_nulls_first()]).collect()]
    expected = [None] + sorted([r[0] for r in rows if r[0] is not None], key=lambda s: s.encode("utf-8"))
    assert got == expected
    assert preview(df, 3).count() == 3


def _brute_sweep(values, lowest, highest):
    out = []
    for t in range(lowest, highest + 1):
        below = sum(1 for v in values if v is not None and v < t)
        out.append((t, below, len(values) - below))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1), st.integers(-5, 110)), max_size=40),
    st.integers(-3, 5),
    st.integers(0, 12),
)
def test_threshold_sweep_matches_brute_force(spark, values, lowest, span):
    highest = lowest + span
    df = spark.createDataFrame([(v,) for v in values], "age int")
    got = sorted(map(tuple, threshold_sweep(df, "age", lowest, highest).collect()))
    assert got == _brute_sweep(values, lowest, highest)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(0, 60)), max_size=50), st.integers(1, 6))
def test_bucket_counts_sum_and_partitioning(spark, ages, parts):
    df = spark.createDataFrame([(a,) for a in ages], "age int").repartition(parts)
    got = dict(map(tuple, bucket_counts(df, "age", 30, "Young", "Experienced", "age_group").collect()))
    want = Counter("Young" if a is not None and a < 30 else "Experienced" for a in ages)
    assert got == dict(want)
    assert sum(got.values()) == len(ages)


def test_threshold_sweep_on_extreme_doubles(spark):
    values = [1e300, -1e300, float("nan"), None, 2.5, float("inf"), float("-inf"), 3.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = sorted(map(tuple, threshold_sweep(df, "x", 0, 5).collect()))
    brute = []
    for t in range(0, 6):
        below = sum(1 for v in values if v is not None and v == v and v < t)
        brute.append((t, below, len(values) - below))
    assert got == brute
