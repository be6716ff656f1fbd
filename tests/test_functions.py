from datetime import datetime, timezone

import pytest
from pyspark.sql.types import IntegerType, LongType

from strata.functions import (
    below_threshold,
    int_text_is_valid,
    int_text_value,
    name_key,
    scaled,
    stamp_value,
    threshold_label,
)
from strata.functions.numbers import safe_input_range


def test_below_threshold_and_label_semantics(spark):
    df = spark.createDataFrame([(29.0,), (30.0,), (None,), (float("nan"),)], "x double")
    rows = df.select(
        below_threshold("x", 30).alias("flag"), threshold_label("x", 30, "below", "otherwise").alias("label")
    ).collect()
    assert [r.flag for r in rows] == [True, False, None, False]
    assert [r.label for r in rows] == ["below", "otherwise", "otherwise", "otherwise"]


def test_scaled_keeps_type_and_nulls(spark):
    df = spark.createDataFrame([(1,), (None,), (-(2**30),)], "x int")
    out = df.select(scaled("x", 2, IntegerType()).alias("y"))
    assert out.schema["y"].dataType == IntegerType()
    assert [r.y for r in out.collect()] == [2, None, -(2**31)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_scaled_overflow_fails_in_any_mode(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(2**62,)], "x bigint")
        with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
            df.select(scaled("x", 2, LongType())).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_safe_input_range_is_exact():
    for dtype in (IntegerType(), LongType()):
        for factor in (2, 3, -2, -7):
            lo, hi = safe_input_range(dtype, factor)
            bound_lo, bound_hi = (-(2**31), 2**31 - 1) if dtype == IntegerType() else (-(2**63), 2**63 - 1)
            for x in (lo, hi):
                assert bound_lo <= x * factor <= bound_hi
            for x in (lo - 1, hi + 1):
                assert not bound_lo <= x * factor <= bound_hi


def test_stamp_requires_timezone():
    with pytest.raises(ValueError):
        stamp_value(datetime(2024, 6, 1))
    assert stamp_value(datetime(2024, 6, 1, tzinfo=timezone.utc)) is not None


# Made-up landed age texts, deliberately dirty, with whether each must load
# and the value it loads as.
AGE_TEXTS = [
    (None, True, None),
    ("", True, None),
    ("  \t ", True, None),
    ("28", True, 28),
    (" 28", True, 28),
    ("28\t", True, 28),
    ("+31", True, 31),
    ("-7", True, -7),
    ("0042", True, 42),
    ("-0", True, 0),
    ("2147483647", True, 2147483647),
    ("-2147483648", True, -2147483648),
    ("000000000000000000000000042", True, 42),
    ("2147483648", False, None),
    ("-2147483649", False, None),
    ("28.0", False, None),
    ("n/a", False, None),
    ("thirty", False, None),
    ("0x1F", False, None),
    ("1e2", False, None),
    ("3O", False, None),
    ("\u00a028", False, None),
    ("\u0662\u0668", False, None),
    ("28\n", False, None),
    ("+", False, None),
    ("- 7", False, None),
    ("1_000", False, None),
]


def test_int_text_rule(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in AGE_TEXTS], "age string")
    rows = df.select("age", int_text_is_valid("age").alias("ok"), int_text_value("age").alias("v")).collect()
    for (text, ok, value), row in zip(AGE_TEXTS, rows):
        assert row.age == text
        assert row.ok is ok, text
        assert row.v == value, text


def test_name_key_groups_spelling_variants(spark):
    # Made-up spellings of one name: case, blanks, composed and decomposed accents.
    names = ["Zo\u00eb Ames", "zo\u00eb ames", "  Zo\u00eb Ames\t", "Zoe\u0308 Ames", "ZO\u00cb AMES", "Zoe Ames", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    groups = df.groupBy(name_key("name")).count().collect()
    assert sorted(r["count"] for r in groups) == [1, 1, 5]
