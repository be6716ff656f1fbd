"""Properties: round trips keep the multiset of rows, refreshes are idempotent."""

import re
from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.functions import int_text_is_valid, int_text_value
from strata.jobs.numbers import number_layers
from strata.plans import refresh_layers
from strata.sinks import parquet_overwrite
from strata.sources import parquet_scan
from tests.helpers import multiset

ROW = st.tuples(
    st.one_of(st.none(), st.text(max_size=6)),
    st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, max_size=30), st.integers(1, 5))
def test_parquet_round_trip_keeps_multiset(spark, tmp_path_factory, rows, parts):
    path = str(tmp_path_factory.mktemp("rt") / "t")
    df = spark.createDataFrame(rows, "s string, i int").repartition(parts)
    parquet_overwrite(df, path)
    assert multiset(parquet_scan(spark, path).collect()) == multiset(rows)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(-(2**40), 2**40)), max_size=25))
def test_refresh_with_fixed_time_is_idempotent(spark, tmp_path_factory, ids):
    root = str(tmp_path_factory.mktemp("refresh"))
    source = spark.createDataFrame([(i,) for i in ids], "id bigint")
    at = datetime(2024, 6, 1, tzinfo=timezone.utc)
    first = multiset(refresh_layers(spark, source, number_layers(at), root)["silver_numbers"].collect())
    second = multiset(refresh_layers(spark, source, number_layers(at), root)["silver_numbers"].collect())
    assert first == second
    assert len(first) == len(ids)
    assert multiset((i, at, None if i is None else 2 * i) for i in ids) == first


def _int_rule(text):
    """The landed-integer rule in plain Python: (valid, value)."""
    if text is None:
        return True, None
    trimmed = text.strip(" \t")
    if trimmed == "":
        return True, None
    if re.fullmatch(r"[+-]?[0-9]+", trimmed):
        value = int(trimmed)
        if -(2**31) <= value <= 2**31 - 1:
            return True, value
    return False, None


# Characters of made-up dirty age texts: digits, signs, blanks of several
# kinds, letters, a decimal point, non-ASCII digits and a line break.
DIRTY = st.text(alphabet="0123456789+- \t\u00a0.eExO\u0662\n", max_size=14)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), DIRTY, st.integers(-(2**33), 2**33).map(str)), min_size=1, max_size=40))
def test_int_text_rule_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "age string")
    rows = df.select("age", int_text_is_valid("age").alias("ok"), int_text_value("age").alias("v")).collect()
    for row in rows:
        assert (row.ok, row.v) == _int_rule(row.age), repr(row.age)


# Made-up keys that differ only in case, blanks or Unicode normalization form.
KEYS = st.sampled_from(["Guest", "guest", " Guest", "Guest ", "Zo\u00eb", "Zoe\u0308", "", None])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(KEYS, max_size=60), st.integers(1, 5))
def test_count_by_groups_byte_for_byte(spark, keys, parts):
    from collections import Counter

    from strata.operators import count_by

    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(parts)
    got = {r.k: r["count"] for r in count_by(df, "k").collect()}
    assert got == dict(Counter(keys))
