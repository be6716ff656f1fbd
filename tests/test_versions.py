"""Versioned tables, layers that read each other by name, and audited refreshes."""

import threading
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from strata.errors import LayerFailedError
from strata.jobs import deployment, feed_history, served_layers
from strata.jobs.numbers import BRONZE, GOLD, SILVER, number_layers
from strata.plans import Layer, NamedLayer, read_upstream, refresh_graph, refresh_layers, stored_format
from strata.sinks import commit_versions, current_versions, read_version, write_version
from tests.conftest import duck_for
from tests.helpers import assert_same_rows, multiset

AT = datetime(2024, 6, 1, tzinfo=timezone.utc)
FEED = "id long, source string, emitted_at timestamp, landed_at timestamp, file_name string"


def fails_later(df):
    place = F.monotonically_increasing_id() % (1 << 33)
    return df.withColumn("double_id", F.when(place > 50, F.raise_error(F.lit("made-up failure")).cast("long")).otherwise(1))


def test_failed_refresh_leaves_the_last_complete_version(spark, scratch, monkeypatch):
    monkeypatch.setenv("STRATA_TABLE_FALLBACK", "parquet")
    source = spark.range(0, 400, 1, 2)
    refresh_layers(spark, source, number_layers(AT), scratch, "delta")
    before = multiset(read_upstream(spark, scratch, SILVER, "delta").collect())
    reader = read_upstream(spark, scratch, SILVER, "delta")
    later = number_layers(AT + timedelta(days=1))
    with pytest.raises(LayerFailedError):
        refresh_layers(spark, source, [later[0], Layer(SILVER, fails_later)], scratch, "delta")
    assert multiset(read_upstream(spark, scratch, SILVER, "delta").collect()) == before
    assert {r.ts.day for r in read_upstream(spark, scratch, BRONZE, "delta").collect()} == {2}
    refresh_layers(spark, source, later, scratch, "delta")
    assert {r.ts.day for r in read_upstream(spark, scratch, SILVER, "delta").collect()} == {2}
    assert multiset(reader.collect()) == before  # a reader that has begun keeps its version
    assert stored_format(spark, scratch, SILVER, "delta") == "parquet"


def test_unfinished_records_and_other_writers(spark, scratch):
    one, two = (write_version(spark.range(n), scratch, "rows") for n in (1, 2))
    assert current_versions(spark, scratch) == {}
    commit_versions(spark, scratch, {"rows": one})
    with open(f"{scratch}/_commits/000000000002", "w") as unfinished:
        unfinished.write('{"rows": ')
    assert current_versions(spark, scratch) == {"rows": one}
    writers = [threading.Thread(target=commit_versions, args=(spark, scratch, {f"t{k}": two})) for k in range(6)]
    for writer in writers:
        writer.start()
    for writer in writers:
        writer.join()
    assert current_versions(spark, scratch) == {"rows": one, **{f"t{k}": two for k in range(6)}}
    parts = write_version(spark.createDataFrame([("007", 1)], "code string, n int"), scratch, "parts", partition_by=["code"])
    assert [tuple(r) for r in read_version(spark, scratch, parts).collect()] == [("007", 1)]


def test_deployment_reports_the_fallback(spark, small_tables, scratch, monkeypatch, caplog):
    monkeypatch.setenv("STRATA_TABLE_FALLBACK", "parquet")
    with caplog.at_level("INFO", "strata"):
        report = deployment.run_deployment(spark, small_tables, "prod", AT, scratch, "delta").collect()
    assert len(report) == 3 and "as 'parquet'" in caplog.text


def test_diamond_refreshes_and_a_failure_stops_only_what_depends_on_it(spark, scratch):
    def layers(n, middle=lambda top: top.withColumn("left", F.lit(1))):
        return [
            NamedLayer("bottom", lambda left, right: left.join(right, "id"), ("left", "right")),
            NamedLayer("right", lambda top: top.withColumn("right", F.lit(2)), ("top",)),
            NamedLayer("left", middle, ("top",)),
            NamedLayer("top", lambda: spark.range(n)),
        ]

    def rows():
        return {name: read_version(spark, scratch, version).count() for name, version in current_versions(spark, scratch).items()}

    def broken(top):
        return top.withColumn("left", F.raise_error(F.lit("made-up failure")).cast("int"))

    assert {o.state for o in refresh_graph(spark, layers(5), scratch).values()} == {"stored"}
    assert rows() == {"top": 5, "left": 5, "right": 5, "bottom": 5}
    found = refresh_graph(spark, layers(7, broken)[::-1], scratch)
    assert {name: o.state for name, o in found.items()} == {"top": "stored", "left": "failed", "right": "stored", "bottom": "skipped"}
    assert "made-up failure" in str(found["left"].error)
    assert rows() == {"top": 7, "left": 5, "right": 7, "bottom": 5}


@pytest.mark.parametrize("reads", [{"a": ("b",), "b": ("a",)}, {"a": ("a",)}, {"a": ("missing",)}, {"../a": ()}])
def test_unsound_graphs_write_nothing(spark, scratch, reads):
    with pytest.raises(ValueError):
        refresh_graph(spark, [NamedLayer(name, lambda *_: spark.range(1), r) for name, r in reads.items()], scratch)
    assert current_versions(spark, scratch) == {}


def test_gold_holds_rows_that_landed_promptly(spark, scratch):
    def row(n, minutes, file_name):
        return n, "a", AT, AT + timedelta(minutes=minutes), file_name

    feed = spark.createDataFrame([row(1, 0, "f"), row(1, 59, "f"), row(1, 60, "f"), row(None, 500, "g")], FEED)
    refresh_graph(spark, served_layers.number_graph(feed, AT), scratch)
    gold = read_version(spark, scratch, current_versions(spark, scratch)[GOLD])
    assert sorted((r.file_name, r.landed_at.minute) for r in gold.collect()) == [("f", 0), ("f", 59), ("g", 20)]


def test_only_audited_layers_are_published(spark, scratch):
    good = [(k, "a", AT, AT, "f") for k in range(99)]
    for extra, published in [((None, "a", AT, AT, "f"), True), ((5, "a", AT, AT, "f"), True)]:
        audit = served_layers.refresh_audited(spark, spark.createDataFrame([*good, extra], FEED), scratch, AT).collect()
        assert {r.published for r in audit} == {published} and len(audit) == 3
    before = current_versions(spark, scratch)
    bad = [*good[:50], (200, "a", None, AT, "f"), (201, "a", AT + timedelta(1), AT, "f")]
    audit = {r.rule: tuple(r)[1:] for r in served_layers.refresh_audited(spark, spark.createDataFrame(bad, FEED), scratch, AT).collect()}
    assert audit == {"id_filled": (52, 0, True, False), "emitted_first": (52, 2, False, False), "delivered_once": (52, 0, True, False)}
    assert current_versions(spark, scratch) == before
    empty = served_layers.refresh_audited(spark, spark.createDataFrame([], FEED), scratch, AT).collect()
    assert [tuple(r)[1:] for r in empty] == [(0, 0, True, True)] * 3


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
def test_audit_matches_sql(spark, folder, request):
    tables = request.getfixturevalue(folder)
    assert_same_rows(served_layers.numbers_audited_refresh(spark, tables, AT), duck_for(tables), served_layers.AUDITED_REFRESH_SQL)


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Tokyo"])
def test_incremental_refresh_in_other_time_zones(spark, small_tables, zone):
    want = feed_history.numbers_incremental_refresh(spark, small_tables).select(F.hash("*")).groupBy().sum().first()
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = feed_history.numbers_incremental_refresh(spark, small_tables).select(F.hash("*")).groupBy().sum().first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == want
