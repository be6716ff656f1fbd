"""Refreshing stored layers as feed files land and are withdrawn."""

from datetime import datetime, timedelta, timezone

import pytest

from strata.errors import LayerFailedError
from strata.jobs import deployment, feed_history
from tests.helpers import multiset

DAY = timedelta(days=1)
START = datetime(2026, 1, 1, tzinfo=timezone.utc)
FEED = "id bigint, source string, emitted_at timestamp, landed_at timestamp, file_name string"


def row(number, day, file_name):
    return number, "a", START, START + day * DAY, file_name


@pytest.fixture()
def history(spark):
    # Made-up feed: file "b" is the only one of its day and is withdrawn later; "c" lands again after its withdrawal.
    feed = [row(1, 0, "a"), row(1, 0, "a"), row(None, 0, "a"), row(2, 1, "b"), row(3, 2, "c"), row(3, 5, "c"), row(4, 6, "d")]
    notices = [("b", START + 4 * DAY), ("b", START + 4 * DAY), ("c", START + 4 * DAY), ("unknown", START)]
    return (
        spark.createDataFrame(feed, FEED),
        spark.createDataFrame(notices, "file_name string, withdrawn_at timestamp"),
    )


def held(df):
    return sorted((r.id or 0, r.landed_at.day, r.ts.day, r.double_id or 0) for r in df.collect())


def test_refresh_takes_what_landed_and_drops_what_was_withdrawn(spark, history, scratch):
    first = feed_history.refresh_from_feed(spark, *history, scratch, START + 3 * DAY)
    assert held(first) == [(0, 1, 4, 0), (1, 1, 4, 2), (1, 1, 4, 2), (2, 2, 4, 4), (3, 3, 4, 6)]
    want = [(0, 1, 4, 0), (1, 1, 4, 2), (1, 1, 4, 2), (3, 6, 11, 6), (4, 7, 11, 8)]
    for _ in range(2):
        assert held(feed_history.refresh_from_feed(spark, *history, scratch, START + 10 * DAY)) == want
    with pytest.raises(ValueError):
        feed_history.refresh_from_feed(spark, *history, scratch, START + 5 * DAY)


def test_refresh_after_a_failure_loses_and_doubles_nothing(spark, history, scratch, monkeypatch):
    feed_history.refresh_from_feed(spark, *history, scratch, START + 3 * DAY)
    replace = feed_history.replace_partitions

    def failing(df, path, *args):
        if path.endswith("silver_numbers"):
            raise RuntimeError("made-up failure between the layers")
        return replace(df, path, *args)

    monkeypatch.setattr(feed_history, "replace_partitions", failing)
    with pytest.raises(RuntimeError):
        feed_history.refresh_from_feed(spark, *history, scratch, START + 10 * DAY)
    monkeypatch.undo()
    silver = feed_history.refresh_from_feed(spark, *history, scratch, START + 11 * DAY)
    assert held(silver) == [(0, 1, 4, 0), (1, 1, 4, 2), (1, 1, 4, 2), (3, 6, 12, 6), (4, 7, 12, 8)]


def test_refresh_from_an_empty_feed(spark, history, scratch):
    feed, notices = history
    assert feed_history.refresh_from_feed(spark, feed.limit(0), notices, scratch, START - DAY).collect() == []
    assert len(held(feed_history.refresh_from_feed(spark, feed, notices, scratch, START + 10 * DAY))) == 5


def test_changes_count_copies(spark):
    columns = FEED + ", ts timestamp"
    before = spark.createDataFrame([(*row(1, 0, "a"), START)] * 2 + [(*row(2, 0, "a"), START)], columns)
    after = spark.createDataFrame([(*row(1, 0, "a"), START + DAY)] * 3 + [(*row(2, 1, "a"), START + DAY)], columns)
    found = feed_history.layer_changes(before, after).select("id", "change", "rows", "is_replay")
    want = [(1, "restamped", 2, False), (1, "added", 1, False), (2, "removed", 1, False), (2, "added", 1, True)]
    assert multiset(found.collect()) == multiset(want)


def test_deployment_refuses_an_unknown_target_before_writing(spark, small_tables, tmp_path):
    with pytest.raises(KeyError):
        deployment.run_deployment(spark, small_tables, "Prod", storage_base=str(tmp_path / "base"))
    with pytest.raises(LayerFailedError):
        deployment.run_deployment(spark, small_tables, "prod", storage_base=str(tmp_path / "base"), fmt="no.such.format")
    assert not (tmp_path / "base").exists()
