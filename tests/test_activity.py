"""Histories, activity, sessions and clustered tables on made-up rows, beside exact or plain versions."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from strata.jobs import activity, tables
from strata.jobs.people_history import dated_roles
from strata.operators import sessions, within_spans
from strata.sinks import clustered_overwrite
from strata.streaming.activity import merge_activity, read_activity, read_late_rows
from strata.streaming.history import merge_history, read_history, value_on
from tests.helpers import physical_plan

START = datetime(2026, 1, 1, tzinfo=timezone.utc)
FEED = "id long, source string, emitted_at timestamp, landed_at timestamp, file_name string"
LINES = "file_name string, line_no long, name string, age string, role string"


def roles(spark, root, *files):
    for day, lines in files:
        rows = [(f"landing/people/{day}/batch-1.csv", k, *line) for k, line in enumerate(lines, 1)]
        merge_history(dated_roles(spark.createDataFrame(rows, LINES)), root, "name", "role", ["file_name", "line_no"], buckets=3)
    return sorted(((r.name or "", r.role, r.valid_from.day, r.valid_to and r.valid_to.day) for r in read_history(spark, root, "name", "role").collect()))


def test_late_files_correct_the_past(spark, scratch):
    first = ("2026-01-03", [("name", "age", "role"), ("ann", "1", "cook"), ("ann", "2", "host"), (None, None, None)])
    assert roles(spark, scratch, first) == [("", None, 3, None), ("ann", "host", 3, None)]
    later = ("2026-01-09", [("ann", "x", "host"), ("bo", "3", None)])
    late = ("2026-01-05", [("ann", "2", "cook"), ("name", None, "role")])
    want = [("", None, 3, None), ("ann", "cook", 5, 9), ("ann", "host", 3, 5), ("ann", "host", 9, None), ("bo", None, 9, None), ("name", "role", 5, None)]
    assert roles(spark, scratch, later, late) == want
    assert roles(spark, scratch, first, late, ("not-a-date", [("zoe", "1", "cook")]), ("2026-02-30", [("zoe", "1", "cook")])) == want
    on_the_sixth = value_on(read_history(spark, scratch, "name", "role"), "2026-01-06").collect()
    assert {(r.name, r.role) for r in on_the_sixth} == {(None, None), ("ann", "cook"), ("name", "role")}


def test_a_repeated_batch_counts_once_and_late_rows_stay_apart(spark, scratch):
    def row(n, day, landed_hours):
        return n, "a", None if day is None else START + timedelta(days=day), START + timedelta(hours=landed_hours), "f"

    batches = [[row(1, 0, 1), row(1, 0, 2), row(None, 0, 47.99), row(9, None, 500)], [row(1, 0, 3), row(2, 0, 48), row(3, 1, 90)], []]
    for number, rows in [(0, batches[0]), (0, batches[0]), (1, batches[1]), (2, batches[2]), (1, batches[1])]:
        merge_activity(spark.createDataFrame(rows, FEED), scratch, number)
    feed = spark.createDataFrame([], FEED)
    found = {r.day and r.day.day: (r.rows, r.records, r.last_landed_at, r.late_rows) for r in read_activity(spark, scratch, feed).collect()}
    naive = lambda hours: (START + timedelta(hours=hours)).replace(tzinfo=None)
    assert found == {1: (4, 1, naive(47.99), 1), 2: (0, 0, None, 1), None: (1, 1, naive(500), 0)}
    assert sorted(r.id for r in read_late_rows(spark, scratch, feed).collect()) == [2, 3]


def test_rolling_activity_is_close_to_exact_counts(spark):
    dice = random.Random(3)
    rows = []
    for _ in range(30_000):
        emitted = START + timedelta(days=dice.randrange(60), seconds=dice.randrange(86_400))
        rows.append((dice.choice([None, dice.randrange(9_000)]), dice.choice("aaab"), emitted, emitted + timedelta(seconds=dice.expovariate(0.001)), "f"))
    found = activity.rolling_activity(activity.daily_summaries(spark.createDataFrame([*rows, (1, "a", None, START, "f")], FEED))).collect()
    by_day = defaultdict(list)
    for number, source, emitted, landed, _ in rows:
        by_day[source, emitted.date()].append((number, (landed - emitted).total_seconds()))
    assert {(r.source, r.day) for r in found} == set(by_day)
    for r in found:
        seen = [row for back in range(28) for row in by_day.get((r.source, r.day - timedelta(days=back)), [])]
        distinct = len({number for number, _ in seen if number is not None})
        assert r.rows == len(seen) and abs(r.records - distinct) <= max(2, 0.05 * distinct)
        for quantile, below, above in ((r.delay_p50, 0.48, 0.48), (r.delay_p95, 0.93, 0.03)):
            assert sum(delay <= quantile for _, delay in seen) >= below * len(seen)
            assert sum(delay >= quantile for _, delay in seen) >= above * len(seen)


def test_sessions_of_a_very_busy_user(spark):
    dice, gap = random.Random(5), 600
    naive = START.replace(tzinfo=None)
    rows = [(7, naive + timedelta(seconds=dice.randrange(3_000_000)), dice.choice(["x", "y", None])) for _ in range(9_000)]
    rows += [(k, naive + timedelta(seconds=s), "x") for k in range(20) for s in (0, gap, 2 * gap + 1, -5)] + [(None, naive, "x"), (1, None, "x")]
    want = []
    for user in {row[0] for row in rows} - {None}:
        last = None
        for ts, kind in sorted(((ts, kind) for u, ts, kind in rows if u == user and ts), key=lambda e: e[0]):
            if last is None or (ts - last).total_seconds() > gap:
                want.append([user, ts, ts, 0, set()])
            want[-1][2:4] = [ts, want[-1][3] + 1]
            want[-1][4] |= {kind} - {None}
            last = ts
    found = sessions(spark.createDataFrame(rows, "user_id long, ts timestamp_ntz, kind string"), "user_id", "ts", "kind", gap).collect()
    assert sorted(map(tuple, found)) == sorted((*row[:4], len(row[4])) for row in want)


def test_rows_within_spans_equal_the_plain_range_join(spark):
    dice, second = random.Random(9), timedelta(seconds=1)
    moment = lambda: START + dice.randrange(-40_000_000, 400_000_000) * second
    rows = [(k, dice.choice("aaab"), moment()) for k in range(1500)] + [(-1, None, START), (-2, "a", None)]
    spans = []
    for k in range(120):
        first = dice.choice(rows[:1500])[2]
        # From an instant to decades, some of them backwards or repeated.
        spans += [(dice.choice("aabc"), first, first + dice.choice([-5, 0, 1, 3600, 172_800, 8_294_400, 900_000_000]) * second)] * dice.choice([1, 1, 2])
    until = dice.choice(rows[:1500])[2]
    spans += [("a", until - 7200 * second, until), (None, START, until), ("a", None, until), ("a", START, None)]
    found = within_spans(
        spark.createDataFrame(rows, "id long, source string, at timestamp"), spark.createDataFrame(spans, "source string, first timestamp, until timestamp"),
        "source", "at",
    )
    assert "CartesianProduct" not in physical_plan(found) and "NestedLoop" not in physical_plan(found)
    want = Counter((k, first, until) for k, key, at in rows for name, first, until in spans if key and key == name and at and first and until and first <= at < until)
    utc = lambda value: value.replace(tzinfo=timezone.utc)
    assert Counter((r.id, utc(r["first"]), utc(r.until)) for r in found.collect()) == want and len(want) > 1000


def read_share(rows, column):
    spans = defaultdict(list)
    for row in rows:
        if row[column] is not None:
            spans[row["file"]].append(row[column])
    spans = [(min(values), max(values)) for values in spans.values()]
    values = {row[column] for row in rows} - {None}
    return sum(low <= value <= high for value in values for low, high in spans) / len(values) / len({row["file"] for row in rows})


def test_lookups_in_a_clustered_layer_skip_most_files(spark, small_tables, scratch):
    rows = tables.orders_clustered_layer(spark, small_tables, root=scratch).collect()
    sizes = Counter(row["file"] for row in rows)
    assert 48 <= len(sizes) <= 64 and max(sizes.values()) <= 3 * len(rows) / len(sizes)
    assert read_share(rows, "o_custkey") <= 0.3 and read_share(rows, "o_orderdate") <= 0.3


def test_clustered_tables_keep_nulls_and_split_common_values(spark, scratch):
    rows = spark.range(4000).select("id", F.when(F.col("id") % 3 > 0, 5).alias("one"), F.lit(None).cast("date").alias("two"))
    clustered_overwrite(rows, f"{scratch}/t", "one", "two", 8, "id")
    stored = spark.read.parquet(f"{scratch}/t").select("*", F.col("_metadata.file_name").alias("file"))
    assert stored.drop("file").exceptAll(rows).count() == 0 and stored.count() == 4000
    sizes = [r["count"] for r in stored.groupBy("file").count().collect()]
    assert max(sizes) <= 3 * 4000 / len(sizes) and len(sizes) >= 6
    clustered_overwrite(rows.limit(0), f"{scratch}/t", "one", "two", 8, "id")
    assert spark.read.parquet(f"{scratch}/t").count() == 0


@pytest.mark.parametrize("zone", ["America/Los_Angeles"])
def test_sessions_do_not_depend_on_the_time_zone(spark, small_tables, zone):
    want = sorted(map(tuple, tables.events_user_sessions(spark, small_tables).collect()))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert sorted(map(tuple, tables.events_user_sessions(spark, small_tables).collect())) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
