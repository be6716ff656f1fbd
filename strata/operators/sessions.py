"""Group events into sessions separated by pauses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _microseconds(ts: str) -> Column:
    """Microseconds since 1970 of a time without a zone, whatever the session's zone."""
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60
    return F.unix_date(F.to_date(ts)).cast("long") * 86_400_000_000 + seconds.cast("long") * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def sessions(events: DataFrame, key: str, ts: str, kind: str, gap_seconds: int) -> DataFrame:
    """One row per session of each ``key``: ``key, started_at, ended_at, events, kinds``.

    An event belongs to the session of the one before it if it comes at most
    ``gap_seconds`` later.  ``kinds`` counts the distinct values of ``kind``, NULL
    aside.  Events without a key or a time are left out; ``ts`` has no time zone.

    Time is cut into stretches as long as the gap.  Events of one stretch always
    share a session, so they are counted together before the shuffle.  Only these
    counts are put in order, so a key with a large share of all events costs one
    row for each stretch in which it is active.
    """
    gap = gap_seconds * 1_000_000
    at = _microseconds(ts)
    timed = events.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(key, ts, kind, at.alias("_at"))
    stretches = timed.groupBy(key, F.floor(F.col("_at") / gap).alias("stretch")).agg(
        F.min(ts).alias("started_at"), F.max(ts).alias("ended_at"), F.min("_at").alias("first"), F.max("_at").alias("last"),
        F.count("*").alias("events"), F.collect_set(kind).alias("kinds"),
    )
    order = Window.partitionBy(key).orderBy("stretch")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True))
    numbered = stretches.withColumn("begins", begins).withColumn("session", F.sum(F.col("begins").cast("long")).over(order))
    return numbered.groupBy(key, "session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("events").alias("events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("kinds")))).cast("long").alias("kinds"),
    ).drop("session")
