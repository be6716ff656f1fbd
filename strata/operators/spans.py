"""Match rows with the spans of time that hold them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Lengths of the stretches that time is cut into.
WIDTHS = (timedelta(hours=1), timedelta(days=2), timedelta(days=90))
#: A span is cut into stretches of the shortest length of which it needs no more than about this many.
STRETCHES = 48


def joined_spans(spans: DataFrame, key: str) -> DataFrame:
    """Spans ``[first, until)`` of each ``key``, overlapping and touching ones made one; NULL keys are left out."""
    order = Window.partitionBy(key).orderBy("first", "until")
    before = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first") > before, F.lit(True)).cast("long")
    known = spans.where(F.col(key).isNotNull()).select(key, "first", "until").distinct()
    numbered = known.withColumn("apart", apart).withColumn("group", F.sum("apart").over(order))
    return numbered.groupBy(key, "group").agg(F.min("first").alias("first"), F.max("until").alias("until")).drop("group")


def within_spans(rows: DataFrame, spans: DataFrame, key: str, at: str, widths: Sequence[timedelta] = WIDTHS) -> DataFrame:
    """Each row with every span of its ``key`` that holds its time ``at``: all columns of ``rows``, ``first, until``.

    ``spans`` has ``key, first, until``, all times being instants.  A span holds
    ``first`` but not ``until``; an empty one holds nothing.  Rows and spans with
    NULL in any of these columns match nothing, and repeated ones match as often as
    they occur.

    Spans and rows meet on the key and a stretch of time, not in all pairs.  Long
    spans are cut into longer stretches, so a span of years costs no more rows than
    one of days, and a key with a large share of the rows is spread over time.
    """
    micros = [width // timedelta(microseconds=1) for width in widths]
    first, until = F.unix_micros("first"), F.unix_micros("until")
    level = F.lit(len(micros) - 1)
    for k in reversed(range(len(micros) - 1)):
        level = F.when(until - first <= micros[k] * STRETCHES, k).otherwise(level)
    width = F.element_at(F.array(*map(F.lit, micros)), F.col("_level") + 1)
    stretches = F.sequence(F.floor(first / width), F.floor((until - 1) / width))
    cut = (
        spans.where(F.col(key).isNotNull() & (F.col("first") < F.col("until")))
        .select(F.col(key).alias("_key"), "first", "until", level.alias("_level"))
        .select("*", F.explode(stretches).alias("_stretch"))
    )
    places = [F.struct(F.lit(k).alias("_at_level"), F.floor(F.unix_micros(at) / size).alias("_at_stretch")) for k, size in enumerate(micros)]
    placed = rows.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select("*", F.inline(F.array(*places)))
    same = (F.col(key) == F.col("_key")) & (F.col("_at_level") == F.col("_level")) & (F.col("_at_stretch") == F.col("_stretch"))
    return placed.join(cut, same & (F.col(at) >= F.col("first")) & (F.col(at) < F.col("until"))).select(*rows.columns, "first", "until")
