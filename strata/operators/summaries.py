"""Grouped counts, threshold sweeps and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyspark.sql.types import DecimalType, IntegralType

from strata.functions import threshold_label


def count_by(df: DataFrame, keys: str | Sequence[str], out: str = "count") -> DataFrame:
    """Rows per distinct key, as the keys plus ``out: bigint``.

    Keys compare exactly (strings byte for byte) and a NULL key is a group of
    its own.  Spark plans this as a partial aggregate before the shuffle and a
    final one after it, so even a key holding a third of all rows sends one
    partial count per map task rather than its rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if out.lower() in (key.lower() for key in keys):
        raise ValueError(f"output column {out!r} is also a key")
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def bucket_counts(
    df: DataFrame, col: str, threshold, below: str, otherwise: str, out: str = "band", count_out: str = "count"
) -> DataFrame:
    """Label every row against ``threshold`` and count each label.

    Only ``col`` is read from the input (the label is projected before the
    aggregate, so column pruning reaches the scan), and the shuffle carries at
    most two partial counts per map task.
    """
    labelled = df.select(threshold_label(col, threshold, below, otherwise).alias(out))
    return count_by(labelled, out, count_out)


def threshold_sweep(
    df: DataFrame,
    col: str,
    lowest: int,
    highest: int,
    out: str = "threshold",
    below: str = "below",
    otherwise: str = "otherwise",
) -> DataFrame:
    """For each whole threshold t in [lowest, highest]: rows with col < t and the rest.

    One pass over the data: every value is mapped to the first threshold
    above it, ``k = floor(col) + 1``, clamped to ``[lowest, highest + 1]``
    (NULL and NaN never fall below a threshold), and counted per ``k``.  That
    histogram has at most ``highest - lowest + 3`` rows whatever the input
    size, so the running sum over thresholds runs on a bounded table.  Every
    threshold appears, also when its count is zero.
    """
    if highest < lowest:
        raise ValueError("highest must not be below lowest")
    kind = df.select(col).schema[0].dataType
    exact = isinstance(kind, (IntegralType, DecimalType))
    value = F.col(col) if exact else F.col(col).cast("double")
    # Clamp before flooring, so no value -- however large -- leaves bigint;
    # inside the clamped range a double holds every whole threshold exactly.
    # Integers and decimals are compared in their own type, which loses no digit.
    low, high = (F.lit(bound if exact else float(bound)) for bound in (lowest - 1, highest))
    clamped = F.when(value < low, low).when(value >= high, high).otherwise(F.floor(value))
    first_above = clamped.cast("bigint") + F.lit(1)
    # greatest/least skip NULLs, so NULL is kept explicitly; NaN is not below
    # any threshold and goes with the values above them all.
    first_above = (
        F.when(value.isNull(), F.lit(None).cast("bigint"))
        .when(F.lit(False) if exact else F.isnan(value), F.lit(highest + 1))
        .otherwise(first_above)
    )
    hist = (
        df.select(first_above.alias("key"))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("is_threshold", F.lit(False))
    )
    thresholds = (
        df.sparkSession.range(lowest, highest + 1)
        .select(F.col("id").alias("key"), F.lit(0).cast("bigint").alias("n"), F.lit(True).alias("is_threshold"))
    )
    # A single-partition window, on purpose: it sees at most twice the number
    # of thresholds plus three rows, never the input rows.
    ordered = Window.orderBy(F.col("key").asc_nulls_last(), F.col("is_threshold").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(F.lit(0))
    swept = hist.unionByName(thresholds).select(
        "key",
        "is_threshold",
        F.sum("n").over(ordered).alias("below_n"),
        F.sum("n").over(whole).alias("total_n"),
    )
    return swept.where("is_threshold").select(
        F.col("key").cast("int").alias(out),
        F.col("below_n").cast("bigint").alias(below),
        (F.col("total_n") - F.col("below_n")).cast("bigint").alias(otherwise),
    )


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str | Column] = ()) -> DataFrame:
    """The first ``n`` rows, as a bounded DataFrame for the caller to show.

    With ``order_by`` the result is repeatable: Spark plans a top-k
    (``TakeOrderedAndProject``) that keeps ``n`` rows per task and merges
    them, never sorting the whole table.  Ascending order puts NULLs first
    and compares strings by their UTF-8 bytes.  Without ``order_by`` any
    ``n`` rows may come back.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
