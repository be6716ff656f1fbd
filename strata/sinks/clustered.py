"""Store tables so that lookups in either of two columns skip most files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sinks.files import parquet_overwrite

#: Equal shares that each column's values are dealt into, as a power of two.
SHARE_BITS = 5


def _share(df: DataFrame, column: str) -> Column:
    """In which of the equal shares of its column a value lies; NULL is in the first."""
    kind = dict(df.dtypes)[column]
    value = F.unix_date(F.to_date(column)) if kind.startswith(("date", "timestamp")) else F.col(column)
    steps = [k / (1 << SHARE_BITS) for k in range(1, 1 << SHARE_BITS)]
    edges = df.select(F.percentile_approx(value.cast("double"), steps, 10_000).alias("edges")).first().edges or []
    return F.size(F.filter(F.lit(sorted(set(edges))).cast("array<double>"), lambda edge: edge < value.cast("double"))) if edges else F.lit(0)


def curve_place(one: Column, two: Column) -> Column:
    """Place on a Z-shaped curve through a square grid: the bits of both numbers by turns."""
    place = F.lit(0)
    for bit in range(SHARE_BITS):
        for side, number in enumerate((one, two)):
            place = place.bitwiseOR(F.shiftleft(F.shiftright(number.cast("int"), bit).bitwiseAND(F.lit(1)), 2 * bit + side))
    return place


def clustered_overwrite(df: DataFrame, path: str, one: str, two: str, files: int, tie: str) -> str:
    """Replace the table at ``path`` by ``df`` in about ``files`` files that are narrow in both ``one`` and ``two``.

    Rows follow a curve over equal shares of both columns, and each file holds one
    stretch of it, so the ranges in the files' footers rule out most of them for a
    value of either column.  Rows in the same place are split by ``tie``, so no
    value can make a file much larger than the others.  Columns are numbers, dates or
    times.  Returns ``path``.
    """
    place = curve_place(_share(df, one), _share(df, two))
    ordered = df.withColumn("_place", place).repartitionByRange(files, "_place", tie).drop("_place")
    return parquet_overwrite(ordered, path)
