"""Threshold tests and two-way labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def below_threshold(col: str | Column, threshold) -> Column:
    """``col < threshold`` as a nullable boolean.

    SQL comparison semantics apply: a value equal to the threshold is not
    below it, NULL gives NULL, and NaN is not below any number.
    """
    return _col(col) < F.lit(threshold)


def threshold_label(col: str | Column, threshold, below: str, otherwise: str) -> Column:
    """Two-way label: ``below`` where ``col < threshold``, else ``otherwise``.

    Everything that is not strictly below the threshold takes ``otherwise``:
    the threshold itself, NULL and NaN included, so an unknown value lands in
    the upper bucket.  The result is never NULL.
    """
    return F.when(below_threshold(col, threshold), F.lit(below)).otherwise(F.lit(otherwise))
