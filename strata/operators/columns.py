"""Column-level operators: rename, derive, flag, label, stamp and scale.

They are narrow transformations: each becomes one ``Project`` that Catalyst
collapses with its neighbours, with no shuffle and no Python evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame

from strata.errors import ColumnExistsError
from strata.functions import below_threshold, scaled, stamp_value, threshold_label


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column by position, keeping values and types.

    A number of names other than the number of columns raises Spark's
    ``ASSIGNMENT_ARITY_MISMATCH`` error.
    """
    return df.toDF(*names)


def derive_column(df: DataFrame, out: str, expr: Column, replace: bool = False) -> DataFrame:
    """Append ``expr`` as column ``out``, keeping every row.

    Spark's ``withColumn`` silently replaces a column of the same name (names
    compare without case).  Here that is refused unless ``replace`` is set,
    so a derived column can never overwrite data by accident -- for example a
    load stamp named ``ts`` on a table whose event time is already ``ts``.
    """
    taken = [c for c in df.columns if c.lower() == out.lower()]
    if taken and not replace:
        raise ColumnExistsError(f"column {taken[0]!r} already exists; pass replace=True to replace it with {out!r}")
    # withColumn replaces a same-named column in place, under the new name,
    # and evaluates expr against the old one, so expr may read it.
    return df.withColumn(out, expr)


def flag_below(df: DataFrame, col: str, threshold, out: str, replace: bool = False) -> DataFrame:
    """Append ``out = col < threshold`` (NULL where ``col`` is NULL)."""
    return derive_column(df, out, below_threshold(col, threshold), replace)


def bucket_by_threshold(
    df: DataFrame, col: str, threshold, below: str, otherwise: str, out: str, replace: bool = False
) -> DataFrame:
    """Append a two-way label of ``col`` against ``threshold``.

    Rows strictly below get ``below``; all others, the threshold itself, NULL
    and NaN included, get ``otherwise``.
    """
    return derive_column(df, out, threshold_label(col, threshold, below, otherwise), replace)


def stamp_rows(df: DataFrame, out: str = "ts", at: datetime | None = None, replace: bool = False) -> DataFrame:
    """Append a load stamp: ``at``, or the start time of the writing action.

    With the wall clock the stamp is fixed when the plan runs, not when it is
    built, and changes on every action; store the stamped table and read it
    back when later steps must see the same instant.
    """
    return derive_column(df, out, stamp_value(at), replace)


def scale_column(df: DataFrame, col: str, factor, out: str, replace: bool = False) -> DataFrame:
    """Append ``out = col * factor`` in the column's own type.

    An integral product that leaves its type raises ``ARITHMETIC_OVERFLOW``
    instead of wrapping, whatever the session's ANSI setting.
    """
    dtype = df.schema[col].dataType
    return derive_column(df, out, scaled(col, factor, dtype), replace)
