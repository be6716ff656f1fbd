"""Scaling of integer and fractional columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DataType, IntegerType, LongType, ShortType

# Inclusive value ranges of Spark's integral types.
_INT_RANGES = {
    ByteType: (-(2**7), 2**7 - 1),
    ShortType: (-(2**15), 2**15 - 1),
    IntegerType: (-(2**31), 2**31 - 1),
    LongType: (-(2**63), 2**63 - 1),
}


def _ceil_div(p: int, q: int) -> int:
    return -((-p) // q)


def safe_input_range(dtype: DataType, factor: int) -> tuple[int, int]:
    """Inclusive range of inputs whose product with ``factor`` fits ``dtype``."""
    lo, hi = _INT_RANGES[type(dtype)]
    if factor > 0:
        low, high = _ceil_div(lo, factor), hi // factor
    else:
        low, high = _ceil_div(hi, factor), lo // factor
    return max(low, lo), min(high, hi)


def scaled(col: str | Column, factor, dtype: DataType | None = None, checked: bool = True) -> Column:
    """``col * factor`` keeping the column's type.

    Under ANSI mode Spark already raises ``ARITHMETIC_OVERFLOW`` when an
    integer product leaves its type.  With ``checked`` and a known integral
    ``dtype`` the bound is also tested explicitly, so the product fails rather
    than wraps even in a session that runs without ANSI mode.  NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    product = c * F.lit(factor)
    if dtype is None or type(dtype) not in _INT_RANGES:
        return product
    if not isinstance(factor, int) or isinstance(factor, bool):
        raise TypeError("an integral column can only be scaled by an int factor")
    if not checked or factor in (0, 1):
        return product.cast(dtype)
    low, high = safe_input_range(dtype, factor)
    in_range = c.between(F.lit(low).cast(dtype), F.lit(high).cast(dtype))
    overflow = F.raise_error(
        F.concat(F.lit("ARITHMETIC_OVERFLOW: "), c.cast("string"), F.lit(f" * {factor} leaves {dtype.simpleString()}"))
    )
    return F.when(c.isNull() | in_range, product.cast(dtype)).otherwise(overflow.cast(dtype))
