"""Load stamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def stamp_value(at: datetime | None = None) -> Column:
    """The instant to stamp rows with, as a ``TIMESTAMP`` column.

    ``None`` stamps with the start time of the query that evaluates it:
    Spark folds ``current_timestamp()`` to one literal per action, so every
    row and partition of one write carries the same value, and the next
    action takes a new one.  A fixed ``at`` must carry a time zone so the
    stamp is an unambiguous instant.
    """
    if at is None:
        return F.current_timestamp()
    if at.tzinfo is None:
        raise ValueError("a fixed stamp must be timezone-aware")
    return F.lit(at).cast("timestamp")


def utc_day(col: str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))
