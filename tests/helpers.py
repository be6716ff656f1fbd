"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import contextlib
import io
import math
from datetime import date, datetime, timezone
from decimal import Decimal


def norm_value(v):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", round(v, 6))
    if isinstance(v, Decimal):
        return ("f", round(float(v), 6))
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("v", v)


def multiset(rows) -> list:
    return sorted((tuple(norm_value(v) for v in r) for r in rows), key=repr)


def assert_same_rows(df, con, sql):
    """Spark DataFrame ``df`` equals DuckDB ``sql`` as a multiset, columns by name."""
    rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    got, want = multiset(df.collect()), multiset(rel.fetchall())
    assert len(got) == len(want)
    assert got == want


def physical_plan(df) -> str:
    """The physical plan as ``DataFrame.explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()
