"""The instant that a job stamps its rows with."""

from __future__ import annotations

import os
from datetime import datetime, timezone


def load_instant(at: datetime | None = None) -> datetime:
    """``at``, or else the start of the run, fixed once for all its layers and actions.

    The environment variable ``SOURCE_DATE_EPOCH`` (seconds since 1970) stands
    in for the clock where reruns must store identical tables.
    """
    if at is not None:
        return at
    fixed = os.environ.get("SOURCE_DATE_EPOCH")
    return datetime.fromtimestamp(int(fixed), timezone.utc) if fixed else datetime.now(timezone.utc)
