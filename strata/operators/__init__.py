"""DataFrame -> DataFrame operators.

Each operator only adds to the logical plan; none triggers a Spark job.
"""

from strata.operators.columns import (
    bucket_by_threshold,
    derive_column,
    flag_below,
    rename_columns,
    scale_column,
    stamp_rows,
)
from strata.operators.landed_text import LINE_STATUS, landed_file_summary, load_landed_text, split_landed_lines
from strata.operators.sessions import sessions
from strata.operators.spans import joined_spans, within_spans
from strata.operators.summaries import bucket_counts, count_by, preview, threshold_sweep

__all__ = [
    "LINE_STATUS",
    "bucket_by_threshold",
    "bucket_counts",
    "count_by",
    "derive_column",
    "flag_below",
    "joined_spans",
    "landed_file_summary",
    "load_landed_text",
    "preview",
    "rename_columns",
    "scale_column",
    "sessions",
    "split_landed_lines",
    "stamp_rows",
    "threshold_sweep",
    "within_spans",
]
