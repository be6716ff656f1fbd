"""Incremental layers with Structured Streaming.

The streaming layers compute the same rows as the batch ones, but take
landed files as they arrive.  Each query keeps its progress in a checkpoint
folder on shared storage and writes through the file sink, whose commit log
makes every micro-batch land exactly once, also when a query is stopped or
an executor is lost and the query restarted.
"""

from strata.streaming.layers import (
    bronze_stream,
    landed_stream,
    run_until_caught_up,
    silver_stream,
    stream_layer,
)
from strata.streaming.landed_text import checked_lines_stream, latest_rows_stream, read_checked_lines, read_latest

__all__ = [
    "bronze_stream",
    "checked_lines_stream",
    "landed_stream",
    "latest_rows_stream",
    "read_checked_lines",
    "read_latest",
    "run_until_caught_up",
    "silver_stream",
    "stream_layer",
]
