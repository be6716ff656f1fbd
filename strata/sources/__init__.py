"""Inputs: generated sequences, literal rows and stored tables."""

from strata.sources.files import parquet_scan, read_declared, read_table, table_path, table_scan
from strata.sources.generated import inline_rows, range_source, sized_range, stamped_sequence

__all__ = [
    "inline_rows",
    "parquet_scan",
    "range_source",
    "read_declared",
    "read_table",
    "sized_range",
    "stamped_sequence",
    "table_path",
    "table_scan",
]
