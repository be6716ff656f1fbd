"""Outputs: guarded overwrites of folders and tables, and catalog publishing."""

from strata.sinks.catalog import check_identifier, publish_tables, qualified_name
from strata.sinks.clustered import clustered_overwrite
from strata.sinks.export import EXPORT_TIMESTAMP_FORMAT, export_tables
from strata.sinks.files import assert_not_reading, parquet_overwrite, replace_partitions, table_overwrite
from strata.sinks.versions import (
    Version,
    commit_versions,
    current_versions,
    format_available,
    read_version,
    write_version,
)

__all__ = [
    "EXPORT_TIMESTAMP_FORMAT",
    "export_tables",
    "Version",
    "assert_not_reading",
    "check_identifier",
    "clustered_overwrite",
    "commit_versions",
    "current_versions",
    "format_available",
    "parquet_overwrite",
    "publish_tables",
    "qualified_name",
    "read_version",
    "replace_partitions",
    "table_overwrite",
    "write_version",
]
