"""Publishing stored tables by name in a catalog schema.

Publishing registers each stored folder as an external table: only metadata
is written, so publishing a 100 TB layer costs the same as a small one, and
dropping the registration never deletes the data.  Re-publishing replaces the
registration, which then points at the newest folder.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

from strata.errors import InvalidNameError

_IDENTIFIER = re.compile(r"[A-Za-z0-9_]+")
_FORMAT = re.compile(r"[A-Za-z0-9_.]+")


def check_identifier(name: str | None, what: str = "schema") -> str:
    """Return ``name`` if it holds only letters, digits and underscores."""
    if name is None or not _IDENTIFIER.fullmatch(name):
        raise InvalidNameError(
            f"INVALID_SCHEMA_OR_RELATION_NAME: {what} name {name!r} may only contain letters, digits and _"
        )
    return name


def qualified_name(schema: str, table: str, catalog: str | None = None) -> str:
    parts = ([catalog] if catalog else []) + [schema, table]
    return ".".join(f"`{p}`" for p in parts)


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_tables(
    spark: SparkSession,
    tables: Mapping[str, str],
    schema: str | None,
    fmt: str = "parquet",
    catalog: str | None = None,
    location: str | None = None,
) -> dict[str, str]:
    """Register stored tables by name in ``[catalog.]schema``.

    ``tables`` maps a table name to the path it is stored at.  Every name is
    validated before anything is created, so an invalid schema name (a
    hyphen, say, or NULL) fails before publishing.  The schema is created
    when missing, at ``location`` if given.  Each table's earlier
    registration is replaced.  When the columns are unchanged the table is
    pointed at the new folder in one step (``ALTER TABLE ... SET LOCATION``),
    so readers never find the name missing; otherwise it is dropped and
    created again.  Returns table name -> qualified name, ready for
    ``spark.table``.
    """
    if not _FORMAT.fullmatch(fmt):
        raise InvalidNameError(f"format {fmt!r} is not a data source name")
    check_identifier(schema, "schema")
    if catalog is not None:
        check_identifier(catalog, "catalog")
    for name in tables:
        check_identifier(name, "table")
    prefix = f"`{catalog}`." if catalog else ""
    ddl = f"CREATE SCHEMA IF NOT EXISTS {prefix}`{schema}`"
    if location:
        ddl += f" LOCATION {_sql_string(location)}"
    spark.sql(ddl)
    published = {}
    for name, path in tables.items():
        full = qualified_name(schema, name, catalog)
        if _same_columns(spark, full, path, fmt):
            spark.sql(f"ALTER TABLE {full} SET LOCATION {_sql_string(path)}")
            spark.sql(f"REFRESH TABLE {full}")
        else:
            spark.sql(f"DROP TABLE IF EXISTS {full}")
            spark.sql(f"CREATE TABLE {full} USING {fmt} LOCATION {_sql_string(path)}")
            if _is_partitioned(spark, full):
                spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")
        published[name] = full
    return published


def _is_partitioned(spark: SparkSession, full: str) -> bool:
    return any(column.isPartition for column in spark.catalog.listColumns(full.replace("`", "")))


def _same_columns(spark: SparkSession, full: str, path: str, fmt: str) -> bool:
    """Whether ``full`` exists with the names and types of the data at ``path``."""
    # The catalog lists partitions by folder, so a partitioned table is registered anew.
    if not spark.catalog.tableExists(full.replace("`", "")) or _is_partitioned(spark, full):
        return False
    registered = [(f.name, f.dataType) for f in spark.table(full).schema.fields]
    stored = [(f.name, f.dataType) for f in spark.read.format(fmt).load(path).schema.fields]
    return registered == stored
