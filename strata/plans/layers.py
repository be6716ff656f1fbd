"""Named layers stored under one root and refreshed in order.

A layer is a name and a function from its upstream DataFrame to its own
rows.  A refresh computes each layer, overwrites its folder under the root,
and hands the *stored* table -- a fresh read, not the lazy plan -- to the
next layer.  Reading back what was stored is what keeps a load stamp taken
in bronze identical in silver, and it cuts the lineage between layers, so a
lost executor re-runs only the current layer's tasks.
"""

from __future__ import annotations

import logging
import os
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.errors import InvalidNameError, LayerFailedError
from strata.operators import stamp_rows
from strata.sinks import (
    commit_versions,
    current_versions,
    format_available,
    parquet_overwrite,
    read_version,
    table_overwrite,
    write_version,
)
from strata.sources import parquet_scan, table_scan

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Layer:
    """A stored table of a refresh: its name and how to build it from upstream."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    partition_by: tuple[str, ...] = ()


_LAYER_NAME = re.compile(r"[A-Za-z0-9_][A-Za-z0-9_-]*")


def layer_path(root: str, name: str) -> str:
    """Folder of layer ``name`` under ``root``; the name must be a plain folder name."""
    if not _LAYER_NAME.fullmatch(name):
        raise InvalidNameError(f"layer name {name!r} may only contain letters, digits, _ and -")
    return f"{root.rstrip('/')}/{name}"


def materialize(
    df: DataFrame, root: str, name: str, fmt: str = "parquet", partition_by: Sequence[str] = ()
) -> str:
    """Store ``df`` as the table ``name`` under ``root``, replacing it; return its path.

    Plain ``parquet`` is overwritten in place.  Any other ``fmt`` should be a
    transactional table format: a failed write leaves its readers the version
    before.  Where its connector is missing and ``STRATA_TABLE_FALLBACK`` names a
    file format, the table is kept as versions in that format, with the same
    guarantee; :func:`read_upstream` finds them by itself.
    """
    path = layer_path(root, name)
    fallback = os.environ.get("STRATA_TABLE_FALLBACK")
    if fmt == "parquet":
        parquet_overwrite(df, path, partition_by)
    elif fallback and not format_available(df.sparkSession, fmt):
        log.warning("format %r is not installed; keeping versions of %s as %r", fmt, path, fallback)
        commit_versions(df.sparkSession, root, {name: write_version(df, root, name, fallback, partition_by)})
    elif partition_by:
        raise ValueError(f"partitioned layers are not stored as {fmt}")
    else:
        table_overwrite(df, path, fmt)
    return path


def stored_format(spark: SparkSession, root: str, name: str, fmt: str) -> str:
    """The format that :func:`materialize` used for a table when it was asked for ``fmt``."""
    version = current_versions(spark, root).get(name) if fmt != "parquet" else None
    return version.fmt if version else fmt


def read_upstream(
    spark: SparkSession, root: str, name: str, fmt: str = "parquet", schema: StructType | None = None
) -> DataFrame:
    """The whole stored table ``name`` under ``root``, as a batch.

    A table that was never stored fails with ``PATH_NOT_FOUND``.  Partitioned
    Parquet tables need the ``schema`` they were written with, because folder
    names don't hold the types of partition columns.  With any other ``fmt``, the
    latest complete version is read, in the format it was stored in.
    """
    path = layer_path(root, name)
    if fmt == "parquet":
        return parquet_scan(spark, path, schema=schema)
    version = current_versions(spark, root).get(name)
    return read_version(spark, root, version) if version else table_scan(spark, path, fmt)


def bronze_ingest(
    source: DataFrame,
    root: str,
    name: str,
    stamp: str = "ts",
    at: datetime | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Land ``source`` unchanged plus a load stamp; return the stored table.

    Every row is kept, repeats and NULLs included.  A source that already has
    a column named ``stamp`` (in any case) is refused.
    """
    materialize(stamp_rows(source, stamp, at), root, name, fmt)
    return read_upstream(source.sparkSession, root, name, fmt)


def silver_enrich(
    spark: SparkSession,
    root: str,
    upstream: str,
    name: str,
    derive: Callable[[DataFrame], DataFrame],
    fmt: str = "parquet",
) -> DataFrame:
    """Build ``name`` from the stored ``upstream`` table; return the stored result."""
    materialize(derive(read_upstream(spark, root, upstream, fmt)), root, name, fmt)
    return read_upstream(spark, root, name, fmt)


def counted_layers(layers: Sequence[Layer]) -> tuple[list[Layer], dict[str, Observation]]:
    """The same layers, and for each one an observation of its ``rows``, filled when it is written."""
    counts = {layer.name: Observation(f"{layer.name}_{uuid.uuid4().hex[:8]}") for layer in layers}

    def counted(layer: Layer) -> Layer:
        rows = F.count(F.lit(1)).alias("rows")
        return replace(layer, build=lambda upstream: layer.build(upstream).observe(counts[layer.name], rows))

    return [counted(layer) for layer in layers], counts


def refresh_layers(
    spark: SparkSession,
    source: DataFrame,
    layers: Sequence[Layer],
    root: str,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Recompute every layer in order under ``root``; return the stored tables.

    The first layer is built from ``source``, each later one from the stored
    table before it.  Each refresh overwrites every layer, so refreshing
    again replaces rather than appends.  The first failing layer stops the
    refresh with :class:`LayerFailedError`; no later layer is written.  With a
    transactional ``fmt``, readers of a failed layer keep its last complete
    version.  A plain Parquet overwrite is not atomic, so a failed layer's folder
    may be empty or partial until the next refresh, which recomputes everything
    from the source.
    """
    stored: dict[str, DataFrame] = {}
    upstream = source
    for layer in layers:
        try:
            built = layer.build(upstream)
            materialize(built, root, layer.name, fmt, layer.partition_by)
        except Exception as exc:
            raise LayerFailedError(layer.name, exc) from exc
        upstream = read_upstream(spark, root, layer.name, fmt, built.schema if layer.partition_by else None)
        stored[layer.name] = upstream
    return stored
