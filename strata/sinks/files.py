"""Overwrites of Parquet folders and of tables in other formats.

An overwrite of a file path first deletes what is there.  When the DataFrame
being written reads that same path, Spark deletes its input and then fails,
losing the data.  Every write here first refuses such a plan, comparing the
target with the folders and files that the plan's scans read, also those in
subqueries and behind a cached DataFrame.  Inputs that are not files (such as a
JDBC source) are not checked.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.errors import FormatUnavailableError, SelfOverwriteError

log = logging.getLogger(__name__)

_MISSING_SOURCE = "DATA_SOURCE_NOT_FOUND"


def _read_paths(df: DataFrame) -> list[str]:
    """Full URIs of the folders and files that a plan reads, subqueries and cached inputs included."""
    plan = df._jdf.queryExecution().analyzed()
    plans, found = [plan], []
    inner = plan.subqueriesAll()
    plans += [inner.apply(k) for k in range(inner.size())]
    for plan in plans:
        leaves = plan.collectLeaves()
        for leaf in (leaves.apply(k) for k in range(leaves.size())):
            if leaf.getClass().getSimpleName() == "LogicalRelation" and hasattr(leaf.relation(), "location"):
                roots = leaf.relation().location().rootPaths()
                found += [roots.apply(k).toString() for k in range(roots.size())]
    return found


def _under(path: str, root: str) -> bool:
    return path == root or path.startswith(root.rstrip("/") + "/")


def assert_not_reading(df: DataFrame, path: str) -> None:
    """Raise :class:`SelfOverwriteError` when ``df`` reads at, below or above ``path``.

    The paths are compared as the session's file systems name them, so a plain
    path matches the full URI of the same folder.
    """
    spark = df.sparkSession
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target = target.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(target).toString()
    for read in _read_paths(df):
        if _under(read, target) or _under(target, read):
            raise SelfOverwriteError(f"refusing to overwrite {path}: the data being written reads {read}")


def parquet_overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Replace everything at ``path`` with the rows of ``df`` as Parquet.

    Rows and schema are both replaced; an empty input leaves an empty table
    with its columns.  A plan that reads the target is refused before
    anything is deleted.  Returns ``path``.
    """
    assert_not_reading(df, path)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_partitions(df: DataFrame, path: str, column: str, held: Sequence, gone: Sequence = ()) -> str:
    """Replace some partitions of a Parquet table and leave all others as they are.

    ``df`` holds all rows of the partitions whose ``column`` is in ``held``;
    those in ``gone`` are left without rows.  Repeating a call that failed
    part way gives the same table.  Rows are gathered by partition first, so
    that each one gets few files; adaptive execution splits large ones.
    Returns ``path``.
    """
    assert_not_reading(df, path)
    rows = df.where(F.col(column).isin(*held)).hint("rebalance", column)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    for value in gone:
        df.drop(column).where(F.lit(False)).write.mode("overwrite").parquet(f"{path}/{column}={value}")
    return path


def _missing_source(exc: BaseException) -> bool:
    return _MISSING_SOURCE in str(exc)


def table_overwrite(df: DataFrame, path: str, fmt: str = "delta", fallback: str | None = None) -> str:
    """Replace the contents of the table at ``path`` and return the format used.

    ``fmt`` is normally a transactional table format, whose overwrite is
    atomic.  When its connector is not installed Spark fails while planning,
    before anything is written.  That failure is raised as
    :class:`FormatUnavailableError` unless ``fallback`` names another format,
    in which case the table is written in that format, a warning is logged and
    the fallback is returned.  The environment variable
    ``STRATA_TABLE_FALLBACK`` names one for a whole installation.  Any other
    failure propagates unchanged.
    """
    fallback = fallback or os.environ.get("STRATA_TABLE_FALLBACK")
    assert_not_reading(df, path)
    try:
        df.write.format(fmt).mode("overwrite").save(path)
        log.info("wrote %s as %r", path, fmt)
        return fmt
    except Exception as exc:
        if not _missing_source(exc):
            raise
        if fallback is None:
            raise FormatUnavailableError(f"no connector for format {fmt!r}; nothing was written to {path}") from exc
    log.warning("format %r is not installed; writing %s as %r", fmt, path, fallback)
    df.write.format(fallback).mode("overwrite").save(path)
    return fallback
