"""Typing of rows landed as delimited text, with a quarantine.

Landed files arrive as raw text fields, a header line per file, and some
files arrive twice.  The typed load keeps every distinct valid line once;
lines whose integer fields do not parse exactly go to a quarantine with their
raw text, file name and line number.  Both come from one pass: the lines are
classified once and stored partitioned by status, and the load and the
quarantine are read back from their own partition.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import int_text_is_valid, int_text_value
from strata.sinks import parquet_overwrite
from strata.sources import parquet_scan

LINE_STATUS = "line_status"
VALID = "valid"
REJECTED = "rejected"
_TYPED_PREFIX = "typed__"


def is_header_line(header: Mapping[str, str]) -> Column:
    """True where every field of ``header`` equals its text (NULL-safe)."""
    cond = F.lit(True)
    for field, text in header.items():
        cond = cond & F.col(field).eqNullSafe(F.lit(text))
    return cond


def split_landed_lines(
    lines: DataFrame,
    int_fields: Mapping[str, str],
    header: Mapping[str, str] | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Distinct non-header lines, classified as valid or rejected.

    ``int_fields`` maps a raw text field to the integer type it must parse
    as (``"int"``, ``"bigint"``...); see :mod:`strata.functions.text` for the
    rule.  A header line -- every field of ``header`` equal to its text -- is
    dropped, neither loaded nor rejected.  Lines equal in every column count
    once (pass ``dedupe=False`` when the caller already de-duplicated).  The
    result keeps the raw columns and adds ``typed__<field>`` for each integer
    field and ``line_status``.

    The header filter runs before the de-duplication so fewer rows shuffle;
    the de-duplication hashes whole lines, so a key that dominates one field
    (a default name, say) still spreads over all partitions.
    """
    if header:
        lines = lines.where(~is_header_line(header))
    if dedupe:
        lines = lines.dropDuplicates()
    valid = F.lit(True)
    typed = []
    for field, type_name in int_fields.items():
        valid = valid & int_text_is_valid(field, type_name)
        typed.append(int_text_value(field, type_name).alias(_TYPED_PREFIX + field))
    status = F.when(valid, F.lit(VALID)).otherwise(F.lit(REJECTED)).alias(LINE_STATUS)
    return lines.select("*", *typed, status)


def typed_view(classified: DataFrame, raw_columns: list[str], int_fields: Mapping[str, str]) -> DataFrame:
    """The valid lines with their integer fields typed, in the raw column order."""
    cols = [F.col(_TYPED_PREFIX + c).alias(c) if c in int_fields else F.col(c) for c in raw_columns]
    return classified.where(F.col(LINE_STATUS) == VALID).select(*cols)


def rejects_view(classified: DataFrame, raw_columns: list[str]) -> DataFrame:
    """The rejected lines, every field as landed."""
    return classified.where(F.col(LINE_STATUS) == REJECTED).select(*raw_columns)


def load_landed_text(
    lines: DataFrame,
    folder: str,
    int_fields: Mapping[str, str],
    header: Mapping[str, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Classify landed lines once, store them and return (load, quarantine).

    The classified lines are written to ``folder`` partitioned by
    ``line_status`` (one write job, at most two files per task); the load and
    the quarantine are fresh reads of their partitions, so later queries
    never recompute the classification and partition pruning reads only the
    status they need.
    """
    raw_columns = list(lines.columns)
    classified = split_landed_lines(lines, int_fields, header)
    parquet_overwrite(classified, folder, partition_by=[LINE_STATUS])
    stored = parquet_scan(lines.sparkSession, folder, schema=classified.schema)
    return typed_view(stored, raw_columns, int_fields), rejects_view(stored, raw_columns)


def landed_file_summary(
    lines: DataFrame,
    int_fields: Mapping[str, str],
    header: Mapping[str, str] | None = None,
    file_col: str = "file_name",
) -> DataFrame:
    """Per landed file: lines, header lines, distinct lines, valid and rejected.

    ``lines`` counts every landed line, repeats and headers included;
    ``distinct_lines`` counts distinct non-header lines, which split into
    ``valid_lines`` and ``rejected_lines`` by the typed-load rule.  Two
    aggregates: whole lines first (spreading any one file over all
    partitions), then files, each partial before its shuffle.
    """
    per_line = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies"))
    is_header = is_header_line(header) if header else F.lit(False)
    valid = F.lit(True)
    for field, type_name in int_fields.items():
        valid = valid & int_text_is_valid(field, type_name)
    marked = per_line.select(file_col, "copies", is_header.alias("is_header"), valid.alias("is_valid"))
    body = ~F.col("is_header")
    return marked.groupBy(file_col).agg(
        F.sum("copies").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("is_header"), F.col("copies"))), F.lit(0)).alias("header_lines"),
        F.count(F.when(body, True)).alias("distinct_lines"),
        F.count(F.when(body & F.col("is_valid"), True)).alias("valid_lines"),
        F.count(F.when(body & ~F.col("is_valid"), True)).alias("rejected_lines"),
    )
