"""Typing people rows landed as delimited text.

Landed lines carry every field as text and each file starts with a header
line.  The load keeps each distinct valid line once with its age typed as
INT; lines whose age is not a plain 32-bit integer go to a quarantine with
their raw text.  See :mod:`strata.functions.text` for the exact rule.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from strata.jobs.people import AGE_THRESHOLD, EXPERIENCED, YOUNG, label_age_groups
from strata.jobs.stamps import load_instant
from strata.operators import (
    LINE_STATUS,
    bucket_counts,
    landed_file_summary,
    load_landed_text,
    split_landed_lines,
    stamp_rows,
)
from strata.operators.landed_text import rejects_view, typed_view
from strata.plans import Layer, refresh_layers
from strata.session import work_folder
from strata.sources import read_table
from strata.streaming import landed_stream, latest_rows_stream, read_latest
from strata.streaming.landed_text import checked_schema

# The header line of every landed people file, field by field.
PEOPLE_LINE_HEADER = {"name": "name", "age": "age", "role": "role"}
# Landed fields that must parse as integers, with their declared type.
PEOPLE_INT_FIELDS = {"age": "int"}
PEOPLE_LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("name", StringType()),
        StructField("age", StringType()),
        StructField("role", StringType()),
    ]
)
PEOPLE_LINE_COLUMNS = PEOPLE_LINE_SCHEMA.names

# Lines of people_lines that are not header lines, once each, with the
# trimmed age text; shared by the load, quarantine and report below.
_CHECKED_LINES_SQL = """
WITH lines AS (
  SELECT DISTINCT file_name, line_no, name, age, role FROM people_lines
  WHERE NOT (name IS NOT DISTINCT FROM 'name' AND age IS NOT DISTINCT FROM 'age'
             AND role IS NOT DISTINCT FROM 'role')
), checked AS (
  SELECT *, trim(age, ' ' || chr(9)) AS age_text FROM lines
), typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(age_text, '[+-]?[0-9]+') THEN TRY_CAST(age_text AS INTEGER) END AS age_value,
         age IS NULL OR age_text = '' OR
         (regexp_full_match(age_text, '[+-]?[0-9]+') AND TRY_CAST(age_text AS INTEGER) IS NOT NULL) AS is_valid
  FROM checked
)
"""

PEOPLE_TEXT_LOAD_SQL = (
    _CHECKED_LINES_SQL + "SELECT file_name, line_no, name, age_value AS age, role FROM typed WHERE is_valid"
)
PEOPLE_TEXT_REJECTS_SQL = (
    _CHECKED_LINES_SQL + "SELECT file_name, line_no, name, age, role FROM typed WHERE NOT is_valid"
)
PEOPLE_TEXT_AGE_GROUPS_SQL = (
    _CHECKED_LINES_SQL
    + "SELECT CASE WHEN age_value < 30 THEN 'Young' ELSE 'Experienced' END AS age_group, count(*) AS count "
    + "FROM typed WHERE is_valid GROUP BY 1"
)


def load_people_lines(spark: SparkSession, tables_dir: str, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Type people_lines once; return (load, quarantine) as stored under ``folder``."""
    folder = folder or work_folder(spark, "people_text_load")
    lines = read_table(spark, tables_dir, "people_lines").select(*PEOPLE_LINE_COLUMNS)
    return load_landed_text(lines, folder, PEOPLE_INT_FIELDS, PEOPLE_LINE_HEADER)


def people_text_load(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The valid landed people lines, typed, each distinct line once."""
    return load_people_lines(spark, tables_dir, folder)[0]


def people_text_rejects(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The quarantine: distinct landed lines whose age is not a valid INT, as raw text."""
    return load_people_lines(spark, tables_dir, folder)[1]


def people_text_age_report(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Age-group counts over the typed load; rejected lines are not counted."""
    load, _ = load_people_lines(spark, tables_dir, folder)
    return bucket_counts(load, "age", AGE_THRESHOLD, YOUNG, EXPERIENCED, out="age_group")


def people_lines_layers(at: datetime | None) -> list[Layer]:
    """Raw lines with a stamp, their check (split by status), typed silver."""
    raw = PEOPLE_LINE_COLUMNS + ["ts"]
    at = load_instant(at)
    return [
        Layer("bronze_people_lines", lambda src: stamp_rows(src, "ts", at)),
        Layer(
            "people_lines_checked",
            lambda bronze: split_landed_lines(bronze, PEOPLE_INT_FIELDS, PEOPLE_LINE_HEADER),
            partition_by=(LINE_STATUS,),
        ),
        Layer("silver_people_lines", lambda checked: label_age_groups(typed_view(checked, raw, PEOPLE_INT_FIELDS))),
    ]


PEOPLE_LINES_SILVER_SQL = (
    _CHECKED_LINES_SQL
    + "SELECT file_name, line_no, name, age_value AS age, role, TIMESTAMPTZ '2024-06-01 00:00:00+00' AS ts, "
    + "CASE WHEN age_value < 30 THEN 'Young' ELSE 'Experienced' END AS age_group FROM typed WHERE is_valid"
)


def people_lines_layer_refresh(
    spark: SparkSession, tables_dir: str, at: datetime | None = None, root: str | None = None
) -> DataFrame:
    """Refresh raw bronze, the checked lines and typed silver; return stored silver.

    The quarantine is the ``rejected`` partition of ``people_lines_checked``
    (see :func:`people_lines_quarantine`).
    """
    root = root or work_folder(spark, "people_lines_layers")
    lines = read_table(spark, tables_dir, "people_lines").select(*PEOPLE_LINE_COLUMNS)
    return refresh_layers(spark, lines, people_lines_layers(at), root)["silver_people_lines"]


def people_lines_quarantine(checked: DataFrame) -> DataFrame:
    """Rejected lines of a stored ``people_lines_checked`` layer, raw text and stamp."""
    return rejects_view(checked, PEOPLE_LINE_COLUMNS + ["ts"])


PEOPLE_LINES_FILE_SUMMARY_SQL = """
WITH per_line AS (
  SELECT file_name, line_no, name, age, role, count(*) AS copies FROM people_lines GROUP BY ALL
), marked AS (
  SELECT file_name, copies,
         (name IS NOT DISTINCT FROM 'name' AND age IS NOT DISTINCT FROM 'age'
          AND role IS NOT DISTINCT FROM 'role') AS is_header,
         (age IS NULL OR trim(age, ' ' || chr(9)) = '' OR
          (regexp_full_match(trim(age, ' ' || chr(9)), '[+-]?[0-9]+')
           AND TRY_CAST(trim(age, ' ' || chr(9)) AS INTEGER) IS NOT NULL)) AS is_valid
  FROM per_line
)
SELECT file_name, sum(copies) AS lines,
       coalesce(sum(copies) FILTER (WHERE is_header), 0) AS header_lines,
       count(*) FILTER (WHERE NOT is_header) AS distinct_lines,
       count(*) FILTER (WHERE NOT is_header AND is_valid) AS valid_lines,
       count(*) FILTER (WHERE NOT is_header AND NOT is_valid) AS rejected_lines
FROM marked GROUP BY file_name
"""


def people_lines_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed people file: lines, headers, distinct, valid and rejected lines.

    A file delivered twice shows ``lines`` above ``header_lines +
    distinct_lines``; the valid and rejected counts are what the typed load
    and the quarantine take from it.
    """
    lines = read_table(spark, tables_dir, "people_lines").select(*PEOPLE_LINE_COLUMNS)
    return landed_file_summary(lines, PEOPLE_INT_FIELDS, PEOPLE_LINE_HEADER)


def first_landings(deliveries: DataFrame) -> DataFrame:
    """When each landed file first arrived; a file delivered again keeps its first instant."""
    return deliveries.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))


CURRENT_ROSTER_SQL = (
    _CHECKED_LINES_SQL
    + """, arrived AS (SELECT file_name, min(landed_at) AS landed_at FROM people_deliveries GROUP BY file_name)
SELECT name, age_value AS age, role, file_name, line_no, landed_at
FROM typed LEFT JOIN arrived USING (file_name) WHERE is_valid
QUALIFY row_number() OVER (
  PARTITION BY name ORDER BY landed_at DESC NULLS LAST, file_name DESC NULLS LAST, line_no DESC NULLS LAST,
                             age_value DESC NULLS LAST, role DESC NULLS LAST) = 1
"""
)


ROSTER_SCHEMA = "name string, age int, role string, file_name string, line_no long, landed_at timestamp"


def people_roster_stream(
    spark: SparkSession, checked_path: str, deliveries: Callable[[SparkSession], DataFrame], root: str, checkpoint: str,
    processing_time: str | None = None, **limits: int,
) -> StreamingQuery:
    """Keep one current row per person name under ``root``: the line that arrived last.

    The stream follows the table of checked lines at ``checked_path``, whose
    rejected lines stay there as the quarantine.  ``deliveries`` reads when files
    landed; it is called for each micro-batch, so that new files have a time too.
    """
    schema = checked_schema(spark, PEOPLE_LINE_SCHEMA, PEOPLE_INT_FIELDS)
    valid = typed_view(landed_stream(spark, checked_path, schema, **limits), PEOPLE_LINE_COLUMNS, PEOPLE_INT_FIELDS)

    def arrived(batch: DataFrame) -> DataFrame:
        return batch.join(first_landings(deliveries(batch.sparkSession)), "file_name", "left")

    order = ["landed_at", "file_name", "line_no", "age", "role"]
    return latest_rows_stream(valid, "name", order, root, checkpoint, prepare=arrived, processing_time=processing_time)


def read_roster(spark: SparkSession, root: str) -> DataFrame:
    """The current row of each person name under ``root``."""
    return read_latest(spark, root, spark.createDataFrame([], ROSTER_SCHEMA).schema)
