"""The role of each person over time, from landed people files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.jobs.people_text import PEOPLE_LINE_HEADER, PEOPLE_LINE_SCHEMA
from strata.streaming.history import history_stream
from strata.streaming.layers import landed_stream

PEOPLE_DAY = r"^landing/people/([0-9]{4}-[0-9]{2}-[0-9]{2})/"

ROLE_HISTORY_SQL = r"""
WITH dated AS (
  SELECT name, role, file_name, line_no,
         TRY_CAST(regexp_extract(file_name, '^landing/people/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS day
  FROM people_lines
  WHERE NOT (name IS NOT DISTINCT FROM 'name' AND age IS NOT DISTINCT FROM 'age' AND role IS NOT DISTINCT FROM 'role')
), daily AS (
  SELECT name, day, role FROM dated WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY name, day ORDER BY file_name DESC, line_no DESC NULLS LAST, role DESC NULLS LAST) = 1
), starts AS (
  SELECT * FROM daily
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY day) = 1 OR role IS DISTINCT FROM lag(role) OVER (PARTITION BY name ORDER BY day)
)
SELECT name, role, day AS valid_from, lead(day) OVER (PARTITION BY name ORDER BY day) AS valid_to FROM starts
"""


def dated_roles(lines: DataFrame) -> DataFrame:
    """Landed lines but for headers, with the ``day`` of their file's path, NULL without a valid date."""
    header = F.lit(True)
    for column, text in PEOPLE_LINE_HEADER.items():
        header &= F.col(column).eqNullSafe(F.lit(text))
    day = F.try_to_timestamp(F.nullif(F.regexp_extract("file_name", PEOPLE_DAY, 1), F.lit("")), F.lit("yyyy-MM-dd")).cast("date")
    return lines.where(~header).select("name", "role", "file_name", "line_no", day.alias("day"))


def role_history_stream(
    spark: SparkSession, landing_dir: str, root: str, checkpoint: str,
    max_files_per_trigger: int | None = None, processing_time: str | None = None,
) -> StreamingQuery:
    """Keep everybody's roles under ``root`` up to date while people files land, in any order.

    A name's role on a day is that of the last line about it, by file name, line
    number and role.  A late file corrects the past.
    """
    lines = landed_stream(spark, landing_dir, PEOPLE_LINE_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    return history_stream(
        dated_roles(lines), root, checkpoint, "name", "role", ["file_name", "line_no"], processing_time=processing_time
    )
