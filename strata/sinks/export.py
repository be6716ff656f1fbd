"""Exporting stored tables as plain files for inspection elsewhere."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.concurrent import run_side_by_side
from strata.sinks.files import assert_not_reading

# Timestamps in exported text files: ISO 8601 with microseconds and offset.
EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Text keeps its blanks and line breaks, and NULL is told apart from empty text.
# Reading with the same options gives back what was stored.
CSV_OPTIONS = {
    "header": True,
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
}
EXPORT_SCHEMA = "table_name string, export_format string, export_path string, rows bigint"


def export_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], export_dir: str, fmt: str = "csv"
) -> DataFrame:
    """Write each table as ``fmt`` part files under ``export_dir/<name>``.

    The executors write the part files in parallel, and the tables are
    written side by side; nothing passes through the driver.  CSV files are
    written with :data:`CSV_OPTIONS` and ISO 8601 timestamps.  Each table's rows are counted while
    it is written (an observed metric), so no export is read back.  Returns
    one row per table: its name, the format, the path and the rows written.
    """

    def export(name: str, table: DataFrame) -> tuple[str, str, str, int]:
        path = f"{export_dir.rstrip('/')}/{name}"
        assert_not_reading(table, path)
        seen = Observation(f"export_{name}_{uuid.uuid4().hex[:8]}")
        writer = table.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(fmt)
        if fmt == "csv":
            writer = writer.options(timestampFormat=EXPORT_TIMESTAMP_FORMAT, **CSV_OPTIONS)
        writer.save(path)
        return name, fmt, path, seen.get["rows"]

    done = run_side_by_side({name: (lambda n=name, t=table: export(n, t)) for name, table in tables.items()})
    return spark.createDataFrame([done[name] for name in tables], EXPORT_SCHEMA)
