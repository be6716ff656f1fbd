"""Stored inputs: Parquet folders and tables in other formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.errors import FormatMismatchError, SchemaMismatchError


def table_path(tables_dir: str, name: str) -> str:
    """Location of the stored table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` from a folder of Parquet tables."""
    return parquet_scan(spark, table_path(tables_dir, name))


def parquet_scan(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet folder or file with the schema stored in its footers.

    Selecting ``columns`` here, or any later projection, prunes the scan to
    those columns; filters on the result are pushed into the reader.  A
    missing path raises ``PATH_NOT_FOUND`` when the scan is planned.
    Columns read back as nullable.

    With ``schema``, the one the table was written with, a partition column
    keeps its type (text ``007`` stays text) and its place, and a partitioned
    table without rows, which has no data files, reads as empty.
    """
    if schema is not None:
        return spark.read.schema(schema).parquet(path).select(*(columns or [f"`{c}`" for c in schema.names]))
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


# File formats Spark recognises by the extension its writers give data files.
_EXTENSION_FORMATS = {"parquet": "parquet", "orc": "orc", "csv": "csv", "json": "json", "avro": "avro"}
# Compression suffixes that may follow the format's extension.
_COMPRESSION_SUFFIXES = {"gz", "bz2", "snappy", "lz4", "zst", "deflate", "xz"}


def _file_format(file_name: str) -> str | None:
    parts = file_name.rsplit("/", 1)[-1].lower().split(".")
    while len(parts) > 1 and parts[-1] in _COMPRESSION_SUFFIXES:
        parts.pop()
    return _EXTENSION_FORMATS.get(parts[-1]) if len(parts) > 1 else None


def table_scan(spark: SparkSession, path: str, fmt: str = "delta") -> DataFrame:
    """Latest state of the table stored at ``path`` in format ``fmt``.

    Reading files in the wrong plain-file format can succeed silently (Parquet
    read as CSV is just text), so a file-based read whose data files carry
    another format's extension raises :class:`FormatMismatchError`.  Table
    formats with their own log, such as Delta, check themselves.
    """
    df = spark.read.format(fmt).load(path)
    if fmt in _EXTENSION_FORMATS:
        # The file of one row tells, however many files there are.
        for row in df.select("_metadata.file_name").head(1):
            found = _file_format(row.file_name)
            if found is not None and found != fmt:
                raise FormatMismatchError(f"{path} holds {found} files; it cannot be read as {fmt}")
    return df


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table and hold it to a declared schema, coercing nothing.

    Every declared column must be stored under that name with exactly that
    type (nullability aside); otherwise :class:`SchemaMismatchError` is
    raised before any data is read.  The result has the declared columns in
    the declared order.
    """
    df = parquet_scan(spark, path)
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"{field.name}: missing")
        elif stored[field.name] != field.dataType:
            found, declared = stored[field.name].simpleString(), field.dataType.simpleString()
            problems.append(f"{field.name}: stored {found}, declared {declared}")
    if problems:
        raise SchemaMismatchError(f"{path}: " + "; ".join(problems))
    return df.select(*schema.fieldNames())
