"""Tables whose readers always see a complete version.

The tables under a root are written to new folders.  A small numbered record then
names the current folder of every table, and readers follow the latest complete
record.  So a write that fails leaves all tables as they were, and one record can
bring several tables forward at once.  Folders of earlier versions stay, for readers
that still use them.

    root/<table>/<version>/...    the files of one version
    root/_commits/<number>        which version of each table is current
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_COMMITTING = threading.Lock()


@dataclass(frozen=True)
class Version:
    """A complete copy of one table: its folder under the root, its format and its columns."""

    folder: str
    fmt: str
    columns: str


def _commits(spark: SparkSession, root: str):
    """The folder of commit records and its file system."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/_commits")
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def _latest(spark: SparkSession, root: str) -> tuple[int, dict[str, Version]]:
    """The highest number in use and the tables of the latest complete record."""
    folder, files = _commits(spark, root)
    if not files.exists(folder):
        return 0, {}
    numbers = sorted((int(f.getPath().getName()) for f in files.listStatus(folder) if f.getPath().getName().isdigit()), reverse=True)
    for number in numbers:
        record = spark._jvm.org.apache.hadoop.fs.Path(folder, f"{number:012d}")
        stream = files.open(record)
        try:
            text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        if text.endswith("\n"):  # else its writer has not finished, or never will
            return numbers[0], {name: Version(**entry) for name, entry in json.loads(text).items()}
    return (numbers or [0])[0], {}


def current_versions(spark: SparkSession, root: str) -> dict[str, Version]:
    """The current version of each table under ``root``; empty if none was ever committed."""
    return _latest(spark, root)[1]


def write_version(df: DataFrame, root: str, name: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> Version:
    """Write ``df`` as a new version of table ``name``, which no reader sees before it is committed."""
    folder = f"{name}/{uuid.uuid4().hex}"
    df.write.format(fmt).partitionBy(*partition_by).save(f"{root.rstrip('/')}/{folder}")
    return Version(folder, fmt, df.schema.json())


def commit_versions(spark: SparkSession, root: str, versions: Mapping[str, Version]) -> None:
    """Make the given versions current, all at once; other tables stay as they are.

    When another writer commits at the same time, its tables are kept and this
    record follows it.
    """
    folder, files = _commits(spark, root)
    # A record gets its number when it is complete, so no writer can pass over one that is being written.
    own = spark._jvm.org.apache.hadoop.fs.Path(folder, f"new-{uuid.uuid4().hex}")
    # Local file systems rename over a file that exists, so the writers of one process take turns.
    with _COMMITTING:
        while True:
            number, tables = _latest(spark, root)
            record = json.dumps({name: asdict(version) for name, version in {**tables, **versions}.items()}) + "\n"
            stream = files.create(own, True)
            stream.write(bytearray(record.encode()))
            stream.close()
            path = spark._jvm.org.apache.hadoop.fs.Path(folder, f"{number + 1:012d}")
            if not files.exists(path):
                if files.rename(own, path):
                    return
                if not files.exists(path):
                    raise OSError(f"cannot write {path}")


def read_version(spark: SparkSession, root: str, version: Version) -> DataFrame:
    """The rows of one version, with the columns it was written with."""
    columns = StructType.fromJson(json.loads(version.columns))
    reader = spark.read.format(version.fmt)
    reader = reader.schema(columns) if version.fmt in ("parquet", "orc") else reader
    return reader.load(f"{root.rstrip('/')}/{version.folder}").select(*(f"`{name}`" for name in columns.names))


def format_available(spark: SparkSession, fmt: str) -> bool:
    """Whether the session can write tables in format ``fmt``."""
    sources = spark._jvm.org.apache.spark.sql.execution.datasources.DataSource
    try:
        sources.lookupDataSource(fmt, spark._jsparkSession.sessionState().conf())
    except Exception as missing:
        if "DATA_SOURCE_NOT_FOUND" in str(missing):
            return False
        raise
    return True
