"""Generated and literal inputs."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.functions import stamp_value

# Rows per partition aimed at when a generated sequence picks its own
# partition count: large enough that task overhead is negligible, small
# enough that one partition of a bigint id and a stamp stays well under a
# gigabyte.
ROWS_PER_PARTITION = 20_000_000


def range_source(spark: SparkSession, start: int, end: int, partitions: int | None = None) -> DataFrame:
    """``id: bigint`` over the half-open range [start, end), step 1.

    A reversed or empty range gives no rows.  ``id`` is never NULL.  The
    sequence is generated inside the executors; nothing is sent from the
    driver but the bounds.  Without ``partitions`` the count follows the
    cluster's parallelism, raised so that no partition exceeds
    :data:`ROWS_PER_PARTITION` rows.
    """
    if partitions is None:
        size = max(end - start, 0)
        partitions = max(spark.sparkContext.defaultParallelism, -(-size // ROWS_PER_PARTITION), 1)
    return spark.range(start, end, 1, partitions)


def sized_range(spark: SparkSession, like: DataFrame, start: int = 0, partitions: int | None = None) -> DataFrame:
    """The range [start, start + N) where N is the row count of ``like``.

    Every row of ``like`` counts, NULLs and repeats included; its values do
    not matter.  Counting is one aggregate job (Parquet answers it from file
    footers); only the number reaches the driver.
    """
    n = like.count()
    return range_source(spark, start, start + n, partitions)


def stamped_sequence(
    spark: SparkSession, start: int, end: int, at: datetime | None = None, out: str = "ts"
) -> DataFrame:
    """Ids [start, end) that all carry one stamp, as ``(id, ts)``."""
    if out.lower() == "id":
        raise ValueError("the stamp cannot be named id")
    return range_source(spark, start, end).select("id", stamp_value(at).alias(out))


def inline_rows(spark: SparkSession, rows: Iterable[tuple] | RDD, schema: StructType) -> DataFrame:
    """A table from literal tuples bound by position to ``schema``.

    Nothing is coerced: a value of the wrong Python type, an integer outside
    the declared width or a tuple of the wrong length raises.  ``None``
    becomes NULL.  A list is checked on the driver when the table is built;
    an RDD of tuples -- for rows produced on the executors -- is checked in
    each task, so the job that first reads it fails instead.
    """
    if not isinstance(rows, RDD):
        rows = list(rows)
    return spark.createDataFrame(rows, schema, verifySchema=True)
