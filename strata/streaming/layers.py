"""Bronze and silver layers as streaming queries over landed files."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.operators import stamp_rows
from strata.plans.layers import layer_path


# A stream takes files of any age: restored or backfilled files may keep dates
# long before those of the newest file.
OLDEST_FILE = "36500d"


def checkpoint_path(root: str, name: str) -> str:
    """Where the streaming query that writes layer ``name`` keeps its progress."""
    return f"{root.rstrip('/')}/_checkpoints/{name}"


def landed_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Files landing under ``landing_dir`` as a stream, oldest files first.

    The schema is declared, never inferred.  ``max_files_per_trigger`` bounds
    the size of a micro-batch, so a backlog is taken in several batches
    rather than one.
    """
    reader = (
        spark.readStream.schema(schema)
        .format(fmt)
        .option("latestFirst", "false")
        .option("maxFileAge", OLDEST_FILE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir)


def stream_layer(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    name: str | None = None,
    partition_by: Sequence[str] = (),
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start appending a streaming DataFrame to the Parquet table at ``path``.

    Without ``processing_time`` the query takes everything available now, in
    as many micro-batches as the source's limits make, and then stops; with
    it, the query keeps running on that schedule.  Restarting with the same
    ``checkpoint`` resumes after the last committed batch.
    """
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start(path)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for a query started with the available-now trigger; raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def bronze_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    root: str,
    name: str,
    stamp: str = "ts",
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Land files into bronze, each row stamped when its micro-batch runs.

    ``current_timestamp()`` in a streaming query is the micro-batch's own
    timestamp, so all rows of one batch share a stamp, later batches get
    later stamps, and a stamp never changes once written.
    """
    rows = stamp_rows(landed_stream(spark, landing_dir, schema, max_files_per_trigger=max_files_per_trigger), stamp)
    return stream_layer(
        rows,
        layer_path(root, name),
        checkpoint_path(root, name),
        f"{name} at {root}",
        processing_time=processing_time,
    )


def silver_stream(
    spark: SparkSession,
    root: str,
    upstream: str,
    upstream_schema: StructType,
    name: str,
    derive: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Derive ``name`` from the stored ``upstream`` stream table as it grows.

    The upstream folder is the output of a streaming file sink; reading it
    as a stream follows that sink's commit log, so only committed bronze
    files are taken, each once.  Silver keeps bronze's stamp.
    """
    bronze = landed_stream(
        spark, layer_path(root, upstream), upstream_schema, max_files_per_trigger=max_files_per_trigger
    )
    return stream_layer(
        derive(bronze),
        layer_path(root, name),
        checkpoint_path(root, name),
        f"{name} at {root}",
        processing_time=processing_time,
    )
