"""Helpers for reading stored tables as streams and running streaming queries."""

import math
import zlib
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbflow.session import clone_session
from kerbflow.sinks.filesystem import Location
from kerbflow.sinks.output import OutputFolder
from kerbflow.sinks.tables import MergedTable
from kerbflow.sources.schemas import TABLE_SCHEMAS
from kerbflow.sources.tables import table_path

# Kept low: each micro-batch commits every state partition, and state is a few numbers per hour.
CALENDAR_STATE_PARTITIONS = 2


class Pace(NamedTuple):
    """Trigger and rate limit settings for a stream.

    A micro-batch reads files totalling at most ``max_bytes``, or a single larger file. If
    ``max_files`` is set, micro-batches of a table's files are limited by file count instead.

    If ``every`` is set to a trigger interval such as ``"1 minute"``, the stream keeps polling for
    new files. Otherwise it stops once caught up, and the input is split into roughly ``batches``
    or more micro-batches.
    """

    batches: int = 3
    max_files: int = 0
    every: str | None = None
    max_bytes: int = 16 << 30

    def bound(self, table: Location) -> dict[str, int]:
        """Return the reader option that limits micro-batch size. Spark accepts only one limit."""
        if self.max_files:
            return {"maxFilesPerTrigger": self.max_files}
        bytes_per_batch = (
            self.max_bytes if self.every else math.ceil(table.size() / self.batches)
        )
        return {"maxBytesPerTrigger": min(max(bytes_per_batch, 1), self.max_bytes)}


def needs_staging(table: Location, pace: Pace) -> bool:
    """Return whether the table is a single file, which a stream can neither split nor reread."""
    if table.is_file() and pace.every:
        raise ValueError(
            f"a running stream can't see rows added to the single file {table.path}; "
            "make the table a folder, or run the job again for each catch-up"
        )
    return table.is_file()


def stream_parquet(folder: Location, schema: str, **options: object) -> DataFrame:
    """Stream each Parquet file that appears in a folder once, regardless of its age."""
    # By default Spark skips a file that is a week older than the newest it has seen.
    reader = folder.spark.readStream.options(maxFileAge="36500d", **options)
    return reader.schema(schema).parquet(folder.path)


def stream_table(
    data_dir: str, table: str, output: OutputFolder, pace: Pace, only: str = ""
) -> DataFrame:
    """Read a table as a stream, using its declared schema or the subset given in ``only``.

    A directory is read in place. A single file is first staged as several files under ``inbox``.
    """
    spark = output.spark
    schema = only or TABLE_SCHEMAS[table]
    source = Location(spark, table_path(data_dir, table))
    if needs_staging(source, pace):
        df = spark.read.schema(schema).parquet(source.path)
        # Jobs that read different columns must not share a staging directory.
        staging_dir = (
            output / f"inbox/{table}-{zlib.crc32(df.schema.simpleString().encode())}"
        )
        num_files = max(pace.batches, math.ceil(source.size() / pace.max_bytes))
        _stage_new_rows(df, source.version(), staging_dir, num_files)
        source = staging_dir
    return stream_parquet(source, schema, **pace.bound(source))


def _stage_new_rows(
    df: DataFrame, version: str, staging_dir: Location, num_files: int
) -> None:
    """Append the rows that aren't staged yet, once per version of the source file."""
    marker = staging_dir / f"_delivered-{version}"
    if marker.exists():
        return
    if staging_dir.exists():
        df = df.exceptAll(
            df.sparkSession.read.schema(df.schema).parquet(staging_dir.path)
        )
    writer = df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files))
    writer.parquet(staging_dir.path, mode="append")
    marker.touch()


def start_appending(
    df: DataFrame,
    name: str,
    output: OutputFolder,
    pace: Pace,
    rows_per_file: int = 0,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Start a query that appends each row exactly once to the Parquet table ``name``."""
    writer = _build_stream_writer(df, name, output, pace).option(
        "maxRecordsPerFile", rows_per_file
    )
    return (
        writer.format("parquet").partitionBy(*partition_by).start(output.path_of(name))
    )


def start_merging(
    df: DataFrame,
    name: str,
    output: OutputFolder,
    pace: Pace,
    merge_batch: Callable[[DataFrame, str], None],
) -> StreamingQuery:
    """Call ``merge_batch`` with each micro-batch's new or updated rows and a load ID.

    After a restart, the last micro-batch may be replayed with the same load ID.
    """
    writer = _build_stream_writer(df, name, output, pace).outputMode("update")
    return writer.foreachBatch(
        lambda batch, batch_id: merge_batch(batch, f"batch-{batch_id}")
    ).start()


def start_upserting(
    aggregate: DataFrame, table: MergedTable, keys: Sequence[str], pace: Pace
) -> StreamingQuery:
    """Start a query that upserts a streaming aggregate with one row per calendar period."""
    return start_merging(
        aggregate,
        table.name,
        table.output,
        pace,
        lambda batch, _: table.upsert(batch, keys),
    )


def start_periodic_action(
    action: Callable[[], None], name: str, output: OutputFolder, pace: Pace
) -> StreamingQuery:
    """Run ``action`` on every trigger, as a query that can be awaited and stopped like others."""
    ticks = output.spark.readStream.format("rate-micro-batch").load(rowsPerBatch=1)
    return start_merging(ticks, name, output, pace, lambda *_: action())


def with_state_partitions(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Clone the session with a state partition count, which is fixed when a stream first starts."""
    return clone_session(spark, {"spark.sql.shuffle.partitions": str(num_partitions)})


def _build_stream_writer(
    df: DataFrame, name: str, output: OutputFolder, pace: Pace
) -> DataStreamWriter:
    writer = df.writeStream.option(
        "checkpointLocation", output.path_of(f"progress/{name}")
    )
    if pace.every:
        return writer.trigger(processingTime=pace.every)
    return writer.trigger(availableNow=True)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()
