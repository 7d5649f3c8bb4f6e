"""Incremental ingestion of the collectors' spool files into the landing zone.

Each run first stages new data in a per-feed inbox, in size-limited chunks: either the rows of a
spool table or just the names of the files in spool folders. Each micro-batch reads one chunk.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kerbflow.functions.text import sha256
from kerbflow.operators.parcels import with_chunk_ids
from kerbflow.plans.collection.spool import ROLL_BYTES
from kerbflow.sinks.filesystem import Location
from kerbflow.sinks.output import OutputFolder
from kerbflow.sources.files import LISTING_SCHEMA, list_files, read_listed_files
from kerbflow.sources.schemas import FEEDS, TABLE_SCHEMAS
from kerbflow.sources.tables import read_table, table_path
from kerbflow.streaming.runtime import (
    Pace,
    await_all,
    needs_staging,
    start_appending,
    start_periodic_action,
    stream_parquet,
    stream_table,
)


def start_landing(
    streams: Mapping[str, DataFrame],
    output: OutputFolder,
    pace: Pace = Pace(),
    roll_bytes: int = ROLL_BYTES,
) -> list[StreamingQuery]:
    """Start queries that copy each feed's stream of files, unchanged, to ``landing/<feed>``.

    An output file holds whole input files with at most ``roll_bytes`` of text, or one larger file.
    Each feed has its own query and checkpoint, so a slow feed doesn't block the others.
    """
    return [
        start_appending(
            with_chunk_ids(files, "roll", _text_bytes(), roll_bytes),
            f"landing/{feed}",
            output,
            pace,
            partition_by=["roll"],
        )
        for feed, files in streams.items()
    ]


def land_spool_table(
    data_dir: str, output: OutputFolder, pace: Pace, roll_bytes: int
) -> None:
    """Ingest the new rows of ``spool_files`` into the landing zone.

    A table stored as a directory needs no staging. It is read in place, and if it is partitioned
    by feed, each stream reads only its own partition.
    """
    source = Location(output.spark, table_path(data_dir, "spool_files"))
    if needs_staging(source, pace):
        staging_dir = output / "inbox/spool_files"
        marker = staging_dir / f"_delivered-{source.version()}"
        if not marker.exists():
            _stage_new_files(
                read_table(output.spark, data_dir, "spool_files"),
                _text_bytes(),
                staging_dir,
                pace,
            )
            marker.touch()
        streams = {
            feed: _stream_staged_files(staging_dir, feed, TABLE_SCHEMAS["spool_files"])
            for feed in FEEDS
        }
    else:
        files = stream_table(data_dir, "spool_files", output, pace)
        streams = {feed: files.where(F.col("feed") == feed) for feed in FEEDS}
    await_all(*start_landing(streams, output, pace, roll_bytes))


def land_spool_folders(
    folders: Mapping[str, str], output: OutputFolder, pace: Pace, roll_bytes: int
) -> None:
    """Ingest new files from each feed's folder. Files must be moved in only once fully written."""
    staging_dir = output / "inbox/spool_folders"

    def stage_listing() -> None:
        _stage_new_files(
            list_files(output.spark, folders),
            F.col("bytes"),
            staging_dir,
            pace,
            pace.max_files,
        )

    stage_listing()
    streams = {
        feed: read_listed_files(_stream_staged_files(staging_dir, feed, LISTING_SCHEMA))
        for feed in folders
    }
    watchers = (
        [start_periodic_action(stage_listing, "listing", output, pace)]
        if pace.every
        else []
    )
    await_all(*watchers, *start_landing(streams, output, pace, roll_bytes))


def read_landing(output: OutputFolder) -> DataFrame:
    """Read the ``file_path``, ``file_text`` and ``feed`` of every ingested file."""
    schema = StructType.fromDDL("file_path string, file_text string")
    feed_dfs = (
        output.read_table(f"landing/{feed}", schema).withColumn("feed", F.lit(feed))
        for feed in FEEDS
    )
    return reduce(DataFrame.union, feed_dfs)


def list_landed_files(output: OutputFolder) -> DataFrame:
    """List every ingested file with its size and checksum."""
    checksum = sha256(F.col("file_text")).alias("text_sha256")
    return read_landing(output).select("file_path", "feed", _text_bytes(), checksum)


def _text_bytes() -> Column:
    return F.octet_length("file_text").cast("long").alias("text_bytes")


def _stage_new_files(
    files: DataFrame, size: Column, staging_dir: Location, pace: Pace, max_rows: int = 0
) -> None:
    """Append files whose paths aren't staged yet, so an interrupted run resumes with the rest."""
    files = files.where(F.col("feed").isin(*FEEDS))
    if staging_dir.exists():
        staged = staging_dir.spark.read.schema("feed string, file_path string").parquet(
            staging_dir.path
        )
        files = files.join(staged, ["feed", "file_path"], "left_anti")
    bucket = F.pmod(F.xxhash64("file_path"), F.lit(1 if pace.every else pace.batches))
    rebalanced = files.withColumn("share", bucket).hint("rebalance", "feed", "share")
    ordered = rebalanced.sortWithinPartitions("feed", "share", "file_path")
    writer = with_chunk_ids(ordered, "parcel", size, pace.max_bytes).write.mode(
        "append"
    )
    writer = writer.option("maxRecordsPerFile", max_rows).partitionBy(
        "feed", "share", "parcel"
    )
    writer.parquet(staging_dir.path)


def _stream_staged_files(staging_dir: Location, feed: str, schema: str) -> DataFrame:
    feed_dir = staging_dir / f"feed={feed}"
    (feed_dir / "_inbox").touch()
    df = stream_parquet(
        feed_dir, schema, maxFilesPerTrigger=1, recursiveFileLookup=True
    )
    return df.withColumn("feed", F.lit(feed))


def stream_all_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    roll_bytes: int = ROLL_BYTES,
) -> DataFrame:
    """Ingest new spool table rows into per-feed folders, running the three feeds concurrently.

    Appends to ``landing/<feed>``.
    """
    output = OutputFolder.of(spark, output_dir)
    land_spool_table(data_dir, output, pace, roll_bytes)
    return list_landed_files(output)


def land_feeds_throttled(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes: int = 8 << 20,
) -> DataFrame:
    """Ingest a backlog in small micro-batches to limit the load on a busy cluster.

    Appends to ``landing/<feed>``.
    """
    return stream_all_feeds(spark, data_dir, output_dir, Pace(max_bytes=max_bytes))


def stream_spool_folders(
    spark: SparkSession,
    taxi_dir: str,
    flights_dir: str,
    rain_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    roll_bytes: int = ROLL_BYTES,
) -> DataFrame:
    """Ingest all new files from three spool folders concurrently, regardless of name or size.

    Appends to ``landing/<feed>``.
    """
    output = OutputFolder.of(spark, output_dir)
    folders = {"taxi": taxi_dir, "flights": flights_dir, "rain": rain_dir}
    land_spool_folders(folders, output, pace, roll_bytes)
    return list_landed_files(output)
