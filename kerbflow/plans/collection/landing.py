"""Land raw documents as typed tables, so downstream jobs don't have to parse JSON."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.functions.times import UNDATED, month_label
from kerbflow.sinks.output import OutputFolder
from kerbflow.sources.capacity import clean_capacity, read_capacity_lines
from kerbflow.sources.documents import OK, classify_documents, json_files
from kerbflow.sources.files import JSON_SUFFIX, read_whole_files
from kerbflow.sources.schemas import FEEDS
from kerbflow.sources.tables import read_table

QUARANTINE = "quarantine"

_LANDED = "landed"

# Path to the document's timestamp field within an element of each feed's array.
_TIME_PATHS = {
    "taxi": "properties.timestamp",
    "rain": "timestamp",
    "flights": "operationalTimes.publishedArrival.dateLocal",
}


def land_documents(
    raw: DataFrame, text_column: str, output: OutputFolder, time_column: str = ""
) -> None:
    """Write valid documents to ``landed/table=<feed>``, and other rows to ``table=quarantine``.

    Parsing and writing take a single pass with no shuffle. Other columns are passed through, and
    each table is partitioned by the month of ``time_column``, if given.
    """
    partition_columns = {
        "table": F.when(F.col("verdict") == OK, F.col("feed")).otherwise(QUARANTINE),
        "month": month_label(F.col(time_column)) if time_column else F.lit(UNDATED),
    }
    parsed = classify_documents(raw, text_column)
    output.write_table(
        _LANDED, parsed.withColumns(partition_columns), [*partition_columns]
    )


def read_landed(output: OutputFolder, feed: str, *extra_fields: str) -> DataFrame:
    """Read a feed's landed array column, preceded by any ``extra_fields`` given as DDL."""
    spec = FEEDS[feed]
    return _read_partition(
        output, feed, ", ".join([*extra_fields, f"{spec.column} {spec.array_type}"])
    )


def land_feed_folder(input_dir: str, feed: str, output: OutputFolder) -> DataFrame:
    """Land only the ``.json`` files in ``input_dir``, and return the feed's documents."""
    files = read_whole_files(output.spark, {feed: input_dir}, JSON_SUFFIX)
    land_documents(files, "file_text", output)
    return read_landed(output, feed)


def _read_partition(output: OutputFolder, table: str, schema: str) -> DataFrame:
    partition_dir = f"{_LANDED}/table={table}"
    existing_dirs = [partition_dir] if (output / partition_dir).exists() else []
    return output.read_folders(partition_dir, existing_dirs, StructType.fromDDL(schema))


def _summarize_landed_files(output: OutputFolder, feed: str) -> DataFrame:
    timestamps = F.col(f"{FEEDS[feed].column}.{_TIME_PATHS[feed]}")
    return read_landed(output, feed, "file_path string").select(
        "file_path",
        F.lit(feed).alias("feed"),
        F.lit(OK).alias("verdict"),
        F.array_size(timestamps).alias("elements"),
        F.get(timestamps, 0).alias("first_time"),
    )


def parse_json_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land every valid ``.json`` file, quarantine the rest, and list each file's validation result.

    Writes ``landed/table=<feed>`` and ``landed/table=quarantine``.
    """
    output = OutputFolder.of(spark, output_dir)
    files = json_files(read_table(spark, data_dir, "spool_files"))
    land_documents(files, "file_text", output, "landed_at")
    quarantined = _read_partition(
        output, QUARANTINE, "file_path string, feed string, verdict string"
    )
    landed = reduce(
        DataFrame.unionByName, [_summarize_landed_files(output, feed) for feed in FEEDS]
    )
    return landed.unionByName(quarantined, allowMissingColumns=True)


def scan_capacity_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the lines of the hand-edited capacity CSV into one seat capacity row per type."""
    return clean_capacity(read_table(spark, data_dir, "capacity_lines"))


def scan_capacity_file(spark: SparkSession, capacity_file: str) -> DataFrame:
    """Clean a capacity CSV file into one seat capacity row per type."""
    return clean_capacity(read_capacity_lines(spark, capacity_file))
