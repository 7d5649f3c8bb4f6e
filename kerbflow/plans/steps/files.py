"""Steps that process raw files, CSV lines and feed responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.slots import file_stem, request_time
from kerbflow.functions.text import split_and_trim, strip_newlines
from kerbflow.plans.flights.extracts import LANDED_EXTRACT, save_landed_extract
from kerbflow.sinks.output import OutputFolder
from kerbflow.sources.capacity import is_data_line
from kerbflow.sources.tables import read_table


def files_as_single_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of each spool file with newlines removed."""
    files = read_table(spark, data_dir, "spool_files")
    return files.select("file_path", strip_newlines(F.col("file_text")).alias("line"))


def csv_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line of the spooled CSV files and the capacity CSV into trimmed fields."""
    files = read_table(spark, data_dir, "spool_files").where(
        F.col("file_path").endswith(".csv")
    )
    lines = files.select("file_path", F.posexplode(F.split("file_text", "\n")))
    spooled = lines.select("file_path", (F.col("pos") + 1).alias("line_no"), "col")
    capacity = read_table(spark, data_dir, "capacity_lines").select(
        F.lit("capacity_lines"), "*"
    )
    return (
        spooled.union(capacity)
        .withColumn("fields", split_and_trim(F.col("col")))
        .drop("col")
    )


def csv_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out CSV lines that are blank or match their file's header."""
    lines = csv_fields(spark, data_dir)
    headers = lines.groupBy("file_path").agg(
        F.min_by("fields", "line_no").alias("header")
    )
    joined = lines.join(headers, "file_path")
    return joined.where(is_data_line(F.col("fields"), F.col("header"))).drop("header")


def response_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each response's slot as it appears in the request and in the file name."""
    feed, slot = F.col("feed"), F.col("slot_ts")
    return read_table(spark, data_dir, "feed_responses").select(
        "response_id",
        request_time(feed, slot).alias("request_time"),
        file_stem(feed, slot).alias("file_stem"),
    )


def landed_extract_as_saved(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the landed flights to CSV and read them back, with empty fields as null.

    Writes ``landed_flights``.
    """
    output = OutputFolder.of(spark, output_dir)
    extract = save_landed_extract(read_table(spark, data_dir, "flight_batches"), output)
    return output.read_csv(LANDED_EXTRACT, extract.schema)
