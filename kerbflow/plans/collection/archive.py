"""The collector's raw archive: accepted source responses, stored unmodified by feed and slot."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.functions.slots import file_stem
from kerbflow.functions.strict_json import is_json
from kerbflow.functions.text import is_blank, sha256
from kerbflow.operators.latest import latest_per_key
from kerbflow.operators.reuse import checkpointed
from kerbflow.sinks.output import OutputFolder
from kerbflow.sources.files import JSON_SUFFIX
from kerbflow.sources.schemas import FEEDS
from kerbflow.sources.tables import read_table

HTTP_OK = 200

_ARCHIVE = "archive"
_PARTITION_COLUMNS = ("feed", "slot_date")
_BYTES_PER_TASK = 512 << 20
_ARCHIVE_SCHEMA = """
    run_id bigint, file_name string, response_id bigint, slot_ts timestamp_ntz,
    received_at timestamp_ntz, body_text string, feed string, slot_date date"""


def with_rejection_reason(responses: DataFrame) -> DataFrame:
    """Add ``reason``, which is null for a known feed's HTTP 200 whose body is one JSON value."""
    body = F.col("body_text")
    reason = (
        F.when(~F.col("feed").isin(*FEEDS), "unknown_feed")
        .when(F.col("http_status").isNull(), "timeout")
        .when(F.col("http_status") != HTTP_OK, "bad_status")
        .when(is_blank(body), "empty")
        .when(~is_json(body), "malformed")
    )
    return responses.withColumn("reason", reason)


def archive_responses(responses: DataFrame, output: OutputFolder) -> None:
    """Write each file's latest valid response to ``archive``, and invalid ones to ``rejected``.

    Deduplication runs without the response bodies. The selected IDs are then unioned in as marker
    rows, so the bodies are shuffled only once, when repartitioning for the write.
    """
    body = F.col("body_text")
    is_rejected = F.col("reason").isNotNull()
    narrow_columns = {
        "bytes": F.octet_length(body),
        "body_text": F.when(is_rejected, body),
    }
    validated = checkpointed(
        with_rejection_reason(responses).withColumns(narrow_columns)
    )
    output.set_aside("rejected", validated.where(is_rejected).drop("bytes"))

    accepted = _with_archive_columns(validated.where(~is_rejected)).drop(
        "reason", "body_text"
    )
    latest = latest_per_key(
        accepted,
        keys=["run_id", "feed", "file_name"],
        order=["received_at", "response_id"],
    )
    markers = latest.select(
        *_PARTITION_COLUMNS, "response_id", F.lit(True).alias("is_mark")
    )
    ok_responses = _with_archive_columns(
        responses.where(F.col("http_status") == HTTP_OK)
    )
    # The largest output partition determines the number of salt buckets for all partitions.
    partition_sizes = accepted.groupBy(*_PARTITION_COLUMNS).agg(
        F.sum("bytes").alias("bytes")
    )
    num_buckets = partition_sizes.select(
        F.ceil(F.max("bytes") / _BYTES_PER_TASK)
    ).scalar()
    salted = (
        ok_responses.unionByName(markers, allowMissingColumns=True)
        .withColumn("lane", F.pmod(F.xxhash64("response_id"), num_buckets))
        .repartition(*_PARTITION_COLUMNS, "lane")
    )
    is_latest = F.bool_or("is_mark").over(
        Window.partitionBy(*_PARTITION_COLUMNS, "lane", "response_id")
    )
    deduplicated = salted.withColumn("has_won", is_latest).where(
        "has_won AND is_mark IS NULL"
    )
    output.write_table(
        _ARCHIVE, deduplicated.select(*ok_responses.columns), _PARTITION_COLUMNS
    )


def _with_archive_columns(responses: DataFrame) -> DataFrame:
    file_name = F.concat(file_stem(F.col("feed"), F.col("slot_ts")), F.lit(JSON_SUFFIX))
    archive_columns = {
        "file_name": file_name,
        "slot_date": F.col("slot_ts").cast("date"),
    }
    return responses.withColumns(archive_columns).drop("http_status")


def read_archive(output: OutputFolder) -> DataFrame:
    """Read the documents written by ``archive_responses``."""
    return output.read_table(_ARCHIVE, StructType.fromDDL(_ARCHIVE_SCHEMA))


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every response with its rejection reason, if any."""
    validated = with_rejection_reason(read_table(spark, data_dir, "feed_responses"))
    return validated.select("response_id", "run_id", "feed", "http_status", "reason")


def archive_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive valid responses as raw documents by feed and slot date, and list the archive.

    Writes ``archive``, and ``rejected`` with the invalid responses and their rejection reasons.
    """
    output = OutputFolder.of(spark, output_dir)
    archive_responses(read_table(spark, data_dir, "feed_responses"), output)
    checksum = sha256(F.col("body_text")).alias("body_sha256")
    return read_archive(output).select(
        "run_id", "feed", "file_name", "response_id", "slot_date", checksum
    )
