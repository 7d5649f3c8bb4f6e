"""Run the main pricing job on raw input: collector files or captured responses."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans.collection.archive import archive_responses, read_archive
from kerbflow.plans.collection.landing import land_documents, read_landed
from kerbflow.plans.pricing.file_tallies import (
    compute_prices_from_counts,
    aggregate_file_counts,
)
from kerbflow.plans.pricing.surcharge import (
    compute_hourly_prices,
    save_prices,
    read_saved_prices,
)
from kerbflow.sinks.output import OutputFolder
from kerbflow.sources.capacity import clean_capacity, read_capacity_lines
from kerbflow.sources.files import JSON_SUFFIX, read_whole_files
from kerbflow.sources.tables import Feeds, read_table, table_version


def compute_prices_from_files(
    files: DataFrame, capacity_lines: DataFrame, output: OutputFolder
) -> DataFrame:
    """Compute prices from ``.json`` files and quarantine invalid ones, parsing each file once."""
    save_prices(
        compute_prices_from_counts(
            aggregate_file_counts(files, output), clean_capacity(capacity_lines)
        ),
        output,
    )
    return read_saved_prices(output)


def surcharge_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute hourly prices from the raw file table and capacity CSV, quarantining invalid files.

    Writes ``surcharge`` and ``quarantine``.
    """
    return compute_prices_from_files(
        read_table(spark, data_dir, "spool_files"),
        read_table(spark, data_dir, "capacity_lines"),
        OutputFolder.of(spark, output_dir),
    )


def surcharge_from_folders(
    spark: SparkSession,
    taxi_dir: str,
    flights_dir: str,
    rain_dir: str,
    capacity_file: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute hourly prices from three folders of JSON files and a capacity CSV file.

    Writes ``surcharge`` and ``quarantine``.
    """
    folders = {"taxi": taxi_dir, "flights": flights_dir, "rain": rain_dir}
    return compute_prices_from_files(
        read_whole_files(spark, folders, JSON_SUFFIX),
        read_capacity_lines(spark, capacity_file),
        OutputFolder.of(spark, output_dir),
    )


def responses_to_surcharge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the restartable end-to-end pipeline from captured responses to the saved surcharge.

    Writes ``archive`` and ``rejected``, then ``landed``, then ``surcharge``. Stages pass data only
    through persisted output, and each records its input version under ``finished`` on completion.
    A stage is skipped if that version is unchanged; otherwise it overwrites its output.
    """
    output = OutputFolder.of(spark, output_dir)

    def archive() -> None:
        archive_responses(read_table(spark, data_dir, "feed_responses"), output)

    def land() -> None:
        archived = read_archive(output).select(
            "response_id", "run_id", "feed", "slot_ts", "body_text"
        )
        land_documents(archived, "body_text", output, "slot_ts")

    def price() -> None:
        landed = (read_landed(output, feed) for feed in ("taxi", "flights", "rain"))
        save_prices(
            compute_hourly_prices(
                Feeds(*landed, read_table(spark, data_dir, "plane_types"))
            ),
            output,
        )

    responses_version = table_version(spark, data_dir, "feed_responses")
    pricing_version = (
        f"{responses_version} {table_version(spark, data_dir, 'plane_types')}"
    )
    for stage, input_version in (
        (archive, responses_version),
        (land, responses_version),
        (price, pricing_version),
    ):
        completion_marker = output / f"finished/{stage.__name__}"
        if completion_marker.read_note() != input_version:
            completion_marker.write_note("")
            stage()
            completion_marker.write_note(input_version)
    return read_saved_prices(output)
