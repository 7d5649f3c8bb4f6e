"""The end-to-end pipeline: ingest spool files, compute prices, publish the CSV and serve it.

Each stage reads only the previous stage's persisted output. Ingestion resumes from its checkpoint,
and later stages overwrite their output, so the job can be stopped and rerun at any point.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans.collection.spool import ROLL_BYTES
from kerbflow.plans.dashboard.result import concat_flight_codes, publish
from kerbflow.plans.dashboard.serving import serve_dashboard
from kerbflow.plans.pricing.file_tallies import (
    compute_prices_from_counts,
    aggregate_file_counts,
)
from kerbflow.sinks.output import OutputFolder
from kerbflow.sources.capacity import clean_capacity, read_capacity_lines
from kerbflow.sources.tables import read_table
from kerbflow.streaming.ingestion import (
    land_spool_folders,
    land_spool_table,
    read_landing,
)
from kerbflow.streaming.runtime import Pace


def publish_landed(capacity_lines: DataFrame, output: OutputFolder) -> None:
    """Compute prices from the ``landing`` files, overwriting ``published`` and ``quarantine``."""
    counts = aggregate_file_counts(read_landing(output), output, with_codes=True)
    flight_codes = counts.selectExpr("date_hour", "code", "records AS count").dropna()
    publish(
        compute_prices_from_counts(counts, clean_capacity(capacity_lines)),
        concat_flight_codes(flight_codes),
        output,
    )


def spool_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes: int = Pace().max_bytes,
    roll_bytes: int = ROLL_BYTES,
) -> DataFrame:
    """Ingest the spool table, compute and publish prices, and return the dashboard rows.

    ``max_bytes`` limits the micro-batch size and ``roll_bytes`` the landing file size. Appends to
    ``landing/<feed>``, and writes ``quarantine`` and ``published``.
    """
    output = OutputFolder.of(spark, output_dir)
    land_spool_table(data_dir, output, Pace(max_bytes=max_bytes), roll_bytes)
    publish_landed(read_table(spark, data_dir, "capacity_lines"), output)
    return serve_dashboard(spark, output.path)


def folders_to_dashboard(
    spark: SparkSession,
    taxi_dir: str,
    flights_dir: str,
    rain_dir: str,
    capacity_file: str,
    output_dir: str | None = None,
    max_bytes: int = Pace().max_bytes,
    roll_bytes: int = ROLL_BYTES,
) -> DataFrame:
    """Run the ``spool_to_dashboard`` pipeline on three spool directories and a capacity CSV."""
    output = OutputFolder.of(spark, output_dir)
    feed_dirs = {"taxi": taxi_dir, "flights": flights_dir, "rain": rain_dir}
    land_spool_folders(feed_dirs, output, Pace(max_bytes=max_bytes), roll_bytes)
    publish_landed(read_capacity_lines(spark, capacity_file), output)
    return serve_dashboard(spark, output.path)
