"""Append to the time series of reported taxi counts as snapshots arrive."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans.taxis.extracts import extract_count_series
from kerbflow.sinks.output import OutputFolder
from kerbflow.sources.schemas import TAXI_PROPERTIES_SCHEMA
from kerbflow.streaming.runtime import Pace, await_all, start_appending, stream_table


def stream_taxi_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    rows_per_file: int = 5_000_000,
) -> DataFrame:
    """Append each new snapshot's timestamp and reported count to ``live_taxi_counts``.

    Each output file holds at most ``rows_per_file`` rows.
    """
    output = OutputFolder.of(spark, output_dir)
    series = extract_count_series(
        stream_table(data_dir, "taxi_snapshots", output, pace, TAXI_PROPERTIES_SCHEMA)
    )
    await_all(start_appending(series, "live_taxi_counts", output, pace, rows_per_file))
    return output.read_table("live_taxi_counts", series.schema)
