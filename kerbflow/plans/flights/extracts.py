"""Flattened extracts of the flight feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.flights import (
    aircraft_type,
    arrival_terminal,
    arrival_time,
    departure_time,
    flight_duration,
    has_landed,
)
from kerbflow.functions.times import truncate_to_minute
from kerbflow.plans.collection.landing import land_feed_folder
from kerbflow.sinks.output import OutputFolder
from kerbflow.sources.capacity import with_seats
from kerbflow.sources.flights import ARRIVAL_FIELDS, flight_records, with_arrival_hour
from kerbflow.sources.tables import read_table

LANDED_EXTRACT = "landed_flights"

_TEXT_COLUMNS = (
    "carrier_code",
    "flight_number",
    "plane_type",
    *ARRIVAL_FIELDS,
    "date_hour",
)


def build_landed_extract(batches: DataFrame) -> DataFrame:
    """Return all landed records, including duplicates, with times truncated to the minute."""
    landed = flight_records(batches).where(has_landed())
    return landed.select(
        "carrier_code",
        "flight_number",
        "departure_airport",
        truncate_to_minute(departure_time()).alias("departure_time"),
        truncate_to_minute(arrival_time()).alias("arrival_time"),
        flight_duration().alias("duration"),
        arrival_terminal().alias("arrival_terminal"),
        F.coalesce(aircraft_type(), F.lit("")).alias("airplane"),
    )


def save_landed_extract(batches: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the result of ``build_landed_extract`` as CSV to ``landed_flights`` and return it."""
    extract = build_landed_extract(batches)
    output.write_csv(LANDED_EXTRACT, extract)
    return extract


def records_with_capacity(batches: DataFrame, plane_types: DataFrame) -> DataFrame:
    """Return every record with its arrival hour and seats. Null strings become empty strings."""
    records = with_seats(with_arrival_hour(flight_records(batches)), plane_types)
    flat = records.select("batch_id", "record_no", *_TEXT_COLUMNS, "seats", "type_name")
    return flat.fillna("", subset=_TEXT_COLUMNS)


def landed_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consolidate the landed flights of all batches into one flat CSV.

    Writes ``landed_flights``.
    """
    batches = read_table(spark, data_dir, "flight_batches")
    return save_landed_extract(batches, OutputFolder.of(spark, output_dir))


def landed_flights_from_folder(
    spark: SparkSession, flights_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consolidate the landed flights of a mixed folder's ``.json`` files into one flat CSV.

    Writes ``landed_flights``, plus the parsed documents and malformed files under ``landed``.
    """
    output = OutputFolder.of(spark, output_dir)
    return save_landed_extract(land_feed_folder(flights_dir, "flights", output), output)


def explode_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten flight batches into the stored table ``flight_records``, with hour and capacity."""
    batches = read_table(spark, data_dir, "flight_batches")
    records = records_with_capacity(batches, read_table(spark, data_dir, "plane_types"))
    return OutputFolder.of(spark, output_dir).stored("flight_records", records)
