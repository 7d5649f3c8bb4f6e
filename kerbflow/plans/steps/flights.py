"""Steps that extract and derive fields from flight records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.flights import (
    aircraft_type,
    arrival_terminal,
    arrival_time,
    departure_time,
    flight_duration,
    has_landed,
)
from kerbflow.functions.times import hour_key, truncate_to_minute
from kerbflow.sources.capacity import with_seats
from kerbflow.sources.flights import (
    ARRIVAL_FIELDS,
    FLIGHT_KEY,
    field_arrays,
    flight_records,
    read_flight_batches,
)
from kerbflow.sources.tables import read_table

_RECORD_KEY = ("batch_id", "record_no")
_DEPARTURE_FIELDS = ("estimated_departure", "departure_date", "published_departure")
_PRICED_FIELDS = ("carrier_code", "flight_number", "plane_type", *ARRIVAL_FIELDS)


def _records(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    batches = read_flight_batches(spark, data_dir, *fields)
    return flight_records(batches, fields).select(*_RECORD_KEY, *fields)


def _derive_record_columns(
    spark: SparkSession, data_dir: str, *fields: str, **derived_cols: Column
) -> DataFrame:
    return _records(spark, data_dir, *fields).withColumns(derived_cols)


def batch_field_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's flight codes, aircraft types and arrival times as parallel arrays."""
    batches = read_table(spark, data_dir, "flight_batches")
    return batches.select("batch_id", *field_arrays(*_PRICED_FIELDS))


def records_without_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's code, type and arrival times, filling nulls with empty strings."""
    return _derive_record_columns(spark, data_dir, *_PRICED_FIELDS).fillna("")


def landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with a landed status."""
    return (
        _records(spark, data_dir, *FLIGHT_KEY, "status")
        .where(has_landed())
        .drop("status")
    )


def record_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each record's seat capacity in ``plane_types``."""
    plane_types = read_table(spark, data_dir, "plane_types")
    records = with_seats(_records(spark, data_dir, "plane_type"), plane_types)
    return records.select(*_RECORD_KEY, "plane_type", "seats", "type_name")


def arrival_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each record's arrival time from its three candidate fields."""
    return _derive_record_columns(
        spark, data_dir, *ARRIVAL_FIELDS, arrival_time=arrival_time()
    )


def arrival_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour bucket in which each record's passengers are counted."""
    records = _records(spark, data_dir, "plane_type", *ARRIVAL_FIELDS)
    return records.withColumn("date_hour", hour_key(arrival_time())).drop(
        *ARRIVAL_FIELDS
    )


def departure_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each record's departure time from its three candidate fields."""
    return _derive_record_columns(
        spark, data_dir, *_DEPARTURE_FIELDS, departure_time=departure_time()
    )


def times_to_the_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each record's departure and arrival times to the minute."""
    return _records(spark, data_dir, *_DEPARTURE_FIELDS, *ARRIVAL_FIELDS).select(
        *_RECORD_KEY,
        truncate_to_minute(departure_time()).alias("departure_minute"),
        truncate_to_minute(arrival_time()).alias("arrival_minute"),
    )


def flight_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each record's duration from its scheduled block and air times."""
    return _derive_record_columns(
        spark, data_dir, "block_minutes", "air_minutes", duration=flight_duration()
    )


def arrival_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's arrival terminal, defaulting to an empty string."""
    records = _records(spark, data_dir, "terminal")
    return records.select(*_RECORD_KEY, arrival_terminal().alias("arrival_terminal"))


def aircraft_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the aircraft type flown from the two type fields, defaulting to an empty string."""
    flown_type = F.coalesce(aircraft_type(), F.lit(""))
    return _derive_record_columns(
        spark, data_dir, "plane_type", "actual_type", flown_type=flown_type
    )
