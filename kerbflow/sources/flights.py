"""The flight feed: batches of status records, in which a flight recurs as its status changes."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from kerbflow.functions.flights import arrival_time
from kerbflow.functions.times import hour_key
from kerbflow.operators.latest import latest_per_key
from kerbflow.sources.schemas import FLIGHT_STATUSES_SCHEMA, TABLE_SCHEMAS
from kerbflow.sources.tables import read_table

# Maps each flattened column name to its field path in the source JSON.
FIELD_PATHS = {
    "carrier_code": "carrierFsCode",
    "flight_number": "flightNumber",
    "departure_airport": "departureAirportFsCode",
    "status": "status",
    "estimated_departure": "operationalTimes.estimatedGateDeparture.dateLocal",
    "departure_date": "departureDate.dateLocal",
    "published_departure": "operationalTimes.publishedDeparture.dateLocal",
    "gate_arrival": "operationalTimes.actualGateArrival.dateLocal",
    "runway_arrival": "operationalTimes.actualRunwayArrival.dateLocal",
    "published_arrival": "operationalTimes.publishedArrival.dateLocal",
    "block_minutes": "flightDurations.scheduledBlockMinutes",
    "air_minutes": "flightDurations.scheduledAirMinutes",
    "terminal": "airportResources.arrivalTerminal",
    "plane_type": "flightEquipment.scheduledEquipmentIataCode",
    "actual_type": "flightEquipment.actualEquipmentIataCode",
}

ARRIVAL_FIELDS = ("gate_arrival", "runway_arrival", "published_arrival")

# FLIGHT_KEY identifies a flight; its latest record by RECORD_ORDER is its current state.
FLIGHT_KEY = ("carrier_code", "flight_number", "departure_airport", "published_arrival")
RECORD_ORDER = ("fetched_at", "batch_id", "record_no")

# Identifies one physical aircraft arrival across codeshare carriers.
AIRCRAFT_KEY = ("departure_airport", "published_arrival", "plane_type")


def has_identity() -> Column:
    """Check that all flight key columns are non-null."""
    return F.concat(*FLIGHT_KEY).isNotNull()


def flight_records(
    batches: DataFrame, fields: Iterable[str] = FIELD_PATHS
) -> DataFrame:
    """Explode non-null records with their index ``record_no`` and ``fields`` (all by default)."""
    exploded_df = batches.select(
        "*", F.posexplode("flight_statuses").alias("record_no", "record")
    )
    return (
        exploded_df.where(F.col("record").isNotNull())
        .withColumns({name: F.col(f"record.{FIELD_PATHS[name]}") for name in fields})
        .drop("flight_statuses", "record")
    )


def read_flight_batches(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read flight batches with the record schema pruned to the given fields."""
    record_type = DataType.fromDDL(FLIGHT_STATUSES_SCHEMA).elementType
    pruned_type = ArrayType(
        _prune_schema(record_type, [FIELD_PATHS[name].split(".") for name in fields])
    )
    read_schema = TABLE_SCHEMAS["flight_batches"].replace(
        FLIGHT_STATUSES_SCHEMA, pruned_type.simpleString()
    )
    return read_table(spark, data_dir, "flight_batches", read_schema)


def _prune_schema(data_type: DataType, paths: list[list[str]]) -> DataType:
    if not isinstance(data_type, StructType):
        return data_type
    pruned_schema = StructType()
    for field in data_type:
        if child_paths := [path[1:] for path in paths if path[0] == field.name]:
            pruned_schema.add(field.name, _prune_schema(field.dataType, child_paths))
    return pruned_schema


def field_arrays(*fields: str) -> list[Column]:
    """Return one array column per field, holding its values across a batch's records."""
    return [
        F.col(f"flight_statuses.{FIELD_PATHS[name]}").alias(name) for name in fields
    ]


def explode_flight_fields(batches: DataFrame, *fields: str) -> DataFrame:
    """Explode the given fields like ``flight_records``, but keep null records as rows of nulls.

    ``explode`` makes Spark read entire records. Zipping the per-field arrays instead lets the scan
    prune the other nested columns.
    """
    zipped = F.arrays_zip(*field_arrays(*dict.fromkeys(fields)))
    exploded_df = batches.select("*", F.posexplode(zipped).alias("record_no", "record"))
    return exploded_df.select("*", "record.*").drop("flight_statuses", "record")


def get_records_with_arrival_time(batches: DataFrame, *fields: str) -> DataFrame:
    """Return records that have an arrival time, with its ``date_hour`` and the given fields."""
    records = with_arrival_hour(
        explode_flight_fields(batches, *ARRIVAL_FIELDS, *fields)
    )
    return records.where(F.col("date_hour").isNotNull())


def with_arrival_hour(records: DataFrame) -> DataFrame:
    """Add ``date_hour``, the arrival hour in which a record's passengers are counted."""
    return records.withColumn("date_hour", hour_key(arrival_time()))


def current_flights(batches: DataFrame, *fields: str) -> DataFrame:
    """Return the latest record for each flight, with its key and the given fields."""
    records = explode_flight_fields(batches, *FLIGHT_KEY, *fields).where(has_identity())
    columns = dict.fromkeys((*FLIGHT_KEY, *RECORD_ORDER, *fields))
    return latest_per_key(records.select(*columns), FLIGHT_KEY, RECORD_ORDER).drop(
        *RECORD_ORDER
    )
