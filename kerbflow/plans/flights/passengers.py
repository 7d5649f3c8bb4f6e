"""Checks for undercounted and overcounted passengers, and passenger demand by terminal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.arithmetic import sum_or_zero
from kerbflow.functions.flights import (
    aircraft_type,
    arrival_terminal,
    flight_code,
    has_landed,
)
from kerbflow.sources.capacity import with_seats
from kerbflow.sources.flights import (
    AIRCRAFT_KEY,
    ARRIVAL_FIELDS,
    FLIGHT_KEY,
    current_flights,
    explode_flight_fields,
    flight_records,
    with_arrival_hour,
)
from kerbflow.sources.tables import read_table

TERMINALS = ("1", "2", "3", "4")

_CARRIERS_AND_TYPES = """flight_statuses array<struct<
    carrierFsCode: string, flightEquipment: struct<scheduledEquipmentIataCode: string>>>"""


def find_types_without_seats(batches: DataFrame, plane_types: DataFrame) -> DataFrame:
    """Return scheduled types with no seat count, with the reason and ``share`` of all records."""
    fields = ["plane_type", "carrier_code"]
    by_carrier = flight_records(batches, fields).groupBy(*fields).count()
    by_type = by_carrier.groupBy("plane_type").agg(
        F.sum("count").alias("records"), F.count("carrier_code").alias("carriers")
    )
    reason = (
        F.when(F.isnull("plane_type"), "missing")
        .when(F.isnull("type_name"), "unlisted")
        .otherwise("no_seats")
    )
    share = F.col("records") / by_carrier.select(F.sum("count")).scalar()
    return (
        with_seats(by_type, plane_types)
        .where(F.isnull("seats"))
        .select(
            "plane_type",
            reason.alias("reason"),
            "records",
            "carriers",
            share.alias("share"),
        )
    )


def find_codeshare_arrivals(batches: DataFrame, plane_types: DataFrame) -> DataFrame:
    """Return arrivals listed under multiple ``flight_codes``, with their overcounted seats."""
    fields = [*FLIGHT_KEY, "plane_type"]
    listings = (
        explode_flight_fields(batches, *fields)
        .dropna(subset=fields)
        .select(*AIRCRAFT_KEY, flight_code().alias("code"))
        .distinct()
    )
    codes = F.sort_array(F.collect_list("code")).alias("flight_codes")
    extra_codes = F.array_size("flight_codes") - 1
    codeshares = listings.groupBy(*AIRCRAFT_KEY).agg(codes).where(extra_codes > 0)
    return with_seats(codeshares, plane_types).select(
        *codeshares.columns, (extra_codes * F.col("seats")).alias("excess_seats")
    )


def aggregate_demand_by_terminal(
    batches: DataFrame, plane_types: DataFrame, terminals: Sequence[str] = TERMINALS
) -> DataFrame:
    """Count distinct landed flights per hour and sum the actual aircraft's seats by terminal."""
    fields = [*ARRIVAL_FIELDS, "status", "terminal", "plane_type", "actual_type"]
    landed = with_arrival_hour(current_flights(batches, *fields).where(has_landed()))
    counts = landed.groupBy(
        "date_hour",
        arrival_terminal().alias("terminal"),
        aircraft_type().alias("plane_type"),
    ).count()
    terminal = F.col("terminal")
    seats = F.col("seats") * F.col("count")
    conditions = {
        **{f"terminal_{name}": terminal == name for name in terminals},
        "terminal_other": ~terminal.isin("", *terminals),
        "terminal_unknown": terminal == "",
    }
    seat_sums = [
        sum_or_zero(F.when(cond, seats)).alias(name)
        for name, cond in conditions.items()
    ]
    by_hour = with_seats(counts, plane_types).groupBy("date_hour")
    return by_hour.agg(F.sum("count").alias("flights"), *seat_sums)


def unknown_aircraft_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List aircraft types with no seat count, so that gaps in the lookup table can be filled."""
    batches = read_table(spark, data_dir, "flight_batches", only=_CARRIERS_AND_TYPES)
    return find_types_without_seats(batches, read_table(spark, data_dir, "plane_types"))


def codeshare_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aircraft listed under multiple flight codes, whose seats are counted more than once."""
    batches = read_table(spark, data_dir, "flight_batches")
    return find_codeshare_arrivals(batches, read_table(spark, data_dir, "plane_types"))


def terminal_hourly_demand(
    spark: SparkSession, data_dir: str, terminals: Sequence[str] = TERMINALS
) -> DataFrame:
    """Split each hour's landed passengers by terminal, to direct taxis to the right queue."""
    batches = read_table(spark, data_dir, "flight_batches")
    return aggregate_demand_by_terminal(
        batches, read_table(spark, data_dir, "plane_types"), terminals
    )
