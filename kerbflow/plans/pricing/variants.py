"""Alternative hourly pricing methods, each addressing one limitation of the standard price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.flights import actual_arrival, aircraft_type, has_landed
from kerbflow.functions.geo import count_inside
from kerbflow.functions.pricing import fractional_surcharge, surcharge
from kerbflow.operators.latest import latest_per_key
from kerbflow.places import AIRPORT
from kerbflow.plans.pricing.measures import (
    aggregate_demand_by_hour,
    aggregate_rain_by_hour,
)
from kerbflow.plans.pricing.surcharge import (
    PRICE_COLUMNS,
    compute_hourly_measures,
    join_measures,
    compute_hourly_prices,
    with_surcharge,
)
from kerbflow.sources.flights import (
    AIRCRAFT_KEY,
    ARRIVAL_FIELDS,
    RECORD_ORDER,
    current_flights,
    get_records_with_arrival_time,
    with_arrival_hour,
)
from kerbflow.sources.rain import CORRECTION_ORDER, get_regional_readings
from kerbflow.sources.tables import Feeds
from kerbflow.sources.taxis import document_digest, taxi_documents


def price_fractionally(feeds: Feeds) -> DataFrame:
    """Compare the standard price with one that uses true division and wet station counts."""
    fractional_price = fractional_surcharge(
        F.col("nb_taxi"), F.col("nb_passenger"), F.col("wet_stations")
    )
    return with_surcharge(compute_hourly_measures(feeds)).select(
        "date_hour",
        "surcharge",
        "wet_stations",
        fractional_price.alias("fractional_surcharge"),
    )


def price_landed_flights(feeds: Feeds) -> DataFrame:
    """Compare the standard price with one based on landed flights and actual aircraft types."""
    records = get_records_with_arrival_time(
        feeds.flight_batches, "status", "plane_type", "actual_type"
    )
    landed_records = records.where(has_landed()).withColumn(
        "plane_type", aircraft_type()
    )
    return _compare_with_standard_price(feeds, landed_records, "landed")


def price_distinct_aircraft(feeds: Feeds) -> DataFrame:
    """Compare the standard price with one using each aircraft's latest record across codeshares.

    A record missing its origin or published arrival can't be matched to its codeshares, so its
    deduplication key includes its own flight code. Actual arrival is the fallback for a missing
    published arrival.
    """
    code_columns = ("carrier_code", "flight_number")
    has_incomplete_key = F.concat("departure_airport", "published_arrival").isNull()
    records = get_records_with_arrival_time(
        feeds.flight_batches, *AIRCRAFT_KEY, *code_columns
    ).withColumns(
        {
            "own_code": F.when(has_incomplete_key, F.struct(*code_columns)),
            "published_arrival": F.coalesce("published_arrival", actual_arrival()),
        }
    )
    dedup_key = (*AIRCRAFT_KEY, "own_code")
    aircraft = latest_per_key(
        records.select(*dedup_key, *RECORD_ORDER, "date_hour"), dedup_key, RECORD_ORDER
    )
    return _compare_with_standard_price(feeds, aircraft, "aircraft")


def _compare_with_standard_price(
    feeds: Feeds, records: DataFrame, prefix: str
) -> DataFrame:
    """Return standard hourly prices with the count, passengers and price based on ``records``."""
    variant_demand = aggregate_demand_by_hour(records, feeds.plane_types).select(
        "date_hour", "records", F.col("nb_passenger").alias("passengers")
    )
    variant_price = surcharge(
        F.col("nb_taxi"), F.col("passengers"), F.col("rain_effect")
    )
    joined = compute_hourly_prices(feeds).join(variant_demand, "date_hour", "left")
    return joined.select(
        "date_hour",
        "nb_passenger",
        "surcharge",
        F.zeroifnull("records").alias(f"{prefix}_records"),
        F.col("passengers").alias(f"{prefix}_passengers"),
        variant_price.alias(f"{prefix}_surcharge"),
    )


def price_deduplicated_feeds(feeds: Feeds) -> DataFrame:
    """Compute prices from distinct taxi documents and each flight and reading's latest version."""
    flights = current_flights(feeds.flight_batches, *ARRIVAL_FIELDS, "plane_type")
    readings = get_regional_readings(feeds.rain_snapshots).select(
        "date_hour", "station_id", "reading_time", *CORRECTION_ORDER, "value"
    )
    reading_key = ["date_hour", "station_id", "reading_time"]
    measures = join_measures(
        _aggregate_deduplicated_supply(feeds.taxi_snapshots),
        aggregate_demand_by_hour(with_arrival_hour(flights), feeds.plane_types),
        aggregate_rain_by_hour(latest_per_key(readings, reading_key, CORRECTION_ORDER)),
    )
    return with_surcharge(measures).select(*PRICE_COLUMNS)


def _aggregate_deduplicated_supply(snapshots: DataFrame) -> DataFrame:
    coordinates = F.col("coordinates")
    documents = taxi_documents(snapshots).select(
        "date_hour",
        document_digest(F.col("fleet_id"), F.col("snapshot_time"), coordinates).alias(
            "digest"
        ),
        count_inside(coordinates, AIRPORT).alias("inside"),
    )
    hourly_counts = (
        documents.distinct().groupBy("date_hour").agg(F.sum("inside").alias("nb_taxi"))
    )
    return hourly_counts.where(F.col("nb_taxi") > 0)


def surcharge_fractional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly prices without truncation and with rain on a scale of 0 to 4."""
    return price_fractionally(Feeds.read(spark, data_dir))


def surcharge_landed_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly prices from landed flights and their actual aircraft types."""
    return price_landed_flights(Feeds.read(spark, data_dir))


def surcharge_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly prices from deduplicated snapshots, flights and readings."""
    return price_deduplicated_feeds(Feeds.read(spark, data_dir))


def surcharge_without_codeshares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly prices with codeshares deduplicated, so each aircraft's seats count once."""
    return price_distinct_aircraft(Feeds.read(spark, data_dir))
