"""Hourly aggregations for each feed.

Rows are pre-aggregated map-side, so shuffle size scales with the number of hours rather than the
number of points, records or readings. Documents are not deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.arithmetic import sum_or_zero
from kerbflow.functions.geo import Position, count_inside
from kerbflow.functions.pricing import is_wet
from kerbflow.places import AIRPORT, REGIONAL_STATIONS, Box
from kerbflow.sources.capacity import with_seats
from kerbflow.sources.flights import get_records_with_arrival_time
from kerbflow.sources.rain import get_regional_readings
from kerbflow.sources.tables import read_table
from kerbflow.sources.taxis import taxi_documents, taxi_points


def aggregate_supply_by_hour(snapshots: DataFrame, box: Box = AIRPORT) -> DataFrame:
    """Count taxi observations in the bounding box as ``nb_taxi``, omitting hours with none.

    A waiting taxi is counted once for every snapshot it appears in.
    """
    points_in_box = taxi_points(snapshots).where(Position.of_row().inside(box))
    return (
        points_in_box.dropna(subset="date_hour")
        .groupBy("date_hour")
        .agg(F.count("*").alias("nb_taxi"))
    )


def aggregate_snapshots_by_hour(snapshots: DataFrame, box: Box = AIRPORT) -> DataFrame:
    """Return ``nb_taxi``, ``snapshots`` and distinct ``fleets`` for each hour with a snapshot."""
    documents = taxi_documents(snapshots).dropna(subset="date_hour")
    return documents.groupBy("date_hour").agg(
        F.sum(count_inside(F.col("coordinates"), box)).alias("nb_taxi"),
        F.count("*").alias("snapshots"),
        F.count_distinct("fleet_id").alias("fleets"),
    )


def aggregate_demand_by_hour(records: DataFrame, plane_types: DataFrame) -> DataFrame:
    """Sum arriving seats per hour as ``nb_passenger``, which is null if no plane type is known.

    ``records`` and ``records_without_seats`` indicate completeness. Records are pre-aggregated by
    plane type so that a common type can't skew the join with the seat capacity table.
    """
    counts_by_type = with_seats(
        records.groupBy("date_hour", "plane_type").count(), plane_types
    )
    return counts_by_type.groupBy("date_hour").agg(
        F.sum(F.col("seats") * F.col("count")).alias("nb_passenger"),
        F.sum("count").alias("records"),
        sum_or_zero(F.when(F.col("seats").isNull(), F.col("count"))).alias(
            "records_without_seats"
        ),
    )


def aggregate_rain_by_hour(readings: DataFrame) -> DataFrame:
    """Count ``readings``, wet readings (``rain_effect``) and ``wet_stations`` per hour."""
    is_wet_reading = is_wet(F.col("value"))
    return readings.groupBy("date_hour").agg(
        F.count("*").alias("readings"),
        F.count_if(is_wet_reading).alias("rain_effect"),
        F.count_distinct(F.when(is_wet_reading, F.col("station_id"))).alias(
            "wet_stations"
        ),
    )


def compute_feed_coverage(
    snapshots: DataFrame, records: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return per-feed counts and the ``missing`` feeds for each hour present in any feed."""
    taxi = aggregate_snapshots_by_hour(snapshots).select(
        "date_hour", "snapshots", "nb_taxi"
    )
    flights = records.groupBy("date_hour").agg(F.count("*").alias("records"))
    rain = aggregate_rain_by_hour(readings).select("date_hour", "readings")
    counts = (
        taxi.join(flights, "date_hour", "full")
        .join(rain, "date_hour", "full")
        .fillna(0)
    )
    required_columns = {"taxi": "nb_taxi", "flights": "records", "rain": "readings"}
    missing_feeds = [
        F.when(F.col(column) == 0, feed) for feed, column in required_columns.items()
    ]
    return counts.withColumn("missing", F.concat_ws(",", *missing_feeds))


def hourly_taxi_count(
    spark: SparkSession, data_dir: str, box: Box = AIRPORT
) -> DataFrame:
    """Count airport taxi observations per hour and compute the average per snapshot."""
    hourly_counts = aggregate_snapshots_by_hour(
        read_table(spark, data_dir, "taxi_snapshots"), box
    )
    return hourly_counts.where(F.col("nb_taxi") > 0).withColumn(
        "taxis_per_snapshot", F.col("nb_taxi") / F.col("snapshots")
    )


def hourly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum arriving seats per hour and count the records with no known capacity."""
    records = get_records_with_arrival_time(
        read_table(spark, data_dir, "flight_batches"), "plane_type"
    )
    return aggregate_demand_by_hour(records, read_table(spark, data_dir, "plane_types"))


def hourly_wet_stations(
    spark: SparkSession, data_dir: str, stations: Sequence[str] = REGIONAL_STATIONS
) -> DataFrame:
    """Count wet readings and wet stations per hour across the regional gauges."""
    return aggregate_rain_by_hour(
        get_regional_readings(read_table(spark, data_dir, "rain_snapshots"), stations)
    )


def hourly_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly feed coverage, including the missing feeds for hours that can't be priced."""
    return compute_feed_coverage(
        read_table(spark, data_dir, "taxi_snapshots"),
        get_records_with_arrival_time(read_table(spark, data_dir, "flight_batches")),
        get_regional_readings(read_table(spark, data_dir, "rain_snapshots")),
    )
