"""Hourly taxi supply for areas other than the airport, by zone and by nearest rain gauge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.geo import Position
from kerbflow.functions.pricing import is_wet
from kerbflow.operators.spatial import points_in_boxes, with_nearest_site
from kerbflow.places import CITY, Box
from kerbflow.sources.rain import rain_readings
from kerbflow.sources.tables import read_table
from kerbflow.sources.taxis import taxi_points


def aggregate_supply_by_zone(snapshots: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute ``nb_taxi`` per zone and hour. A point in overlapping zones counts in each."""
    points = taxi_points(snapshots).dropna(subset="date_hour")
    zone_points = points_in_boxes(points, zones.select("zone_id", *Box._fields), CITY)
    counts = zone_points.groupBy("zone_id", "date_hour").agg(
        F.count("*").alias("nb_taxi")
    )
    return counts.join(zones, "zone_id").select(
        "zone_id", "date_hour", "zone_name", "nb_taxi"
    )


def aggregate_supply_by_gauge(
    snapshots: DataFrame, readings: DataFrame, stations: DataFrame
) -> DataFrame:
    """Count city ``points`` per nearest gauge and hour; ``raining`` is null without a reading."""
    keys = ["station_id", "date_hour"]
    points = taxi_points(snapshots).where(
        F.isnotnull("date_hour") & Position.of_row().inside(CITY)
    )
    station_points = with_nearest_site(points, stations, "station_id", CITY)
    supply = station_points.groupBy(*keys).agg(F.count("*").alias("points"))
    matched_readings = readings.join(stations, "station_id", "left_semi")
    weather = matched_readings.groupBy(*keys).agg(
        F.bool_or(is_wet(F.col("value"))).alias("raining")
    )
    return supply.join(weather, keys, "left")


def zone_hourly_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly taxi supply for the bounding boxes in ``taxi_zones``."""
    snapshots = read_table(spark, data_dir, "taxi_snapshots")
    return aggregate_supply_by_zone(
        snapshots, read_table(spark, data_dir, "taxi_zones")
    )


def local_rain_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each available taxi to its nearest gauge to compare local supply with rainfall."""
    return aggregate_supply_by_gauge(
        read_table(spark, data_dir, "taxi_snapshots"),
        rain_readings(read_table(spark, data_dir, "rain_snapshots")),
        read_table(spark, data_dir, "rain_stations"),
    )
