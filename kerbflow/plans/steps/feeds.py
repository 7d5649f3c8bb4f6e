"""Steps that parse and filter the taxi and rain feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbflow.functions.geo import Position
from kerbflow.places import AIRPORT, REGIONAL_STATIONS, Box
from kerbflow.plans.rain.gauges import get_flagged_readings
from kerbflow.sources.rain import get_regional_readings
from kerbflow.sources.tables import read_table
from kerbflow.sources.taxis import taxi_documents, taxi_points


def first_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the timestamp and coordinates from each taxi snapshot."""
    documents = taxi_documents(read_table(spark, data_dir, "taxi_snapshots"))
    return documents.select("snapshot_id", "snapshot_time", "coordinates")


def snapshot_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each taxi snapshot's hour bucket alongside its requested slot."""
    documents = taxi_documents(read_table(spark, data_dir, "taxi_snapshots"))
    return documents.select("snapshot_id", "slot_ts", "snapshot_time", "date_hour")


def points_in_box(spark: SparkSession, data_dir: str, box: Box = AIRPORT) -> DataFrame:
    """Return the taxi points strictly inside a bounding box."""
    points = taxi_points(read_table(spark, data_dir, "taxi_snapshots"))
    box_points = points.where(Position.of_row().inside(box))
    return box_points.select(
        "snapshot_id", "point_no", "date_hour", "longitude", "latitude"
    )


def counted_readings(
    spark: SparkSession, data_dir: str, stations: Sequence[str] = REGIONAL_STATIONS
) -> DataFrame:
    """Return the regional rain gauge readings used for pricing."""
    readings = get_regional_readings(
        read_table(spark, data_dir, "rain_snapshots"), stations
    )
    return readings.select(
        "snapshot_id", "reading_no", "date_hour", "station_id", "value"
    )


def rain_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by reported value and rain flag."""
    readings = get_flagged_readings(read_table(spark, data_dir, "rain_snapshots"))
    return (
        readings.groupBy("value", "rain_flag")
        .count()
        .withColumnRenamed("count", "readings")
    )
