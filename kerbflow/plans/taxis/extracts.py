"""Flat table extracts of the taxi feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.geo import Position
from kerbflow.places import AIRPORT, Box
from kerbflow.plans.collection.landing import land_feed_folder
from kerbflow.sinks.output import OutputFolder
from kerbflow.sources.schemas import TAXI_PROPERTIES_SCHEMA
from kerbflow.sources.tables import read_table
from kerbflow.sources.taxis import first_feature, taxi_points


def extract_count_series(snapshots: DataFrame) -> DataFrame:
    """Extract the reported ``timestamp`` and ``count`` from each document that has a feature."""
    properties = first_feature()["properties"]
    return snapshots.where(first_feature().isNotNull()).select(
        properties["timestamp"].alias("timestamp"),
        properties["taxi_count"].alias("count"),
    )


def save_count_series(snapshots: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the result of ``extract_count_series`` to ``taxi_counts`` as CSV and return it."""
    series = extract_count_series(snapshots)
    output.write_csv("taxi_counts", series)
    return series


def save_points(
    snapshots: DataFrame,
    output: OutputFolder,
    box: Box = AIRPORT,
    unordered: bool = False,
) -> DataFrame:
    """Overwrite the snapshots' date partitions in ``taxi_points`` and return the full table.

    Snapshots in ingestion order need no shuffle, since each task writes only a few dates.
    ``unordered`` input would produce many small files, so it is rebalanced by date first.
    """
    dated = snapshots.withColumn("slot_date", F.col("slot_ts").cast("date"))
    points = taxi_points(
        dated.hint("rebalance", "slot_date") if unordered else dated
    ).select(
        "snapshot_id",
        "fleet_id",
        "slot_date",
        "point_no",
        "date_hour",
        "longitude",
        "latitude",
        F.coalesce(Position.of_row().inside(box), F.lit(False)).alias("in_box"),
    )
    output.write_partitions("taxi_points", points, ["slot_date"])
    return output.read_table("taxi_points", points.schema)


def taxi_count_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each taxi snapshot's reported timestamp and count to CSV.

    Writes ``taxi_counts``.
    """
    snapshots = read_table(
        spark, data_dir, "taxi_snapshots", only=TAXI_PROPERTIES_SCHEMA
    )
    return save_count_series(snapshots, OutputFolder.of(spark, output_dir))


def taxi_count_series_from_folder(
    spark: SparkSession, taxi_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the reported timestamp and count of each taxi document in a directory to CSV.

    Writes ``taxi_counts``, plus the parsed documents and malformed files under ``landed``.
    """
    output = OutputFolder.of(spark, output_dir)
    return save_count_series(land_feed_folder(taxi_dir, "taxi", output), output)


def explode_taxi_points(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    box: Box = AIRPORT,
    unordered: bool = False,
) -> DataFrame:
    """Flatten taxi snapshots into a table of points partitioned by slot date.

    Overwrites the ``taxi_points`` partitions for the dates in the input. Set ``unordered`` if the
    snapshots are not in ingestion order.
    """
    snapshots = read_table(spark, data_dir, "taxi_snapshots")
    return save_points(snapshots, OutputFolder.of(spark, output_dir), box, unordered)
