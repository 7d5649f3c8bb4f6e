"""Spatial density of available taxis: heat maps, hotspots and clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.arithmetic import div
from kerbflow.functions.geo import Position
from kerbflow.operators.clustering import cluster_points
from kerbflow.operators.components import connected_cells
from kerbflow.places import CITY, Box
from kerbflow.sources.tables import read_table
from kerbflow.sources.taxis import taxi_points

# Grid resolution: about 1 km for the heat map and about 100 m for hotspots.
COARSE_CELLS_PER_DEGREE = 100
FINE_CELLS_PER_DEGREE = 1000

# Maximum distance, in degrees, between a stand and the centroid of the taxis it serves.
STAND_TOLERANCE = 0.001


def build_heat_map(points: DataFrame) -> DataFrame:
    """Aggregate ``points``, ``fleets`` and the share of hourly points per hour and coarse cell."""
    position = Position.of_row()
    fleet_counts = (
        points.where(F.isnotnull("date_hour") & position.on_globe())
        .groupBy("date_hour", *position.cell(COARSE_CELLS_PER_DEGREE), "fleet_id")
        .count()
    )
    cells = fleet_counts.groupBy("date_hour", "cell_x", "cell_y").agg(
        F.sum("count").alias("points"), F.count("*").alias("fleets")
    )
    hourly_totals = fleet_counts.groupBy("date_hour").agg(
        F.sum("count").alias("hour_points")
    )
    share = F.col("points") / F.col("hour_points")
    return cells.join(hourly_totals, "date_hour").select(
        *cells.columns, share.alias("hour_share")
    )


def count_points_by_fine_cell(points: DataFrame) -> DataFrame:
    """Count ``points`` per non-empty fine grid cell over the full history."""
    position = Position.of_row()
    by_cell = points.where(position.is_fix()).groupBy(
        *position.cell(FINE_CELLS_PER_DEGREE)
    )
    return by_cell.agg(F.count("*").alias("points"))


def find_busiest_cells(cells: DataFrame, share_denominator: int) -> DataFrame:
    """Return the cells that contain at least ``1 / share_denominator`` of all points.

    The counts are exact. The grid has so few cells that each task's partial aggregates are no
    larger than a frequency sketch would be.
    """
    total = cells.select(F.sum("points")).scalar()
    return cells.where(F.col("points") * share_denominator >= total).select(
        "cell_x",
        "cell_y",
        F.col("points").alias("estimated_points"),
        total.alias("total_points"),
    )


def find_hotspots(cells: DataFrame, density_factor: int) -> DataFrame:
    """Label connected components of cells with at least ``density_factor`` times the mean count."""
    min_points = div(
        F.sum("points") * density_factor + F.count("*") - 1, F.nullifzero(F.count("*"))
    )
    dense_cells = cells.where(F.col("points") >= cells.select(min_points).scalar())
    labelled = connected_cells(dense_cells).withColumnsRenamed(
        {"area_x": "hotspot_x", "area_y": "hotspot_y"}
    )
    totals = labelled.groupBy("hotspot_x", "hotspot_y").agg(
        F.count("*").alias("hotspot_cells"), F.sum("points").alias("hotspot_points")
    )
    joined = labelled.join(totals, ["hotspot_x", "hotspot_y"])
    return joined.select(*labelled.columns, "hotspot_cells", "hotspot_points")


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxi_points(read_table(spark, data_dir, "taxi_snapshots"))


def taxi_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a city-wide heat map of available taxis for each hour."""
    return build_heat_map(_read_points(spark, data_dir))


def approx_busiest_cells(
    spark: SparkSession, data_dir: str, share_denominator: int = 1000
) -> DataFrame:
    """Find fine grid cells with at least ``1 / share_denominator`` of all taxi observations."""
    return find_busiest_cells(
        count_points_by_fine_cell(_read_points(spark, data_dir)), share_denominator
    )


def taxi_hotspots(
    spark: SparkSession, data_dir: str, density_factor: int = 3
) -> DataFrame:
    """Find connected components of dense cells as candidates for new surcharge areas."""
    return find_hotspots(
        count_points_by_fine_cell(_read_points(spark, data_dir)), density_factor
    )


def taxi_stand_centres(
    spark: SparkSession, data_dir: str, num_stands: int = 20, box: Box = CITY
) -> DataFrame:
    """Propose taxi stands by clustering all positions observed in the city."""
    points = _read_points(spark, data_dir).where(Position.of_row().inside(box))
    centroids = cluster_points(points, num_stands, STAND_TOLERANCE)
    return centroids.withColumnRenamed("cluster_no", "stand_no")
