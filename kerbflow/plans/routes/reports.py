"""Flatten solved delivery plans into tables. This module performs no route optimization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.plans.routes.lookups import with_served_visits
from kerbflow.sources.routes import (
    explode_fleet,
    explode_stops,
    explode_visits,
    visit_details,
)
from kerbflow.sources.tables import read_table


def stops_with_visits(plans: DataFrame) -> DataFrame:
    """Return every stop with the ``visit_id`` and details of its matching visit, if any."""
    stops = explode_stops(
        with_served_visits(plans).select("plan_id", "solution"), "visit"
    )
    details = visit_details(F.col("visit.value"))
    return stops.select("*", F.col("visit.key").alias("visit_id"), *details).drop(
        "visit"
    )


def tabulate_routes(plans: DataFrame) -> DataFrame:
    """Return one row per stop with the time window, duration and load of its visit."""
    return stops_with_visits(plans).select(
        "plan_id",
        "driver",
        "stop_no",
        "line_no",
        "location_id",
        "address",
        "arrival",
        "finish",
        F.col("window_start").alias("earliest"),
        F.col("window_end").alias("latest"),
        "duration",
        "load",
    )


def route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabulate solved delivery plans, one row per stop with the details of its visit."""
    return tabulate_routes(read_table(spark, data_dir, "route_plans"))


def flatten_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivery points of all route plans."""
    return explode_visits(read_table(spark, data_dir, "route_plans"))


def flatten_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the drivers of all route plans with their base, shift and capacity."""
    return explode_fleet(read_table(spark, data_dir, "route_plans"))
