"""Flatten delivery plans, which hold maps of visits, drivers and each driver's solved route."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEPOT = "depot"


def visit_details(visit: Column) -> list[Column]:
    """Return columns for a visit's time window, duration and load."""
    aliases = {
        "start": "window_start",
        "end": "window_end",
        "duration": "duration",
        "load": "load",
    }
    return [visit[field].alias(name) for field, name in aliases.items()]


def explode_visits(plans: DataFrame) -> DataFrame:
    """Return one row per requested visit."""
    visit = F.col("visit")
    return plans.select(
        "plan_id", F.explode("visits").alias("visit_id", "visit")
    ).select(
        "plan_id",
        "visit_id",
        visit["location"]["name"].alias("address"),
        *visit_details(visit),
    )


def explode_fleet(plans: DataFrame) -> DataFrame:
    """Return one row per available driver."""
    return plans.select(
        "plan_id", F.explode("fleet").alias("driver", "vehicle")
    ).select(
        "plan_id",
        "driver",
        F.col("vehicle.start_location.id").alias("location_id"),
        F.col("vehicle.start_location.name").alias("address"),
        "vehicle.shift_start",
        "vehicle.shift_end",
        "vehicle.capacity",
    )


def explode_stops(plans: DataFrame, *extra_fields: str) -> DataFrame:
    """Return one row per solution stop, with the plan's other columns and any extra stop fields.

    ``stop_no`` is the 0-based position within a route. ``line_no`` is the 1-based position within
    the plan, with drivers sorted in descending order.
    """

    def build_route_lines(route: Column) -> Column:
        driver = route["key"].alias("driver")
        return F.transform(
            F.coalesce(route["value"], F.array()),
            lambda stop, index: F.struct(
                driver, index.alias("stop_no"), stop.alias("stop")
            ),
        )

    routes = F.sort_array(F.map_entries("solution"), asc=False)
    plans_with_lines = plans.withColumn(
        "lines", F.flatten(F.transform(routes, build_route_lines))
    )
    # posexplode_outer prevents Spark from inferring a filter that would evaluate `lines` twice.
    lines = plans_with_lines.select(
        "*", F.posexplode_outer("lines").alias("position", "line")
    )
    return lines.where(F.isnotnull("position")).select(
        *[name for name in plans.columns if name != "solution"],
        "line.driver",
        "line.stop_no",
        (F.col("position") + 1).alias("line_no"),
        "line.stop.location_id",
        F.col("line.stop.location_name").alias("address"),
        F.col("line.stop.arrival_time").alias("arrival"),
        F.col("line.stop.finish_time").alias("finish"),
        *[f"line.stop.{name}" for name in extra_fields],
    )


def delivery_location(location_id: Column, stop_no: Column) -> Column:
    """Return a stop's delivery location ID, or null for a route's first stop and for the depot."""
    return F.when((stop_no > 0) & (location_id != DEPOT), location_id)
