"""Validate solved routes against their requested visits and constraints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.arithmetic import sum_or_zero
from kerbflow.functions.times import clock_minutes
from kerbflow.plans.routes.lookups import routes_with_vehicles, with_served_visits
from kerbflow.sources.routes import delivery_location
from kerbflow.sources.tables import read_table

# The first and last stops of a route are assumed to be the depot.
_DEPOT_STOPS = 2


def reconcile_plans(plans: DataFrame) -> DataFrame:
    """Count each plan's nominal deliveries and reconcile its stops with its requested visits.

    ``total_deliveries`` sums route lengths minus depot stops, so a malformed route lowers it.
    Each plan is checked within its own row using array sorts and set operations to avoid a shuffle.
    """

    def get_delivery_locations(stops: Column) -> Column:
        return F.transform(
            stops, lambda stop, index: delivery_location(stop["location_id"], index)
        )

    routes = F.array_compact(F.map_values("solution"))
    with_locations = plans.withColumns(
        {
            "asked": F.coalesce(F.map_keys("visits"), F.array()),
            "served": F.sort_array(
                F.coalesce(
                    F.array_compact(
                        F.flatten(F.transform(routes, get_delivery_locations))
                    ),
                    F.array(),
                )
            ),
        }
    )
    served = F.col("served")
    duplicate_locations = F.filter(
        served, lambda location, index: location == F.get(served, index - 1)
    )
    return with_locations.select(
        "plan_id",
        _array_size_or_zero(routes).alias("routes"),
        (
            _array_size_or_zero(F.flatten(routes))
            - _DEPOT_STOPS * _array_size_or_zero(routes)
        ).alias("total_deliveries"),
        _array_size_or_zero(F.col("asked")).alias("requested"),
        _array_size_or_zero(F.array_except("asked", served)).alias("unserved"),
        _array_size_or_zero(F.array_intersect("asked", duplicate_locations)).alias(
            "served_twice"
        ),
        _count_unmatched(served, F.col("asked")).alias("unknown_stops"),
    )


def _array_size_or_zero(elements: Column) -> Column:
    return F.zeroifnull(F.array_size(elements)).cast("long")


def _count_unmatched(served: Column, requested: Column) -> Column:
    """Count the locations in ``served`` that are not in ``requested``, including duplicates.

    Sorting the combined array groups stops directly after their matching requested location.
    """

    def tag_locations(locations: Column, is_stop: bool) -> Column:
        return F.transform(
            locations, lambda x: F.struct(x.alias("name"), F.lit(is_stop).alias("stop"))
        )

    def accumulate(acc: Column, entry: Column) -> Column:
        is_unmatched = entry["stop"] & ~entry["name"].eqNullSafe(acc["listing"])
        last_requested = F.when(entry["stop"], acc["listing"]).otherwise(entry["name"])
        return F.struct(
            last_requested.alias("listing"),
            (acc["n"] + is_unmatched.cast("long")).alias("n"),
        )

    merged = F.sort_array(
        F.concat(tag_locations(requested, False), tag_locations(served, True))
    )
    initial_state = F.struct(
        F.lit(None).cast("string").alias("listing"), F.lit(0).cast("long").alias("n")
    )
    return F.aggregate(merged, initial_state, accumulate)["n"]


def audit_routes(plans: DataFrame) -> DataFrame:
    """Check each route against its delivery time windows, vehicle capacity and shift end.

    An unparseable time is not counted as a window violation and leaves ``overtime_minutes`` null.
    """
    exploded_stops = F.posexplode_outer("stops").alias("stop_no", "stop")
    stops = _routes_with_limits(plans).select("*", exploded_stops)
    arrival = clock_minutes(F.col("stop.arrival_time"))
    visit = F.col("stop.visit.value")
    return (
        stops.groupBy("plan_id", "driver", "capacity", "overtime")
        .agg(
            F.count("stop.visit").alias("deliveries"),
            sum_or_zero(visit["load"]).alias("total_load"),
            F.count_if(arrival < clock_minutes(visit["start"])).alias("early_stops"),
            F.count_if(arrival > clock_minutes(visit["end"])).alias("late_stops"),
            (sum_or_zero(visit["load"]) > F.col("capacity")).alias("over_capacity"),
            F.when(F.col("overtime") < 0, 0)
            .otherwise(F.col("overtime"))
            .alias("overtime_minutes"),
        )
        .drop("capacity", "overtime")
    )


def _routes_with_limits(plans: DataFrame) -> DataFrame:
    """Return each route with its vehicle capacity and overtime in minutes past the shift end."""
    vehicle = F.col("vehicle")
    last_stop = F.try_element_at("stops", F.lit(-1))
    overtime = clock_minutes(last_stop["arrival_time"]) - clock_minutes(
        vehicle["shift_end"]
    )
    return routes_with_vehicles(with_served_visits(plans)).select(
        "plan_id", "driver", "stops", "vehicle.capacity", overtime.alias("overtime")
    )


def total_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each plan's deliveries and reconcile its routes with the requested visits."""
    return reconcile_plans(read_table(spark, data_dir, "route_plans"))


def driver_route_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each driver's route against time windows, capacity and the end of the shift."""
    return audit_routes(read_table(spark, data_dir, "route_plans"))
