"""Per-row map lookups that resolve a plan's stops to visits and its routes to vehicles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.collections import MapLookup, with_map_lookup
from kerbflow.sources.routes import delivery_location


def with_served_visits(plans: DataFrame) -> DataFrame:
    """Add a ``visit`` field to each stop in ``solution``: its matching ``visits`` entry or null."""

    def enrich_solution(lookup: MapLookup) -> Column:
        def add_visit(stop: Column, index: Column) -> Column:
            return stop.withField(
                "visit", lookup(delivery_location(stop["location_id"], index))
            )

        return F.transform_values(
            "solution", lambda _, stops: F.transform(stops, add_visit)
        )

    return plans.withColumn(
        "solution", with_map_lookup(F.col("visits"), enrich_solution)
    )


def routes_with_vehicles(plans: DataFrame) -> DataFrame:
    """Return one row per route: ``driver``, ``stops`` and ``vehicle`` (null if not in ``fleet``)."""

    def enrich_routes(lookup: MapLookup) -> Column:
        return F.transform(
            F.map_entries("solution"),
            lambda route: route.withField("vehicle", lookup(route["key"])["value"]),
        )

    exploded_routes = F.inline(with_map_lookup(F.col("fleet"), enrich_routes))
    return plans.select("plan_id", exploded_routes.alias("driver", "stops", "vehicle"))
