"""Steps that build the route report."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans.routes.reports import stops_with_visits
from kerbflow.sources.routes import explode_stops
from kerbflow.sources.tables import read_table

_STOP_KEY = ("plan_id", "driver", "stop_no")


def flatten_route_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all solved routes into one row per stop."""
    stops = explode_stops(read_table(spark, data_dir, "route_plans"))
    return stops.select(*_STOP_KEY, "location_id", "address", "arrival", "finish")


def stop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop with its matching visit, if any."""
    stops = stops_with_visits(read_table(spark, data_dir, "route_plans"))
    return stops.select(
        *_STOP_KEY, "visit_id", "window_start", "window_end", "duration", "load"
    )


def stops_in_report_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stops sorted by plan, driver (in reverse order) and stop sequence."""
    stops = explode_stops(read_table(spark, data_dir, "route_plans"))
    return stops.select(*_STOP_KEY, "line_no", "location_id").orderBy(
        "plan_id", "line_no"
    )
