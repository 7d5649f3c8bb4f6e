"""Additive hourly counts that can be summed across loads or streaming micro-batches.

The three feeds are unioned into a common schema in which each populates its own columns. A feed has
data for an hour if its sum for that hour is non-null.
"""

from collections.abc import Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.geo import Position
from kerbflow.functions.pricing import rain_flag
from kerbflow.functions.times import hour_start, month_label
from kerbflow.places import AIRPORT, REGIONAL_STATIONS, Box
from kerbflow.sources.capacity import with_seats
from kerbflow.sources.flights import get_records_with_arrival_time
from kerbflow.sources.rain import get_regional_readings
from kerbflow.sources.tables import Feeds
from kerbflow.sources.taxis import taxi_points

COUNT_COLUMNS = ("nb_taxi", "records", "nb_passenger", "rain_effect")
COUNT_SCHEMA = "date_hour string, " + ", ".join(
    f"{name} bigint" for name in COUNT_COLUMNS
)

# Maps each feed to the count column that all of its rows populate.
FEED_COUNT_COLUMNS = {"taxi": "nb_taxi", "flights": "records", "rain": "rain_effect"}


def month_partition() -> Column:
    """Return the month partition key for a row of a persisted hourly table."""
    return month_label(hour_start(F.col("date_hour")))


def build_count_rows(
    feeds: Feeds,
    box: Box = AIRPORT,
    stations: Sequence[str] = REGIONAL_STATIONS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Build a count row per taxi point, flight record and reading, keeping ``carried`` columns."""
    one = F.lit(1)
    common_columns = ("date_hour", *carried)
    points = taxi_points(feeds.taxi_snapshots).where(Position.of_row().inside(box))
    records = with_seats(
        get_records_with_arrival_time(feeds.flight_batches, "plane_type"),
        feeds.plane_types,
    )
    readings = get_regional_readings(feeds.rain_snapshots, stations)
    feed_dfs = [
        points.dropna(subset="date_hour").select(*common_columns, one.alias("nb_taxi")),
        records.select(
            *common_columns, one.alias("records"), F.col("seats").alias("nb_passenger")
        ),
        readings.select(
            *common_columns, rain_flag(F.col("value")).alias("rain_effect")
        ),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), feed_dfs)


def aggregate_hourly_counts(
    feeds: Feeds, box: Box = AIRPORT, stations: Sequence[str] = REGIONAL_STATIONS
) -> DataFrame:
    """Sum the counts for each hour in any feed, using a single streaming-compatible aggregation."""
    by_hour = build_count_rows(feeds, box, stations).groupBy("date_hour")
    return by_hour.agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])


def has_all_feeds() -> Column:
    """Return whether an hour has data from all three feeds and can therefore be priced."""
    return reduce(and_, map(F.isnotnull, FEED_COUNT_COLUMNS.values()))
