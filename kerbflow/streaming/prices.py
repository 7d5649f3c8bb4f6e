"""Streaming updates to the hourly surcharge."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbflow.places import AIRPORT, REGIONAL_STATIONS, Box
from kerbflow.plans.pricing.surcharge import PRICE_COLUMNS, PRICE_SCHEMA, with_surcharge
from kerbflow.plans.pricing.tallies import (
    has_all_feeds,
    month_partition,
    aggregate_hourly_counts,
)
from kerbflow.sinks.output import OutputFolder
from kerbflow.sinks.tables import MergedTable
from kerbflow.sources.tables import Feeds, read_table
from kerbflow.streaming.runtime import (
    CALENDAR_STATE_PARTITIONS,
    Pace,
    await_all,
    start_upserting,
    stream_table,
    with_state_partitions,
)


def price_table(output: OutputFolder) -> MergedTable:
    """Return the ``live_prices`` table, partitioned by month."""
    return MergedTable(output, "live_prices", PRICE_SCHEMA, month_partition())


def start_pricing(
    feeds: Feeds,
    output: OutputFolder,
    pace: Pace = Pace(),
    box: Box = AIRPORT,
    stations: Sequence[str] = REGIONAL_STATIONS,
) -> StreamingQuery:
    """Start a query that reprices the hours affected by each micro-batch of the three streams.

    The feeds are combined in one aggregation rather than a join, so state is four numbers per hour.
    """
    hourly_counts = aggregate_hourly_counts(feeds, box, stations).where(has_all_feeds())
    prices = with_surcharge(hourly_counts).select(*PRICE_COLUMNS)
    return start_upserting(prices, price_table(output), ["date_hour"], pace)


def stream_hourly_surcharge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    box: Box = AIRPORT,
    stations: Sequence[str] = REGIONAL_STATIONS,
    state_partitions: int = CALENDAR_STATE_PARTITIONS,
) -> DataFrame:
    """Update the surcharge table as the feeds stream in, including late-arriving documents.

    Maintains the ``live_prices`` table.
    """
    output = OutputFolder.of(with_state_partitions(spark, state_partitions), output_dir)
    feeds = Feeds(
        stream_table(data_dir, "taxi_snapshots", output, pace),
        stream_table(data_dir, "flight_batches", output, pace),
        stream_table(data_dir, "rain_snapshots", output, pace),
        read_table(output.spark, data_dir, "plane_types"),
    )
    await_all(start_pricing(feeds, output, pace, box, stations))
    return price_table(OutputFolder(spark, output.path)).read()
