"""Steps that turn hourly metrics into dashboard values, including hours without a price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.display import available_taxis, row_to_text, weather_icon_counts
from kerbflow.plans.dashboard.result import (
    collect_codes_by_hour,
    build_hourly_previews,
    publish,
    read_published,
)
from kerbflow.plans.pricing.measures import (
    hourly_wet_stations,
    aggregate_supply_by_hour,
)
from kerbflow.plans.pricing.surcharge import PRICE_COLUMNS, compute_hourly_prices
from kerbflow.sinks.output import OutputFolder
from kerbflow.sources.tables import Feeds, read_table


def hourly_flight_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight codes for each hour in their published format."""
    return collect_codes_by_hour(read_table(spark, data_dir, "flight_batches"))


def hourly_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flight codes per hour."""
    return build_hourly_previews(read_table(spark, data_dir, "flight_batches")).drop(
        "flight_preview"
    )


def hourly_flight_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each hour's list of flight codes to fit the dashboard."""
    return build_hourly_previews(read_table(spark, data_dir, "flight_batches")).drop(
        "flight_count"
    )


def hourly_available_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly airport observation counts and the taxi count displayed for each."""
    supply = aggregate_supply_by_hour(read_table(spark, data_dir, "taxi_snapshots"))
    return supply.withColumn("available_taxis", available_taxis(F.col("nb_taxi")))


def hourly_weather_icons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rainy and sunny icons for each hour."""
    rain = hourly_wet_stations(spark, data_dir)
    return rain.select("date_hour", *weather_icon_counts(F.col("rain_effect")))


def served_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each hourly price row to the text served to the dashboard."""
    prices = compute_hourly_prices(Feeds.read(spark, data_dir))
    return prices.select("date_hour", row_to_text(*PRICE_COLUMNS).alias("row_text"))


def published_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the result and read all eight fields back by position.

    Writes ``published``.
    """
    feeds = Feeds.read(spark, data_dir)
    output = OutputFolder.of(spark, output_dir)
    publish(
        compute_hourly_prices(feeds),
        collect_codes_by_hour(feeds.flight_batches),
        output,
    )
    return read_published(output)
