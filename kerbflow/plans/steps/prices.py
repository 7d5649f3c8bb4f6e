"""Steps that compute prices from hourly metrics and write the result."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans.pricing.measures import hourly_passengers, hourly_wet_stations
from kerbflow.plans.pricing.surcharge import (
    RESULT_TABLE,
    get_first_hours,
    compute_hourly_measures,
    compute_hourly_prices,
    save_prices,
)
from kerbflow.sinks.output import OutputFolder
from kerbflow.sources.tables import Feeds


def hourly_rain_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the regional gauge readings that indicate rain in each hour."""
    return hourly_wet_stations(spark, data_dir).select("date_hour", "rain_effect")


def demand_with_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join hourly passenger demand with the rain effect, without requiring taxi data."""
    demand = hourly_passengers(spark, data_dir).select("date_hour", "nb_passenger")
    return demand.join(hourly_rain_effect(spark, data_dir), "date_hour")


def formula_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taxi, passenger and rain metrics for hours that have all three."""
    metrics = compute_hourly_measures(Feeds.read(spark, data_dir))
    return metrics.select("date_hour", "nb_taxi", "nb_passenger", "rain_effect")


def unsaved_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly prices without writing them."""
    return compute_hourly_prices(Feeds.read(spark, data_dir))


def price_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 hourly prices."""
    return get_first_hours(unsaved_prices(spark, data_dir))


def saved_price_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the prices and read them back as raw text lines.

    Writes ``surcharge``.
    """
    output = OutputFolder.of(spark, output_dir)
    save_prices(unsaved_prices(spark, data_dir), output)
    return output.read_lines(RESULT_TABLE)
