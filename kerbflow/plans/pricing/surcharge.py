"""Main pricing job: compute a surcharge for every hour with taxi, flight and rain data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.pricing import RAIN_STEP, surcharge
from kerbflow.places import AIRPORT, REGIONAL_STATIONS, Box
from kerbflow.plans.pricing.measures import (
    aggregate_demand_by_hour,
    aggregate_rain_by_hour,
    aggregate_supply_by_hour,
)
from kerbflow.sinks.output import OutputFolder
from kerbflow.sources.flights import get_records_with_arrival_time
from kerbflow.sources.rain import get_regional_readings
from kerbflow.sources.tables import Feeds

METRIC_COLUMNS = ("nb_taxi", "nb_passenger", "rain_effect", "surcharge")
PRICE_COLUMNS = ("date_hour", *METRIC_COLUMNS)
PRICE_SCHEMA = "date_hour string, " + ", ".join(
    f"{name} bigint" for name in METRIC_COLUMNS
)

PREVIEW_ROWS = 20

RESULT_TABLE = "surcharge"


def join_measures(supply: DataFrame, demand: DataFrame, rain: DataFrame) -> DataFrame:
    """Inner join hourly supply, demand and rain on ``date_hour``."""
    return demand.join(rain, "date_hour").join(supply, "date_hour")


def compute_hourly_measures(
    feeds: Feeds, box: Box = AIRPORT, stations: Sequence[str] = REGIONAL_STATIONS
) -> DataFrame:
    """Compute the surcharge inputs, using flights of every status and their scheduled aircraft."""
    return join_measures(
        aggregate_supply_by_hour(feeds.taxi_snapshots, box),
        aggregate_demand_by_hour(
            get_records_with_arrival_time(feeds.flight_batches, "plane_type"),
            feeds.plane_types,
        ),
        aggregate_rain_by_hour(get_regional_readings(feeds.rain_snapshots, stations)),
    )


def with_surcharge(measures: DataFrame, rain_step: int = RAIN_STEP) -> DataFrame:
    """Add ``surcharge`` to hourly measures."""
    price = surcharge(
        F.col("nb_taxi"), F.col("nb_passenger"), F.col("rain_effect"), rain_step
    )
    return measures.withColumn("surcharge", price)


def compute_hourly_prices(
    feeds: Feeds,
    box: Box = AIRPORT,
    stations: Sequence[str] = REGIONAL_STATIONS,
    rain_step: int = RAIN_STEP,
) -> DataFrame:
    """Return one row of ``PRICE_COLUMNS`` for each hour with data from all feeds."""
    return with_surcharge(
        compute_hourly_measures(feeds, box, stations), rain_step
    ).select(*PRICE_COLUMNS)


def get_first_hours(prices: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` rows ordered by ``date_hour``."""
    return prices.orderBy("date_hour").limit(num_rows)


def save_prices(prices: DataFrame, output: OutputFolder) -> None:
    """Overwrite the saved prices as headerless CSV with one row per hour."""
    output.write_csv(
        RESULT_TABLE, prices.sortWithinPartitions("date_hour"), header=False
    )


def read_saved_prices(output: OutputFolder) -> DataFrame:
    """Read the prices written by ``save_prices``."""
    # The hour key is never null, so an empty CSV field must have been an empty string.
    return output.read_csv(RESULT_TABLE, PRICE_SCHEMA, header=False).fillna(
        {"date_hour": ""}
    )


def hourly_surcharge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    box: Box = AIRPORT,
    stations: Sequence[str] = REGIONAL_STATIONS,
    rain_step: int = RAIN_STEP,
    preview: bool = False,
) -> DataFrame:
    """Compute hourly prices from taxi supply, arriving seats and rain, and save the result.

    Every ``rain_step`` wet readings add another multiple of the base price. The result is written
    to ``surcharge``, then read back and returned. ``preview`` prints the first 20 rows.
    """
    output = OutputFolder.of(spark, output_dir)
    save_prices(
        compute_hourly_prices(Feeds.read(spark, data_dir), box, stations, rain_step),
        output,
    )
    prices = read_saved_prices(output)
    if preview:
        get_first_hours(prices).show(PREVIEW_ROWS, truncate=False)
    return prices
