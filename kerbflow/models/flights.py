"""Models that predict a flight's arrival delay and seat capacity from its schedule.

Services repeat daily, so the history of a flight's own service is the best predictor. For an unseen
service, the models fall back on route, carrier or duration.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.arithmetic import floor_div
from kerbflow.functions.flights import delay_seconds, flight_duration
from kerbflow.functions.times import MINUTE, wall_clock
from kerbflow.models.holdout import is_held_out
from kerbflow.models.medians import MedianModel
from kerbflow.operators.reuse import checkpointed
from kerbflow.sinks.output import OutputFolder
from kerbflow.sources.capacity import with_seats
from kerbflow.sources.flights import ARRIVAL_FIELDS, FLIGHT_KEY, current_flights
from kerbflow.sources.tables import read_table

_ROUTE = ("carrier_code", "departure_airport")
_SERVICE = (*_ROUTE, "flight_number")

DELAY_LEVELS = (("published_hour",), ("carrier_code",), _ROUTE, _SERVICE)
SEAT_LEVELS = (("scheduled_hours",), ("departure_airport",), _ROUTE, _SERVICE)

# Delays need more shrinkage: they vary daily, while a service nearly always uses the same aircraft.
DELAY_SHRINKAGE = 3.0
SEAT_SHRINKAGE = 0.2


def build_delay_dataset(batches: DataFrame) -> DataFrame:
    """Return landed flights with a known ``delay_minutes``, along with their schedule features."""
    flights = current_flights(batches, "status", *ARRIVAL_FIELDS).select(
        *FLIGHT_KEY,
        F.hour(wall_clock(F.col("published_arrival"))).alias("published_hour"),
        (delay_seconds() / MINUTE).alias("delay_minutes"),
    )
    return flights.dropna(subset="delay_minutes")


def build_seat_dataset(batches: DataFrame, plane_types: DataFrame) -> DataFrame:
    """Return every flight with its duration and its scheduled plane type's ``seats`` (nullable)."""
    flights = current_flights(batches, "plane_type", "block_minutes", "air_minutes")
    scheduled_hours = floor_div(flight_duration(), 60).alias("scheduled_hours")
    return with_seats(flights, plane_types).select(
        *FLIGHT_KEY, scheduled_hours, "seats"
    )


def backtest_delays(dataset: DataFrame, output: OutputFolder) -> DataFrame:
    """Predict delays for the holdout days, with the training set's median as a baseline."""
    dataset = checkpointed(dataset)
    held_out = is_held_out(dataset, _published_day())
    train_df = dataset.where(~held_out)
    model = MedianModel.fit(train_df, "delay_minutes", DELAY_LEVELS, DELAY_SHRINKAGE)
    predictions = model.saved(output, "delay_model").predict(
        dataset.where(held_out), "predicted_delay"
    )
    # An exact median is cheap: it keeps one count per distinct delay, and delays are whole seconds.
    baseline = train_df.select(F.median("delay_minutes")).scalar().alias("baseline")
    return predictions.dropna(subset="predicted_delay").select(
        *FLIGHT_KEY, "delay_minutes", baseline, "predicted_delay"
    )


def backtest_seats(dataset: DataFrame, output: OutputFolder) -> DataFrame:
    """Impute missing seat counts, and also estimate the holdout days' to measure the error."""
    dataset = checkpointed(dataset)
    needs_estimate = is_held_out(dataset, _published_day()) | F.isnull("seats")
    model = MedianModel.fit(
        dataset.where(~needs_estimate), "seats", SEAT_LEVELS, SEAT_SHRINKAGE
    )
    estimates = model.saved(output, "seat_model").predict(
        dataset.where(needs_estimate), "estimated_seats"
    )
    return estimates.dropna(subset="estimated_seats").drop("scheduled_hours")


def _published_day() -> Column:
    return F.substring("published_arrival", 1, 10)


def predict_arrival_delay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and backtest a schedule-based delay model, to estimate when passengers will arrive.

    Saves ``delay_model``.
    """
    dataset = build_delay_dataset(read_table(spark, data_dir, "flight_batches"))
    return backtest_delays(dataset, OutputFolder.of(spark, output_dir))


def estimate_unknown_seats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate seats from route, carrier and duration where the plane type's capacity is unknown.

    Saves ``seat_model``.
    """
    batches = read_table(spark, data_dir, "flight_batches")
    dataset = build_seat_dataset(batches, read_table(spark, data_dir, "plane_types"))
    return backtest_seats(dataset, OutputFolder.of(spark, output_dir))
