"""Day-ahead forecasts of passenger count and surcharge.

The timetable repeats, and the showers that cause extreme prices can't be predicted from the
previous day's weather. The forecast is therefore the typical value for the time of day.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.arithmetic import div
from kerbflow.functions.pricing import surcharge
from kerbflow.functions.times import DAY, add_seconds
from kerbflow.models.holdout import is_held_out
from kerbflow.models.medians import MedianModel
from kerbflow.operators.periods import filter_valid_hours
from kerbflow.operators.reuse import checkpointed
from kerbflow.plans.pricing.surcharge import compute_hourly_prices
from kerbflow.sinks.output import OutputFolder
from kerbflow.sources.tables import Feeds

# The timetable can be learnt from a day or two of data, but rainfall patterns take weeks.
TIMETABLE_SHRINKAGE = 0.5
WEATHER_SHRINKAGE = 50.0


def with_calendar_features(hourly_df: DataFrame) -> DataFrame:
    """Filter to valid hours and add the time-of-day columns that the models group by."""
    hour = F.hour("hour_start")
    return filter_valid_hours(hourly_df).withColumns(
        {"hour_of_day": hour, "quarter_of_day": div(hour, 6)}
    )


class PriceModel(NamedTuple):
    """Median models for the passenger count and, on a log scale, the dry price and rain uplift."""

    passengers: MedianModel
    dry_price: MedianModel
    rain_uplift: MedianModel

    @classmethod
    def fit(cls, hourly_df: DataFrame) -> "PriceModel":
        """Fit on hourly prices prepared by ``with_calendar_features``."""
        log_dry_price = F.log1p(
            surcharge(F.col("nb_taxi"), F.col("nb_passenger"), rain=F.lit(0))
        )
        train_df = hourly_df.withColumn("dry", log_dry_price)
        passengers = MedianModel.fit(
            train_df, "nb_passenger", [["hour_of_day"]], TIMETABLE_SHRINKAGE
        )
        dry_price = MedianModel.fit(
            train_df, "dry", [["hour_of_day"]], TIMETABLE_SHRINKAGE
        )
        residuals = dry_price.predict(hourly_df, "typical").withColumn(
            "uplift", F.log1p("surcharge") - F.col("typical")
        )
        rain_uplift = MedianModel.fit(
            residuals, "uplift", [["quarter_of_day"]], WEATHER_SHRINKAGE
        )
        return cls(passengers, dry_price, rain_uplift)

    def predict(self, hourly_df: DataFrame) -> DataFrame:
        """Add ``predicted_passengers`` and ``predicted_surcharge``.

        The input must be prepared by ``with_calendar_features``.
        """
        predictions = hourly_df
        for name, submodel in self._asdict().items():
            predictions = submodel.predict(predictions, name)
        price = F.expm1(F.col("dry_price") + F.col("rain_uplift"))
        return predictions.select(
            *hourly_df.columns,
            F.greatest("passengers", F.lit(0.0)).alias("predicted_passengers"),
            F.greatest(price, F.lit(0.0)).alias("predicted_surcharge"),
        )

    def save(self, output: OutputFolder) -> None:
        """Save the three submodels under ``price_model``."""
        for name, submodel in self._asdict().items():
            submodel.save(output, f"price_model/{name}")

    @classmethod
    def load(cls, output: OutputFolder) -> "PriceModel":
        """Load a model written by ``save``."""
        return cls(
            *(MedianModel.load(output, f"price_model/{name}") for name in cls._fields)
        )


def backtest_prices(prices: DataFrame, output: OutputFolder) -> DataFrame:
    """Predict holdout passengers and surcharge, training on data up to a day before the holdout.

    With less than a day of history the training set is empty, and both predictions are 0.
    """
    hourly_df = checkpointed(
        with_calendar_features(prices.where(F.col("surcharge") >= 0))
    )
    hour_start = F.col("hour_start")
    has_history = hour_start > hourly_df.select(F.min(hour_start)).scalar()
    test_df = hourly_df.where(is_held_out(hourly_df, F.col("date_hour")))
    train_cutoff = test_df.select(add_seconds(F.min(hour_start), F.lit(-DAY))).scalar()
    PriceModel.fit(checkpointed(hourly_df.where(hour_start <= train_cutoff))).save(
        output
    )
    predictions = PriceModel.load(output).predict(test_df.where(has_history))
    return predictions.select(
        "date_hour",
        "nb_passenger",
        "surcharge",
        "predicted_passengers",
        "predicted_surcharge",
    )


def forecast_surcharge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a day-ahead passenger and surcharge model, and backtest it on the latest hours.

    Saves ``price_model``.
    """
    prices = compute_hourly_prices(Feeds.read(spark, data_dir))
    return backtest_prices(prices, OutputFolder.of(spark, output_dir))
