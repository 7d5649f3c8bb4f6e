"""Next-hour airport taxi count forecast, using ridge regression on time of day and lag features.

Counts are log-transformed because busy hours have higher variance than quiet ones.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.times import DAY, HOUR, to_seconds
from kerbflow.models.holdout import is_held_out
from kerbflow.operators.blocks import with_time_blocks
from kerbflow.operators.periods import filter_valid_hours
from kerbflow.operators.reuse import checkpointed
from kerbflow.plans.pricing.measures import aggregate_supply_by_hour
from kerbflow.sinks.output import OutputFolder
from kerbflow.sources.tables import read_table

MODEL = "supply_model"

# The window that each lag feature averages over, as (start, end) seconds before the current row.
_LAG_WINDOWS = {
    "last_hour": (HOUR, HOUR),
    "last_day": (DAY, HOUR),
    "day_before": (DAY, DAY),
}
_FEATURES = [
    *_LAG_WINDOWS,
    *[f"no_{name}" for name in _LAG_WINDOWS],
    *[f"at_{hour}" for hour in range(24)],
]
_RIDGE_PENALTY = 0.01


def build_supply_dataset(supply: DataFrame) -> DataFrame:
    """Build the ``label`` and features for each valid hour. Lag features use only earlier hours."""
    labelled = filter_valid_hours(supply).withColumns(
        {"second": to_seconds(F.col("hour_start")), "label": F.log("nb_taxi")}
    )
    block_window = Window.partitionBy("block").orderBy("second")
    lag_features = {
        name: F.avg("label").over(block_window.rangeBetween(-start, -end))
        for name, (start, end) in _LAG_WINDOWS.items()
    }
    return (
        with_time_blocks(labelled, lookback=DAY, width=30 * DAY)
        .withColumns(lag_features)
        .where(~F.col("borrowed"))
        .withColumns({f"no_{name}": F.isnull(name) for name in _LAG_WINDOWS})
        .withColumns({f"at_{hour}": F.hour("hour_start") == hour for hour in range(24)})
        .fillna(0.0, subset=list(_LAG_WINDOWS))
        .select("date_hour", "nb_taxi", "label", *_FEATURES)
    )


def fit_supply_model(train_df: DataFrame) -> PipelineModel:
    """Fit the regression in a single pass over the training data."""
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    regression = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal")
    return Pipeline(stages=[assembler, regression]).fit(train_df)


def predict_supply(model: PipelineModel, dataset: DataFrame) -> DataFrame:
    """Return ``date_hour``, the actual count and ``predicted_taxis`` for each row."""
    predicted_taxis = F.exp("prediction").alias("predicted_taxis")
    return model.transform(dataset).select("date_hour", "nb_taxi", predicted_taxis)


def backtest_supply(supply: DataFrame, output: OutputFolder) -> DataFrame:
    """Predict taxi counts for the holdout hours, with the training set's median as a baseline."""
    dataset = checkpointed(build_supply_dataset(supply))
    held_out = is_held_out(dataset, F.col("date_hour"))
    train_df = dataset.where(~held_out)
    (median,) = train_df.select(F.median("nb_taxi")).first()
    baseline = F.lit(median).cast("double").alias("baseline")
    if median is None:
        return train_df.select(
            "date_hour", "nb_taxi", baseline, baseline.alias("predicted_taxis")
        )
    fit_supply_model(train_df).write().overwrite().save(output.path_of(MODEL))
    predictions = predict_supply(
        PipelineModel.load(output.path_of(MODEL)), dataset.where(held_out)
    )
    return predictions.select("date_hour", "nb_taxi", baseline, "predicted_taxis")


def forecast_airport_supply(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a next-hour airport taxi count model, and backtest it on the latest hours.

    Saves ``supply_model``.
    """
    supply = aggregate_supply_by_hour(read_table(spark, data_dir, "taxi_snapshots"))
    return backtest_supply(supply, OutputFolder.of(spark, output_dir))
