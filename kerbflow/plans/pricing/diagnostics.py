"""Check the pricing assumptions that supply is plausible, follows demand and responds to rain."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.arithmetic import has_multiple_values
from kerbflow.functions.geo import Position
from kerbflow.functions.times import HOUR, add_seconds
from kerbflow.operators.periods import filter_valid_hours
from kerbflow.places import AIRPORT, Box
from kerbflow.plans.pricing.measures import (
    hourly_passengers,
    hourly_wet_stations,
    aggregate_supply_by_hour,
)
from kerbflow.sources.tables import read_table
from kerbflow.sources.taxis import taxi_points


def score_supply_anomalies(supply: DataFrame, threshold: float) -> DataFrame:
    """Score each hour's ``nb_taxi`` against the baseline (``usual``) for that hour of the day.

    Uses the median and the median absolute deviation, which are robust to the outliers being
    detected. Each window partition holds one row per day.
    """
    window = Window.partitionBy("hour_of_day")
    deviation = F.col("nb_taxi") - F.col("usual")
    return (
        filter_valid_hours(supply)
        .withColumn("hour_of_day", F.hour("hour_start"))
        .withColumn("usual", F.median("nb_taxi").over(window))
        .withColumn("spread", F.median(F.abs(deviation)).over(window))
        .withColumn("score", F.try_divide(deviation, "spread"))
        .withColumn("anomaly", F.coalesce(F.abs("score") > threshold, F.lit(False)))
        .select("date_hour", "nb_taxi", "usual", "spread", "score", "anomaly")
    )


def correlate_by_lag(supply: DataFrame, demand: DataFrame, max_lag: int) -> DataFrame:
    """Compute the Pearson correlation of passengers with taxis ``lag_hours`` later, per lag."""
    arrivals = filter_valid_hours(demand).dropna(subset="nb_passenger")
    shifted = arrivals.withColumn(
        "lag_hours", F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag)))
    ).withColumn(
        "hour_start", add_seconds(F.col("hour_start"), F.col("lag_hours") * HOUR)
    )
    # In ANSI mode, Spark's built-in corr raises an error if either column is constant.
    correlation = F.try_divide(
        F.covar_pop("nb_passenger", "nb_taxi"),
        F.stddev_pop("nb_passenger") * F.stddev_pop("nb_taxi"),
    )
    by_lag = (
        shifted.join(filter_valid_hours(supply), "hour_start")
        .groupBy("lag_hours")
        .agg(
            F.count("*").alias("pairs"),
            F.when(
                has_multiple_values("nb_passenger") & has_multiple_values("nb_taxi"),
                correlation,
            ).alias("correlation"),
        )
    )
    lags = supply.sparkSession.range(-max_lag, max_lag + 1, numPartitions=1)
    all_lags = lags.select(F.col("id").cast("int").alias("lag_hours"))
    return all_lags.join(by_lag, "lag_hours", "left").fillna({"pairs": 0})


def regress_share_on_rain(
    snapshots: DataFrame, rain: DataFrame, box: Box = AIRPORT
) -> DataFrame:
    """Regress the share of taxis in ``box`` on the share of wet readings, per hour of the day."""
    position = Position.of_row()
    taxi_shares = (
        taxi_points(snapshots)
        .where(position.on_globe())
        .groupBy("date_hour")
        .agg((F.count_if(position.inside(box)) / F.count("*")).alias("taxi_share"))
    )
    wet_shares = rain.withColumn("wet_share", F.col("rain_effect") / F.col("readings"))
    hourly_shares = filter_valid_hours(wet_shares.join(taxi_shares, "date_hour"))
    return hourly_shares.groupBy(F.hour("hour_start").alias("hour_of_day")).agg(
        F.count("*").alias("hours"),
        F.when(
            has_multiple_values("wet_share"), F.regr_slope("taxi_share", "wet_share")
        ).alias("slope"),
        F.when(
            has_multiple_values("wet_share"),
            F.regr_intercept("taxi_share", "wet_share"),
        ).alias("intercept"),
    )


def supply_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 5.0
) -> DataFrame:
    """Flag hours whose airport taxi count is an outlier for that hour of the day."""
    return score_supply_anomalies(
        aggregate_supply_by_hour(read_table(spark, data_dir, "taxi_snapshots")),
        threshold,
    )


def supply_demand_lag_correlation(
    spark: SparkSession, data_dir: str, max_lag: int = 6
) -> DataFrame:
    """Measure by how many hours the airport's taxi supply leads or lags passenger demand."""
    supply = aggregate_supply_by_hour(read_table(spark, data_dir, "taxi_snapshots"))
    return correlate_by_lag(supply, hourly_passengers(spark, data_dir), max_lag)


def rain_supply_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the airport's share of available taxis on rain, for each hour of the day."""
    snapshots = read_table(spark, data_dir, "taxi_snapshots")
    return regress_share_on_rain(snapshots, hourly_wet_stations(spark, data_dir))
