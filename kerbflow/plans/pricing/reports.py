"""Reports on hourly prices.

The input has one row per hour, so the date range bounds the size of every window and exact quantile.
Rows with invalid hour keys are excluded.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.pricing import RAIN_STEP
from kerbflow.functions.times import DAY, HOUR, to_seconds
from kerbflow.operators.blocks import with_time_blocks
from kerbflow.operators.periods import calendar_rollup, filter_valid_hours
from kerbflow.plans.pricing.surcharge import PRICE_COLUMNS, compute_hourly_prices
from kerbflow.sources.tables import Feeds


def rollup_by_period(prices: DataFrame) -> DataFrame:
    """Roll up totals by day, by month and overall. An hour is rainy if rain raised its price."""
    return calendar_rollup(
        filter_valid_hours(prices),
        F.col("hour_start"),
        F.count("*").alias("hours"),
        F.count("surcharge").alias("priced_hours"),
        F.count_if(F.col("rain_effect") >= RAIN_STEP).alias("rainy_hours"),
        F.sum("nb_taxi").alias("nb_taxi"),
        F.sum("nb_passenger").alias("nb_passenger"),
        F.avg("surcharge").alias("mean_surcharge"),
        F.max("surcharge").alias("max_surcharge"),
    )


def compute_weekly_profile(prices: DataFrame) -> DataFrame:
    """Compute exact median and p90 surcharges by ``weekday`` (1 is Monday) and ``hour_of_day``."""
    priced_hours = filter_valid_hours(prices).dropna(subset="surcharge")
    return priced_hours.groupBy(
        (F.weekday(F.col("hour_start").cast("date")) + 1).alias("weekday"),
        F.hour("hour_start").alias("hour_of_day"),
    ).agg(
        F.count("*").alias("hours"),
        F.median("surcharge").alias("median_surcharge"),
        F.percentile("surcharge", 0.9).alias("p90_surcharge"),
    )


def rank_peak_hours(prices: DataFrame, top_n: int) -> DataFrame:
    """Return each day's top hours by surcharge, ranked in ``place``; earlier hours win ties."""
    rank_window = Window.partitionBy("day").orderBy(F.desc("surcharge"), "date_hour")
    return (
        filter_valid_hours(prices)
        .dropna(subset="surcharge")
        .withColumn("day", F.col("hour_start").cast("date"))
        .select("day", F.row_number().over(rank_window).alias("place"), *PRICE_COLUMNS)
        .where(F.col("place") <= top_n)
    )


def compute_trailing_mean(prices: DataFrame) -> DataFrame:
    """Compute the trailing 24-hour mean surcharge and the hour-over-hour change.

    The range frame includes the current hour. Missing hours leave it with fewer rows rather than
    extending it further back.
    """
    lookback = DAY - HOUR
    with_seconds = filter_valid_hours(prices).withColumn(
        "second", to_seconds(F.col("hour_start"))
    )
    block_window = Window.partitionBy("block").orderBy("second")
    trailing_window = block_window.rangeBetween(-lookback, 0)
    previous_hour_window = block_window.rangeBetween(-HOUR, -HOUR)
    smoothed = with_time_blocks(with_seconds, lookback, width=30 * DAY).select(
        "date_hour",
        "surcharge",
        F.count("surcharge").over(trailing_window).alias("priced_hours"),
        F.avg("surcharge").over(trailing_window).alias("mean_24h"),
        (F.col("surcharge") - F.max("surcharge").over(previous_hour_window)).alias(
            "hour_change"
        ),
        "borrowed",
    )
    return smoothed.where(~F.col("borrowed")).drop("borrowed")


def surcharge_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report supply, demand and surcharge by day, by month and in total."""
    return rollup_by_period(compute_hourly_prices(Feeds.read(spark, data_dir)))


def surcharge_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the median and 90th percentile surcharge by weekday and hour of day."""
    return compute_weekly_profile(compute_hourly_prices(Feeds.read(spark, data_dir)))


def surcharge_peak_hours(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Rank each day's most expensive hours."""
    return rank_peak_hours(compute_hourly_prices(Feeds.read(spark, data_dir)), top_n)


def surcharge_trailing_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trailing 24-hour mean surcharge and the hour-over-hour change."""
    return compute_trailing_mean(compute_hourly_prices(Feeds.read(spark, data_dir)))
