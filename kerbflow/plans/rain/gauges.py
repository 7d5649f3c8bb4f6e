"""Flatten rain gauge readings, aggregate them by day, and interpolate a regular time series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.arithmetic import floor_div, is_finite
from kerbflow.functions.pricing import rain_flag
from kerbflow.functions.times import HOUR, MINUTE, from_seconds
from kerbflow.operators.blocks import with_time_blocks
from kerbflow.operators.latest import latest_per_key
from kerbflow.sinks.output import OutputFolder
from kerbflow.sources.rain import CORRECTION_ORDER, rain_readings
from kerbflow.sources.tables import read_table


def get_flagged_readings(snapshots: DataFrame) -> DataFrame:
    """Return every raw reading with its hour key and rain flag."""
    return rain_readings(snapshots).select(
        "snapshot_id",
        "reading_no",
        "reading_time",
        "date_hour",
        "station_id",
        "value",
        rain_flag(F.col("value")).alias("rain_flag"),
    )


def get_corrected_readings(snapshots: DataFrame) -> DataFrame:
    """Return the latest finite, non-negative ``value`` per ``station_id`` and ``second``."""
    reading_key = ["second", "station_id"]
    is_valid = (F.col("value") >= 0) & is_finite(F.col("value"))
    readings = rain_readings(snapshots).dropna(subset=reading_key).where(is_valid)
    versions = readings.select(*reading_key, *CORRECTION_ORDER, "value")
    return latest_per_key(versions, reading_key, CORRECTION_ORDER).drop(
        *CORRECTION_ORDER
    )


def aggregate_daily_rainfall(readings: DataFrame) -> DataFrame:
    """Sum corrected readings by gauge and day, and include the maximum hourly rainfall."""
    hourly_totals = readings.groupBy(
        "station_id", floor_div(F.col("second"), HOUR).alias("hour")
    ).agg(
        F.count("*").alias("readings"),
        F.count_if(F.col("value") > 0).alias("wet_readings"),
        F.sum("value").alias("mm"),
    )
    day = from_seconds(F.col("hour") * HOUR).cast("date").alias("day")
    return hourly_totals.groupBy("station_id", day).agg(
        F.sum("readings").alias("readings"),
        F.sum("wet_readings").alias("wet_readings"),
        F.sum("mm").alias("total_mm"),
        F.max("mm").alias("max_hour_mm"),
    )


def fill_gaps(readings: DataFrame, step: int, max_gap: int) -> DataFrame:
    """Add a ``filled`` row every ``step`` seconds within short gaps between corrected readings.

    Values are linearly interpolated. Gaps longer than ``max_gap`` seconds are not filled.
    """
    end = F.col("second")
    start = F.col("earlier.second")
    block_window = Window.partitionBy("station_id", "block").orderBy("second")
    with_previous = (
        with_time_blocks(readings, max_gap)
        .withColumn("earlier", F.lag(F.struct("second", "value")).over(block_window))
        .where(~F.col("borrowed"))
    )
    gap_times = F.sequence(start + step, end - 1, F.lit(step))
    sample_times = F.when(
        (end - start).between(step + 1, max_gap), F.array_append(gap_times, end)
    )
    sample_time = F.col("at")
    value = F.col("value")
    previous_value = F.col("earlier.value")
    interpolated = previous_value + (value - previous_value) * (
        (sample_time - start) / (end - start)
    )
    return with_previous.withColumn(
        "at", F.explode(sample_times.otherwise(F.array(end)))
    ).select(
        "station_id",
        from_seconds(sample_time).alias("reading_ts"),
        F.when(sample_time == end, value).otherwise(interpolated).alias("value"),
        (sample_time != end).alias("filled"),
    )


def explode_rain_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten rain snapshots and write them to the ``rain_readings`` table."""
    readings = get_flagged_readings(read_table(spark, data_dir, "rain_snapshots"))
    return OutputFolder.of(spark, output_dir).stored("rain_readings", readings)


def daily_station_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rainfall per gauge after applying corrections and removing duplicates."""
    return aggregate_daily_rainfall(
        get_corrected_readings(read_table(spark, data_dir, "rain_snapshots"))
    )


def rain_gap_fill(
    spark: SparkSession,
    data_dir: str,
    step: int = 5 * MINUTE,
    max_gap: int = 30 * MINUTE,
) -> DataFrame:
    """Build a regular time series for each gauge by interpolating across short outages."""
    readings = get_corrected_readings(read_table(spark, data_dir, "rain_snapshots"))
    return fill_gaps(readings, step, max_gap)
