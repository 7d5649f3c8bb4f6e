"""Serve dashboard queries from the published CSV without reading the source feeds.

``result_dir`` is the output folder of a job that has written ``published``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.display import (
    available_taxis,
    flight_code_preview,
    flight_count,
    split_codes,
    weather_icon_counts,
)
from kerbflow.plans.dashboard.result import (
    FRAMES,
    number_frames,
    read_published,
    get_row_as_text,
)
from kerbflow.sinks.output import OutputFolder


def serve_dashboard(spark: SparkSession, result_dir: str) -> DataFrame:
    """Serve every published hour with its position and dashboard metrics."""
    published = read_published(OutputFolder(spark, result_dir)).drop(
        "day", "hour_of_day"
    )
    # The single-partition window sees only the hour keys, whose count is bounded by the date range.
    position = F.row_number().over(Window.orderBy("date_hour")).cast("long")
    positions = published.select("date_hour", position.alias("position"))
    codes = F.col("flight_codes")
    return published.join(positions, "date_hour").select(
        "position",
        *published.columns,
        available_taxis(F.col("nb_taxi")).alias("available_taxis"),
        flight_count(codes).alias("flight_count"),
        flight_code_preview(split_codes(codes)).alias("flight_preview"),
        *weather_icon_counts(F.col("rain_effect")),
    )


def serve_row(spark: SparkSession, result_dir: str, position: int = 1) -> DataFrame:
    """Serve one published row by position, as comma-separated text."""
    return get_row_as_text(read_published(OutputFolder(spark, result_dir)), position)


def serve_frames(
    spark: SparkSession, result_dir: str, frames: int = FRAMES
) -> DataFrame:
    """Serve the first published hours as the frames of the replay loop."""
    return number_frames(read_published(OutputFolder(spark, result_dir)), frames)
