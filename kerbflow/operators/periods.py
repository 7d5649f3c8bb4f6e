"""Filter and aggregate rows by calendar period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.times import date_partition_value, hour_start, month_label


def filter_valid_hours(hourly: DataFrame) -> DataFrame:
    """Keep rows with a valid ``date_hour`` and add its start timestamp as ``hour_start``."""
    parsed = hourly.withColumn("hour_start", hour_start(F.col("date_hour")))
    return parsed.where(F.col("hour_start").isNotNull())


def calendar_rollup(df: DataFrame, timestamp: Column, *aggregates: Column) -> DataFrame:
    """Roll up by day, month and grand total, labelling each row with ``level`` and ``period``."""
    totals = (
        df.withColumns(
            {"month": month_label(timestamp), "day": date_partition_value(timestamp)}
        )
        .rollup("month", "day")
        .agg(*aggregates)
    )
    level = (
        F.when(F.col("day").isNotNull(), "day")
        .when(F.col("month").isNotNull(), "month")
        .otherwise("total")
    )
    period = F.coalesce("day", "month", F.lit("all"))
    return totals.select(level.alias("level"), period.alias("period"), "*").drop(
        "month", "day"
    )
