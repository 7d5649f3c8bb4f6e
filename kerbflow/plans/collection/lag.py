"""Ingestion lag between a document's slot time and its arrival in storage."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import MICROS_PER_SECOND, micros_between
from kerbflow.sources.tables import read_table

_FEED_TABLES = {
    "taxi": "taxi_snapshots",
    "flights": "flight_batches",
    "rain": "rain_snapshots",
}
_QUANTILES = {"p50_lag": 0.5, "p90_lag": 0.9, "p99_lag": 0.99}
# The relative rank error of percentile_approx is at most 1 / _ACCURACY.
_ACCURACY = 10_000


def estimate_lag_quantiles(documents: DataFrame) -> DataFrame:
    """Compute approximate lag quantiles and the exact maximum in seconds, by feed and slot date."""
    lag = micros_between(F.col("slot_ts"), F.col("landed_at")) / MICROS_PER_SECOND
    quantiles = F.percentile_approx(lag, list(_QUANTILES.values()), _ACCURACY)
    return documents.groupBy(
        "feed", F.col("slot_ts").cast("date").alias("slot_date")
    ).agg(
        F.count("*").alias("documents"),
        *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
        F.max(lag).alias("max_lag"),
    )


def approx_landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's ingestion lag, to determine when an hourly price is final."""
    feed_dfs = [
        read_table(spark, data_dir, table).select(
            F.lit(feed).alias("feed"), "slot_ts", "landed_at"
        )
        for feed, table in _FEED_TABLES.items()
    ]
    return estimate_lag_quantiles(reduce(DataFrame.unionByName, feed_dfs))
