"""Settlement times for hourly prices, used to decide when an hour is safe to bill."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.plans.pricing.tallies import FEED_COUNT_COLUMNS, build_count_rows
from kerbflow.sources.tables import Feeds


def compute_settlement_times(feeds: Feeds) -> DataFrame:
    """For each priced hour, return when it could first be priced and when its last input landed.

    ``awaited_feed`` is the feed whose first data for that hour arrived last.
    """
    first_landed_exprs = [
        F.min(F.when(F.isnotnull(count_column), F.col("landed_at"))).alias(feed)
        for feed, count_column in FEED_COUNT_COLUMNS.items()
    ]
    by_hour = build_count_rows(feeds, carried=["landed_at"]).groupBy("date_hour")
    complete_hours = by_hour.agg(
        *first_landed_exprs, F.max("landed_at").alias("settled_at")
    ).dropna()
    slowest_feed = F.greatest(
        *[
            F.struct(F.col(feed).alias("at"), F.lit(feed).alias("feed"))
            for feed in FEED_COUNT_COLUMNS
        ]
    )
    return complete_hours.select(
        "date_hour",
        slowest_feed["at"].alias("first_priced_at"),
        slowest_feed["feed"].alias("awaited_feed"),
        "settled_at",
    )


def price_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each hour was first priced, its slowest feed, and when its price became final."""
    return compute_settlement_times(Feeds.read(spark, data_dir))
