"""Polling intervals and formatting for slots, the scheduled snapshot times of a feed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow.functions.times import HOUR, MINUTE, format_iso_timestamp

# Polling interval of each feed, in seconds.
SLOT_SECONDS = {"taxi": MINUTE, "rain": 5 * MINUTE, "flights": 6 * HOUR}


def slot_seconds(feed: Column) -> Column:
    """Return the feed's polling interval in seconds, or null for an unknown feed."""
    intervals = [
        F.when(feed == name, seconds) for name, seconds in SLOT_SECONDS.items()
    ]
    return F.coalesce(*intervals).cast("long")


def request_time(feed: Column, slot: Column) -> Column:
    """Format a slot for the source API: ``2024/3/1/6`` for flights, ISO 8601 for other feeds."""
    parts = [
        extract(slot).cast("string") for extract in (F.year, F.month, F.day, F.hour)
    ]
    return F.when(feed == "flights", F.concat_ws("/", *parts)).otherwise(
        format_iso_timestamp(slot)
    )


def file_stem(feed: Column, slot: Column) -> Column:
    """Format a slot as ``yyyyMMdd_HHmmss``, omitting the seconds for rain files."""
    stem = F.translate(format_iso_timestamp(slot), "T-:", "_")
    return F.when(feed == "rain", F.substring(stem, 1, 13)).otherwise(stem)
