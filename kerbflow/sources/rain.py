"""The rain feed: documents whose first item lists five-minute rainfall per station, in mm."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.times import hour_key, to_seconds, wall_clock
from kerbflow.places import REGIONAL_STATIONS

# For a given station and time, the latest reading by these columns supersedes earlier ones.
CORRECTION_ORDER = ("landed_at", "snapshot_id", "reading_no")


def rain_readings(snapshots: DataFrame) -> DataFrame:
    """Explode the first item's readings into ``reading_no``, ``station_id`` and ``value``.

    Adds the item's timestamp in three forms: the raw ``reading_time``, its ``date_hour``, and
    ``second``, which is null if the timestamp is invalid.
    """
    item = F.get("rain_items", 0)
    timestamped_df = snapshots.withColumns(
        {
            "reading_time": item["timestamp"],
            "date_hour": hour_key(item["timestamp"]),
            "second": to_seconds(wall_clock(item["timestamp"])),
        }
    )
    return (
        timestamped_df.select(
            "*", F.posexplode(item["readings"]).alias("reading_no", "reading")
        )
        .where(F.col("reading").isNotNull())
        .select("*", "reading.station_id", "reading.value")
        .drop("rain_items", "reading")
    )


def get_regional_readings(
    snapshots: DataFrame, stations: Sequence[str] = REGIONAL_STATIONS
) -> DataFrame:
    """Return the given stations' readings for pricing, excluding null hours and values."""
    readings = rain_readings(snapshots).where(F.col("station_id").isin(*stations))
    return readings.where(F.isnotnull("date_hour") & F.isnotnull("value"))
