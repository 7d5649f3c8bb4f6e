"""The taxi feed: GeoJSON documents whose first feature lists the positions of available taxis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.geo import Position
from kerbflow.functions.text import sha256
from kerbflow.functions.times import hour_key, to_seconds, wall_clock


def first_feature() -> Column:
    """Return a document's first feature. Any others are ignored."""
    return F.get("features", 0)


def taxi_documents(snapshots: DataFrame) -> DataFrame:
    """Replace ``features`` with the first feature's fields, which are null if it is missing.

    Adds ``coordinates``, ``taxi_count`` and the timestamp in three forms: the raw
    ``snapshot_time``, its ``date_hour``, and ``second``, which is null if the timestamp is invalid.
    """
    timestamp = first_feature()["properties"]["timestamp"]
    return snapshots.withColumns(
        {
            "snapshot_time": timestamp,
            "date_hour": hour_key(timestamp),
            "second": to_seconds(wall_clock(timestamp)),
            "taxi_count": first_feature()["properties"]["taxi_count"],
            "coordinates": first_feature()["geometry"]["coordinates"],
        }
    ).drop("features")


def document_digest(fleet_id: Column, time_text: Column, coordinates: Column) -> Column:
    """Hash a document to a 32-byte key for shuffles and streaming state; null if any input is null.

    Hashing the JSON text distinguishes nulls and nesting, which Spark's array hashes don't.
    Negative zero is normalized to zero because the two compare equal.
    """
    coordinates_json = F.regexp_replace(F.to_json(coordinates), r"-0\.0\b", "0.0")
    return F.unhex(
        sha256(
            F.concat(fleet_id.cast("string"), coordinates_json, F.lit("@"), time_text)
        )
    )


def taxi_points(snapshots: DataFrame) -> DataFrame:
    """Explode points into ``point_no``, ``longitude`` and ``latitude``, with document columns."""
    exploded_pairs = F.posexplode("coordinates").alias("point_no", "pair")
    exploded_df = taxi_documents(snapshots).select("*", exploded_pairs)
    position = Position.of_pair(F.col("pair"))
    return exploded_df.withColumns(position._asdict()).drop("coordinates", "pair")
