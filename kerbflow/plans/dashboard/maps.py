"""Taxi positions for the dashboard's map."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.geo import Position
from kerbflow.operators.latest import latest_per_key
from kerbflow.operators.lookup import lookup_join
from kerbflow.sinks.output import OutputFolder
from kerbflow.sources.tables import read_table
from kerbflow.sources.taxis import taxi_documents, taxi_points

_LAYERS = "map_layers"
_LAYER_SCHEMA = (
    "date_hour string, fleets bigint, points bigint, coordinates array<array<double>>"
)


def build_hourly_layers(snapshots: DataFrame) -> DataFrame:
    """Build one layer per hour with the sorted positions from each fleet's latest snapshot in it.

    A layer has one point per available taxi, regardless of the number of snapshots in the hour.
    """
    documents = taxi_documents(snapshots).dropna(subset="second")
    latest_snapshots = latest_per_key(
        documents.select(
            "date_hour", "fleet_id", "second", "snapshot_id", "coordinates"
        ),
        keys=["date_hour", "fleet_id"],
        order=["second", "snapshot_id"],
    )
    valid_pairs = F.filter(
        "coordinates", lambda pair: Position.of_pair(pair).on_globe()
    )
    pairs = F.flatten(
        F.collect_list(F.transform(valid_pairs, lambda pair: F.slice(pair, 1, 2)))
    )
    return latest_snapshots.groupBy("date_hour").agg(
        F.count("*").alias("fleets"),
        F.array_size(pairs).cast("long").alias("points"),
        F.sort_array(pairs).alias("coordinates"),
    )


def save_layers(
    layers: DataFrame, output: OutputFolder, file_per_hour: bool
) -> DataFrame:
    """Write the layers to ``map_layers``, one GeoJSON MultiPoint per line, and read them back.

    The output is partitioned by day, or by hour if ``file_per_hour`` is set.
    """
    document = F.to_json(F.struct(F.lit("MultiPoint").alias("type"), *layers.columns))
    period = (
        F.col("date_hour") if file_per_hour else F.substring_index("date_hour", "T", 1)
    )
    lines = layers.select(period.alias("period"), document).hint("rebalance", "period")
    output.write_lines(_LAYERS, lines, ["period"])
    return output.spark.read.json(output.path_of(_LAYERS), _LAYER_SCHEMA).drop("period")


def sample_by_hour(snapshots: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a deterministic uniform sample of ``size`` points per hour, or all if there are fewer.

    Each point's key is hashed, and the points with the lowest hashes in each hour are selected.
    Points are first counted per hour, so hashes far above the cutoff are dropped before the shuffle.
    """
    key_cols = ["snapshot_id", "point_no"]
    points = (
        taxi_points(snapshots)
        .where(F.isnotnull("date_hour") & Position.of_row().on_globe())
        .select(*key_cols, "date_hour", "longitude", "latitude")
    )
    scaled_hash = F.xxhash64(F.lit(seed), *key_cols) / 2.0**64 + 0.5
    # Oversample so that the probability of fewer than `size` candidates is below e**-100.
    expected_candidates = 2 * size + 200
    candidates = (
        lookup_join(points, _count_points_by_hour(snapshots), ["date_hour"])
        .where(scaled_hash <= expected_candidates / F.col("hour_points"))
        .distinct()
    )
    rank = F.row_number().over(
        Window.partitionBy("date_hour").orderBy(scaled_hash, *key_cols)
    )
    sampled = candidates.withColumn("place", rank).where(F.col("place") <= size)
    return sampled.select(*points.columns, "hour_points")


def _count_points_by_hour(snapshots: DataFrame) -> DataFrame:
    valid_count = F.array_size(
        F.filter("coordinates", lambda pair: Position.of_pair(pair).on_globe())
    )
    sizes = taxi_documents(snapshots).select(
        "snapshot_id", "date_hour", valid_count.alias("points")
    )
    hourly_counts = (
        sizes.distinct().groupBy("date_hour").agg(F.sum("points").alias("hour_points"))
    )
    return hourly_counts.where(F.col("hour_points") > 0)


def hourly_map_layers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_per_hour: bool = False,
) -> DataFrame:
    """Export one GeoJSON layer of taxi positions per hour.

    Writes ``map_layers`` as JSON Lines, partitioned by day, or by hour if ``file_per_hour`` is set.
    """
    layers = build_hourly_layers(read_table(spark, data_dir, "taxi_snapshots"))
    return save_layers(layers, OutputFolder.of(spark, output_dir), file_per_hour)


def map_point_sample(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of each hour's taxi points, small enough to display on the map."""
    return sample_by_hour(read_table(spark, data_dir, "taxi_snapshots"), size, seed)
