"""Data quality checks for taxi feed issues that distort the hourly count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.geo import Position
from kerbflow.operators.periods import calendar_rollup
from kerbflow.operators.runs import collapse_runs
from kerbflow.sources.tables import read_table
from kerbflow.sources.taxis import taxi_documents, taxi_points

# 2**15 HyperLogLog registers give a standard error of 0.6%.
_SKETCH_BITS = 15


def audit_fleets(snapshots: DataFrame) -> DataFrame:
    """Compute data quality metrics per fleet. Only ``delivered`` includes duplicate snapshots."""
    num_points = F.zeroifnull(F.array_size("coordinates"))
    valid_coords = F.filter("coordinates", lambda pair: Position.of_pair(pair).is_fix())
    check_results = taxi_documents(snapshots).select(
        "fleet_id",
        "snapshot_id",
        num_points.alias("size"),
        F.isnull("second").alias("bad_time"),
        (F.col("taxi_count") != num_points).alias("miscounted"),
        (num_points - F.zeroifnull(F.array_size(valid_coords))).alias("bad_points"),
    )
    # Duplicates have identical check results, so deduplicate without shuffling the coordinates.
    deduplicated = check_results.groupBy(*check_results.columns).count()
    return deduplicated.groupBy("fleet_id").agg(
        F.sum("count").alias("delivered"),
        F.count("*").alias("snapshots"),
        F.sum("size").alias("points"),
        F.count_if(F.col("size") == 0).alias("empty_snapshots"),
        F.count_if("bad_time").alias("bad_times"),
        F.count_if("miscounted").alias("count_mismatches"),
        F.sum("bad_points").alias("bad_points"),
    )


def find_stale_runs(snapshots: DataFrame) -> DataFrame:
    """Find runs of a fleet's snapshots that report the same timestamp for two or more slots."""
    order_cols = ["slot_ts", "snapshot_id"]
    timestamps = (
        taxi_documents(snapshots)
        .select("fleet_id", *order_cols, "snapshot_time")
        .distinct()
    )
    runs = collapse_runs(timestamps, ["fleet_id"], order_cols, "snapshot_time")
    return runs.where(F.isnotnull("snapshot_time") & (F.col("moments") > 1)).select(
        "fleet_id",
        F.col("first.snapshot_id").alias("first_snapshot_id"),
        "snapshot_time",
        F.col("first.slot_ts").alias("first_slot"),
        F.col("last.slot_ts").alias("last_slot"),
        F.col("moments").alias("slots"),
        F.col("rows").alias("snapshots"),
    )


def estimate_distinct_positions(snapshots: DataFrame) -> DataFrame:
    """Count ``points`` and estimate distinct (fleet, position) pairs, rolled up by slot date.

    Builds one HLL sketch per day. Monthly and overall estimates merge these to avoid a rescan.
    """
    position = Position.of_row()
    daily_sketches = (
        taxi_points(snapshots.withColumn("slot_date", F.col("slot_ts").cast("date")))
        .where(position.on_globe())
        .select("slot_date", F.xxhash64("fleet_id", *position).alias("position"))
        .groupBy("slot_date")
        .agg(
            F.count("*").alias("points"),
            F.hll_sketch_agg("position", _SKETCH_BITS).alias("seen"),
        )
    )
    return calendar_rollup(
        daily_sketches,
        F.col("slot_date"),
        F.sum("points").alias("points"),
        F.hll_sketch_estimate(F.hll_union_agg("seen")).alias("distinct_positions"),
    )


def taxi_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each fleet for duplicates, empty documents and invalid times, counts and points."""
    return audit_fleets(read_table(spark, data_dir, "taxi_snapshots"))


def stale_snapshot_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a fleet's source kept returning the same stale snapshot."""
    return find_stale_runs(read_table(spark, data_dir, "taxi_snapshots"))


def approx_distinct_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct positions by day, month and overall to measure point duplication."""
    return estimate_distinct_positions(read_table(spark, data_dir, "taxi_snapshots"))
