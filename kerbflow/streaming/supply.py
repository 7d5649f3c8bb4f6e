"""Airport taxi supply over sliding windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions.geo import count_inside
from kerbflow.functions.times import month_label, wall_clock
from kerbflow.places import AIRPORT, Box
from kerbflow.sinks.output import OutputFolder
from kerbflow.sinks.tables import MergedTable
from kerbflow.sources.taxis import taxi_documents
from kerbflow.streaming.runtime import (
    CALENDAR_STATE_PARTITIONS,
    Pace,
    await_all,
    start_upserting,
    stream_table,
    with_state_partitions,
)

WINDOW, SLIDE = "15 minutes", "5 minutes"

_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, snapshots bigint, nb_taxi bigint"


def window_table(output: OutputFolder) -> MergedTable:
    """Return the ``supply_windows`` table, partitioned by month."""
    return MergedTable(
        output, "supply_windows", _SCHEMA, month_label(F.col("window_start"))
    )


def aggregate_sliding_supply(snapshots: DataFrame, box: Box = AIRPORT) -> DataFrame:
    """Compute ``snapshots`` and ``nb_taxi`` per wall-clock window, for batch or streaming input."""
    taxi_counts = taxi_documents(snapshots).select(
        wall_clock(F.col("snapshot_time")).alias("time"),
        count_inside(F.col("coordinates"), box).alias("inside"),
    )
    windows = taxi_counts.groupBy(F.window("time", WINDOW, SLIDE)).agg(
        F.count("*").alias("snapshots"), F.sum("inside").alias("nb_taxi")
    )
    return windows.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "snapshots",
        "nb_taxi",
    )


def start_sliding_supply(
    snapshots: DataFrame, output: OutputFolder, pace: Pace = Pace(), box: Box = AIRPORT
) -> StreamingQuery:
    """Start a query that upserts the windows updated by each micro-batch."""
    windows = aggregate_sliding_supply(snapshots, box)
    return start_upserting(windows, window_table(output), ["window_start"], pace)


def stream_sliding_supply(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    box: Box = AIRPORT,
    state_partitions: int = CALENDAR_STATE_PARTITIONS,
) -> DataFrame:
    """Track airport taxi supply live, over 15-minute windows that slide every five minutes.

    Maintains the ``supply_windows`` table.
    """
    output = OutputFolder.of(with_state_partitions(spark, state_partitions), output_dir)
    snapshots = stream_table(data_dir, "taxi_snapshots", output, pace)
    await_all(start_sliding_supply(snapshots, output, pace, box))
    return window_table(OutputFolder(spark, output.path)).read()
