"""Sessionization of each station's wet readings into rain episodes."""

from collections.abc import Set
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions.arithmetic import floor_div, is_finite
from kerbflow.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    date_partition_value,
    from_seconds,
    to_seconds,
)
from kerbflow.operators.reuse import cached
from kerbflow.operators.spans import merge_spans
from kerbflow.sinks.journal import Journal
from kerbflow.sinks.output import OutputFolder
from kerbflow.sinks.tables import MergedTable
from kerbflow.sources.rain import rain_readings
from kerbflow.streaming.runtime import Pace, await_all, start_merging, stream_table

# Wet readings further apart than this belong to different episodes.
MAX_EPISODE_GAP = 15 * MINUTE

_WET_READING_SCHEMA = "station_id string, second bigint, peak_mm double, load string"
_EPISODE_SCHEMA = """
    station_id string, first_wet timestamp_ntz, last_wet timestamp_ntz,
    wet_times bigint, peak_mm double"""


def episode_table(output: OutputFolder) -> MergedTable:
    """Return the ``rain_episodes`` table, partitioned by end date.

    The rare episodes spanning more than two calendar days go in separate ``_long`` partitions. A
    partition's name thus shows which days can affect it, so a very late reading doesn't force a
    rewrite of the whole history.
    """
    day_diff = F.datediff(
        F.col("last_wet").cast("date"), F.col("first_wet").cast("date")
    )
    partition = F.concat_ws(
        "_", date_partition_value(F.col("last_wet")), F.when(day_diff > 1, "long")
    )
    return MergedTable(output, "rain_episodes", _EPISODE_SCHEMA, partition)


def _is_candidate_partition(partition: str, days: Set[int]) -> bool:
    """Return whether a reading on any of ``days`` can overlap or adjoin a partition's episodes."""
    end_date, _, is_long = partition.partition("_")
    epoch_day = (date.fromisoformat(end_date) - date(1970, 1, 1)).days
    if is_long:
        return min(days) <= epoch_day + 1
    return not days.isdisjoint(range(epoch_day - 2, epoch_day + 2))


def wet_moments(snapshots: DataFrame) -> DataFrame:
    """Return the maximum positive, finite rainfall per ``station_id`` and ``second``."""
    wet_readings = rain_readings(snapshots).where(
        (F.col("value") > 0) & is_finite(F.col("value"))
    )
    return (
        wet_readings.groupBy("station_id", "second")
        .agg(F.max("value").alias("peak_mm"))
        .dropna()
    )


def extend_episodes(
    episodes: DataFrame, readings: DataFrame, previous_readings: DataFrame
) -> DataFrame:
    """Merge deduplicated wet readings into the episodes, extending, combining or creating them.

    A reading already in ``previous_readings`` can raise the peak, but isn't counted again.
    """
    join_keys = ["station_id", "second"]
    already_counted = (
        previous_readings.select(*join_keys)
        .distinct()
        .withColumn("wet_times", F.lit(0))
    )
    updates = readings.join(already_counted, join_keys, "left").fillna({"wet_times": 1})
    spans = episodes.select(
        "station_id",
        to_seconds(F.col("first_wet")).alias("first"),
        to_seconds(F.col("last_wet")).alias("last"),
        "wet_times",
        "peak_mm",
    ).union(updates.select("station_id", "second", "second", "wet_times", "peak_mm"))
    merged = merge_spans(
        spans, ["station_id"], MAX_EPISODE_GAP, {"wet_times": F.sum, "peak_mm": F.max}
    )
    return merged.select(
        "station_id",
        from_seconds(F.col("first")).alias("first_wet"),
        from_seconds(F.col("last")).alias("last_wet"),
        "wet_times",
        "peak_mm",
    )


def start_detecting_episodes(
    snapshots: DataFrame, output: OutputFolder, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a query that merges each micro-batch into its stations' candidate episodes."""
    journal = Journal(
        output, "wet_moments", _WET_READING_SCHEMA, floor_div(F.col("second"), HOUR)
    )
    episodes = episode_table(output)

    def merge_batch(batch: DataFrame, load_id: str) -> None:
        with cached(wet_moments(batch)) as readings:
            hours = journal.hours_of(readings)
            if days := {hour * HOUR // DAY for hour in hours}:
                stations = readings.select("station_id").distinct()
                previous_readings = journal.read(hours).where(F.col("load") != load_id)
                episodes.revise(
                    load_id,
                    lambda partition: _is_candidate_partition(partition, days),
                    lambda existing: extend_episodes(
                        existing, readings, previous_readings
                    ),
                    lambda existing: existing.join(stations, "station_id", "left_semi"),
                )
            # Append last so that the micro-batch doesn't read back its own readings.
            journal.append(readings.withColumn("load", F.lit(load_id)), hours)

    return start_merging(
        snapshots.select("rain_items"), episodes.name, output, pace, merge_batch
    )


def stream_rain_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Group each station's wet readings into rain episodes as they stream in.

    Maintains the ``rain_episodes`` table and the underlying ``wet_moments`` journal.
    """
    output = OutputFolder.of(spark, output_dir)
    snapshots = stream_table(data_dir, "rain_snapshots", output, pace)
    await_all(start_detecting_episodes(snapshots, output, pace))
    return episode_table(output).read()
