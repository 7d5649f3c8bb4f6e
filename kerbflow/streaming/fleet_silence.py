"""Alerts for gaps in a fleet's snapshot feed.

The table has one row per activity session, along with the silence (gap) that follows it. A
late-arriving snapshot shortens, splits or removes a silence simply by updating the sessions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions.arithmetic import div
from kerbflow.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    UNDATED,
    date_partition_value,
    from_micros,
    to_micros,
)
from kerbflow.operators.reuse import cached
from kerbflow.operators.spans import merge_spans
from kerbflow.sinks.output import OutputFolder
from kerbflow.sinks.tables import MergedTable
from kerbflow.streaming.runtime import Pace, await_all, start_merging, stream_table

# A silence longer than this raises an alert.
MAX_SILENCE_MICROS = 10 * MINUTE * MICROS_PER_SECOND

_SLOT_SCHEMA = "fleet_id bigint, slot_ts timestamp_ntz"
_SILENCE_SCHEMA = """
    fleet_id bigint, active_since timestamp_ntz, last_slot timestamp_ntz, next_slot timestamp_ntz,
    silent_seconds bigint, alert boolean"""


def silence_table(output: OutputFolder) -> MergedTable:
    """Return the silence table, partitioned by end date, with ongoing silences in ``UNDATED``."""
    return MergedTable(
        output,
        "fleet_silences",
        _SILENCE_SCHEMA,
        date_partition_value(F.col("next_slot")),
    )


def read_alerts(output: OutputFolder) -> DataFrame:
    """Read the silences over the threshold. ``next_slot`` is null while a silence is ongoing."""
    return silence_table(output).read().where("alert").drop("active_since", "alert")


def update_silences(silences: DataFrame, slots: DataFrame) -> DataFrame:
    """Merge new slots into the silences, measuring ongoing ones to the latest slot of any fleet."""
    sessions = silences.select("fleet_id", "active_since", "last_slot").union(
        slots.select("fleet_id", "slot_ts", "slot_ts")
    )
    spans = sessions.select(
        "fleet_id",
        to_micros(F.col("active_since")).alias("first"),
        to_micros(F.col("last_slot")).alias("last"),
    )
    next_start = F.lead("first").over(Window.partitionBy("fleet_id").orderBy("first"))
    merged = merge_spans(spans, ["fleet_id"], MAX_SILENCE_MICROS).withColumns(
        {"resumed": next_start, "now": spans.select(F.max("last")).scalar()}
    )
    silence_micros = F.coalesce("resumed", "now") - F.col("last")
    return merged.select(
        "fleet_id",
        from_micros(F.col("first")).alias("active_since"),
        from_micros(F.col("last")).alias("last_slot"),
        from_micros(F.col("resumed")).alias("next_slot"),
        div(silence_micros, MICROS_PER_SECOND).alias("silent_seconds"),
        (silence_micros > MAX_SILENCE_MICROS).alias("alert"),
    )


def _filter_affected_silences(silences: DataFrame, slots: DataFrame) -> DataFrame:
    earliest_slots = slots.groupBy("fleet_id").agg(F.min("slot_ts").alias("earliest"))
    joined = silences.join(earliest_slots, "fleet_id", "left")
    return joined.where("next_slot IS NULL OR next_slot >= earliest").drop("earliest")


def start_monitoring_fleets(
    snapshots: DataFrame, output: OutputFolder, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a query that updates the silences of each micro-batch's fleets and all ongoing ones.

    Partitions dated before the micro-batch's earliest slot are pruned.
    """
    silences = silence_table(output)

    def merge_batch(batch: DataFrame, load_id: str) -> None:
        with cached(batch) as slots:
            (first_day,) = slots.select(date_partition_value(F.min("slot_ts"))).first()
            silences.revise(
                load_id,
                lambda partition: partition == UNDATED or partition >= first_day,
                lambda existing: update_silences(existing, slots),
                lambda existing: _filter_affected_silences(existing, slots),
            )

    slots = snapshots.select("fleet_id", "slot_ts")
    return start_merging(slots, silences.name, output, pace, merge_batch)


def stream_fleet_silence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Alert when a fleet stops reporting, and close or retract the alert when snapshots arrive.

    Maintains the ``fleet_silences`` table.
    """
    output = OutputFolder.of(spark, output_dir)
    snapshots = stream_table(
        data_dir, "taxi_snapshots", output, pace, only=_SLOT_SCHEMA
    )
    await_all(start_monitoring_fleets(snapshots, output, pace))
    return read_alerts(output)
