"""Detection of flights that land during or just after rain.

Both streams are unioned into one event timeline: landings have a flight code and wet readings have
a station. Readings late in an hour are replicated into the next hour's block, so each hour can be
matched independently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions.flights import actual_arrival, has_landed
from kerbflow.functions.pricing import is_wet
from kerbflow.functions.times import (
    HOUR,
    MINUTE,
    date_partition_value,
    from_seconds,
    to_seconds,
    wall_clock,
)
from kerbflow.operators.blocks import with_time_blocks
from kerbflow.operators.reuse import cached
from kerbflow.places import REGIONAL_STATIONS
from kerbflow.sinks.journal import Journal
from kerbflow.sinks.output import OutputFolder
from kerbflow.sinks.tables import MergedTable
from kerbflow.sources.flights import explode_flight_fields
from kerbflow.sources.rain import get_regional_readings
from kerbflow.streaming.runtime import Pace, await_all, start_merging, stream_table

# A landing matches wet readings up to this long before it.
LOOKBACK = 30 * MINUTE

_FLIGHT_CODE_COLUMNS = ("carrier_code", "flight_number")
_EVENT_SCHEMA = """
    block bigint, second bigint, carrier_code string, flight_number string, station_id string"""
_MATCH_SCHEMA = """
    carrier_code string, flight_number string, arrival_ts timestamp_ntz,
    wet_stations bigint, last_wet timestamp_ntz"""


def get_match_table(output: OutputFolder) -> MergedTable:
    """Return the ``wet_landings`` table, partitioned by arrival date."""
    return MergedTable(
        output, "wet_landings", _MATCH_SCHEMA, date_partition_value(F.col("arrival_ts"))
    )


def build_timeline_events(
    batches: DataFrame,
    rain_snapshots: DataFrame,
    stations: Sequence[str] = REGIONAL_STATIONS,
) -> DataFrame:
    """Union landings and wet readings (batch or streaming) with hourly ``block`` and ``second``."""
    records = explode_flight_fields(
        batches, *_FLIGHT_CODE_COLUMNS, "status", "gate_arrival", "runway_arrival"
    )
    landings = records.where(has_landed()).select(
        to_seconds(wall_clock(actual_arrival())).alias("second"), *_FLIGHT_CODE_COLUMNS
    )
    readings = get_regional_readings(rain_snapshots, stations)
    wet_readings = readings.where(is_wet(F.col("value"))).select("second", "station_id")
    events = with_time_blocks(landings.dropna(), width=HOUR).unionByName(
        with_time_blocks(wet_readings.dropna(), LOOKBACK, HOUR),
        allowMissingColumns=True,
    )
    return events.drop("borrowed")


def match_landings(
    events: DataFrame, stations: Sequence[str] = REGIONAL_STATIONS
) -> DataFrame:
    """Return distinct landings with recent rain, their wet station count and the last rain time.

    Each station's last wet timestamp is forward-filled over an hour's distinct seconds, which
    avoids joining landings to individual readings.
    """
    second = F.col("second")
    timeline = events.groupBy("block", "second").agg(
        F.collect_set("station_id").alias("wet")
    )
    window = Window.partitionBy("block").orderBy("second")
    last_wet = [
        F.max(F.when(F.array_contains("wet", station), second)).over(window)
        for station in stations
    ]
    recent_rain = (
        timeline.withColumn("last_wet", F.array(*last_wet))
        .withColumn(
            "recent",
            F.filter("last_wet", lambda wet_second: wet_second >= second - LOOKBACK),
        )
        .where(F.array_size("recent") > 0)
    )
    landings = events.select("block", "second", *_FLIGHT_CODE_COLUMNS).dropna()
    matches = landings.join(recent_rain, ["block", "second"]).select(
        *_FLIGHT_CODE_COLUMNS,
        from_seconds(second).alias("arrival_ts"),
        F.array_size("recent").cast("long").alias("wet_stations"),
        from_seconds(F.array_max("recent")).alias("last_wet"),
    )
    return matches.distinct()


def start_matching(
    batches: DataFrame,
    rain_snapshots: DataFrame,
    output: OutputFolder,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Start a query that rematches each micro-batch's hours, whichever stream is ahead."""
    journal = Journal(output, "landings_and_rain", _EVENT_SCHEMA, F.col("block"))
    matches = get_match_table(output)

    def merge_batch(batch: DataFrame, _: str) -> None:
        with cached(batch):
            hours = journal.append(batch)
        matches.upsert(
            match_landings(journal.read(hours)), ["arrival_ts", *_FLIGHT_CODE_COLUMNS]
        )

    stream = build_timeline_events(batches, rain_snapshots)
    return start_merging(stream, matches.name, output, pace, merge_batch)


def stream_arrival_rain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Match the flight stream with the rain stream to flag flights that land in or after rain.

    Maintains the ``wet_landings`` table and the underlying ``landings_and_rain`` journal.
    """
    output = OutputFolder.of(spark, output_dir)
    batches = stream_table(data_dir, "flight_batches", output, pace)
    rain_snapshots = stream_table(data_dir, "rain_snapshots", output, pace)
    await_all(start_matching(batches, rain_snapshots, output, pace))
    return get_match_table(output).read()
