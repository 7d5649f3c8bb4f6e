"""Flight punctuality and taxi supply at arrival time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.flights import (
    actual_arrival,
    arrival_time,
    delay_seconds,
    has_landed,
    is_cancelled,
)
from kerbflow.functions.geo import count_inside
from kerbflow.functions.times import (
    MINUTE,
    from_seconds,
    hour_key,
    to_seconds,
    wall_clock,
)
from kerbflow.operators.blocks import with_time_blocks
from kerbflow.operators.latest import latest_per_key
from kerbflow.places import AIRPORT, Box
from kerbflow.sources.flights import ARRIVAL_FIELDS, FLIGHT_KEY, current_flights
from kerbflow.sources.tables import read_table
from kerbflow.sources.taxis import taxi_documents

_SUPPLY_COLUMNS = ("fleets", "waiting_taxis")


def compute_punctuality(batches: DataFrame, late_minutes: int) -> DataFrame:
    """Aggregate flight counts, cancellations and delays in minutes by carrier.

    The median is exact. Partial aggregation emits counts per distinct delay, and delays are whole
    seconds, so a skewed carrier's shuffle volume doesn't grow with its number of flights.
    """
    flights = current_flights(batches, "status", *ARRIVAL_FIELDS)
    delay = F.col("delay")
    hour_changed = hour_key(actual_arrival()) != hour_key(F.col("published_arrival"))
    by_carrier = flights.withColumn("delay", delay_seconds()).groupBy("carrier_code")
    return by_carrier.agg(
        F.count("*").alias("flights"),
        F.count_if(is_cancelled()).alias("cancelled"),
        F.count(delay).alias("timed_flights"),
        F.count_if(delay > late_minutes * MINUTE).alias("late_flights"),
        F.count_if(delay.isNotNull() & hour_changed).alias("moved_hour"),
        (F.avg(delay) / MINUTE).alias("mean_delay"),
        (F.median(delay) / MINUTE).alias("median_delay"),
    )


def join_supply_to_landings(
    batches: DataFrame, snapshots: DataFrame, max_age: int, box: Box = AIRPORT
) -> DataFrame:
    """As-of join landed flights to the taxi count in ``box``, using each fleet's latest snapshot.

    A snapshot is valid from its timestamp until the fleet's next one, for at most ``max_age``
    seconds. To avoid joining every flight to every fleet, each snapshot adds to a running total when
    it becomes valid and subtracts from it when it expires. The total is looked up at each arrival.
    """
    landings = (
        current_flights(batches, "status", *ARRIVAL_FIELDS)
        .withColumn("second", to_seconds(wall_clock(arrival_time())))
        .where(has_landed() & F.isnotnull("second"))
    )
    lookup_times = with_time_blocks(landings).select(
        "block", "second", F.lit(True).alias("wanted")
    )
    timeline = (
        _compute_supply_deltas(snapshots, max_age, box)
        .unionByName(lookup_times, allowMissingColumns=True)
        .groupBy("block", "second")
        .agg(
            F.bool_or("wanted").alias("wanted"),
            *[F.sum(name).alias(name) for name in _SUPPLY_COLUMNS]
        )
    )
    window = Window.partitionBy("block").orderBy("second")
    running_totals = {
        name: F.zeroifnull(F.sum(name).over(window)) for name in _SUPPLY_COLUMNS
    }
    return landings.join(
        timeline.withColumns(running_totals).where("wanted"), "second"
    ).select(
        *FLIGHT_KEY, from_seconds(F.col("second")).alias("arrival_ts"), *_SUPPLY_COLUMNS
    )


def _compute_supply_deltas(snapshots: DataFrame, max_age: int, box: Box) -> DataFrame:
    taxi_counts = taxi_documents(snapshots).select(
        "fleet_id",
        "second",
        "snapshot_id",
        count_inside(F.col("coordinates"), box).alias("taxis"),
    )
    deduplicated = latest_per_key(
        taxi_counts.dropna(), ["fleet_id", "second"], ["snapshot_id"]
    )
    next_start = F.lead("second").over(
        Window.partitionBy("fleet_id", "block").orderBy("second")
    )
    intervals = with_time_blocks(deduplicated, max_age).withColumn(
        "stop", F.least(next_start, F.col("second") + max_age + 1)
    )

    def build_delta(time_col: str, sign: int) -> Column:
        taxis = (F.col("taxis") * sign).alias("waiting_taxis")
        return F.struct(
            F.col(time_col).alias("second"), F.lit(sign).alias("fleets"), taxis
        )

    return intervals.select(
        "block", F.inline(F.array(build_delta("second", 1), build_delta("stop", -1)))
    )


def carrier_punctuality(
    spark: SparkSession, data_dir: str, late_minutes: int = 15
) -> DataFrame:
    """Compare carriers by cancellations and by delays, which shift demand into other hours."""
    return compute_punctuality(
        read_table(spark, data_dir, "flight_batches"), late_minutes
    )


def taxis_at_arrival(
    spark: SparkSession, data_dir: str, max_age: int = 10 * MINUTE
) -> DataFrame:
    """Count the taxis waiting at the airport at each landed flight's arrival time."""
    batches = read_table(spark, data_dir, "flight_batches")
    return join_supply_to_landings(
        batches, read_table(spark, data_dir, "taxi_snapshots"), max_age
    )
