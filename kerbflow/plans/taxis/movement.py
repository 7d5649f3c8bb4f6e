"""Stay detection and vehicle tracking. The feed has no vehicle IDs, so matching is by position."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.arithmetic import floor_div
from kerbflow.functions.geo import Position
from kerbflow.functions.slots import SLOT_SECONDS
from kerbflow.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    from_seconds,
    hour_key,
    format_iso_timestamp,
)
from kerbflow.operators.spans import merge_spans
from kerbflow.operators.spatial import points_in_boxes
from kerbflow.operators.tracks import (
    TRACK_KEY,
    MotionLimits,
    link_tracks,
    find_track_endpoints,
)
from kerbflow.places import AIRPORT, CITY, Box
from kerbflow.sources.tables import read_table
from kerbflow.sources.taxis import taxi_documents, taxi_points

KM_PER_DEGREE = 111.32

# Tracking limits: maximum road speed, speed gain between two snapshots while queueing,
# and the longest gap in a fleet's feed before a track ends.
ROAD_KMH, QUEUE_SPEEDUP_KMH = 120.0, 5.0
MAX_TRACK_GAP = 10 * MINUTE

_POSITION_KEY = ("fleet_id", "longitude", "latitude")
# Points take far more space in a sort than on disk, so use several tasks per input split.
_TASKS_PER_SPLIT = 4


def find_stays(snapshots: DataFrame, max_gap: int, min_stay: int) -> DataFrame:
    """Find intervals of at least ``min_stay`` seconds in which a fleet reports one exact position.

    An interval ends when the position is not observed for more than ``max_gap`` seconds.
    """
    position = Position.of_row()
    points = taxi_points(snapshots).where(F.isnotnull("second") & position.is_fix())
    # Candidates are few and pre-aggregated, so skip partial aggregation in the sorting tasks.
    candidates = _find_candidate_stays(points, max_gap, min_stay).repartition(
        *_POSITION_KEY
    )
    intervals = merge_spans(candidates, _POSITION_KEY, max_gap, {"sightings": F.sum})
    return intervals.where(F.col("last") - F.col("first") >= min_stay).select(
        *_POSITION_KEY,
        from_seconds(F.col("first")).alias("first_seen"),
        from_seconds(F.col("last")).alias("last_seen"),
        "sightings",
        position.inside(AIRPORT).alias("in_box"),
    )


def _find_candidate_stays(points: DataFrame, max_gap: int, min_stay: int) -> DataFrame:
    """Return ``first``, ``last`` and ``sightings`` for each day's candidate stay intervals.

    Most positions are observed only briefly and are filtered out after a single shuffle. Intervals
    near midnight are kept because they may extend into the adjacent day. There is no map-side
    aggregation: few points would combine, and each task would have to buffer its entire input.
    """
    second = F.col("second")
    is_start = F.col("starts")
    is_end = F.col("ends")
    # Spark would shuffle again for a window keyed by doubles alone. A hash also sorts quickly.
    position_day_hash = F.xxhash64(*_POSITION_KEY, floor_div(second, DAY))
    window = Window.partitionBy("spot_day", *_POSITION_KEY).orderBy("second")

    def is_candidate(first: Column, last: Column) -> Column:
        near_midnight = (F.pmod(first, DAY) < max_gap) | (
            F.pmod(last, DAY) >= DAY - max_gap
        )
        return (last - first >= min_stay) | near_midnight

    def get_end_value(col_name: str) -> Column:
        return F.when(is_end, F.col(col_name)).otherwise(F.lead(col_name).over(window))

    num_partitions = _TASKS_PER_SPLIT * max(points.rdd.getNumPartitions(), 1)
    repartitioned = points.select(*_POSITION_KEY, "second").repartition(
        num_partitions, position_day_hash
    )
    flagged = repartitioned.withColumn("spot_day", position_day_hash).withColumns(
        {
            "number": F.dense_rank().over(window),
            "starts": F.ifnull(
                second - F.lag(second).over(window) > max_gap, F.lit(True)
            ),
            "ends": F.ifnull(
                F.lead(second).over(window) - second > max_gap, F.lit(True)
            ),
        }
    )
    # An interval is defined by its first and last rows, which coincide for a single observation.
    boundaries = flagged.where(
        F.when(is_start & is_end, is_candidate(second, second)).otherwise(
            is_start | is_end
        )
    )
    intervals = boundaries.withColumns(
        {
            "last": get_end_value("second"),
            "sightings": get_end_value("number") - F.col("number") + 1,
        }
    )
    candidates = intervals.where(is_start & is_candidate(second, F.col("last")))
    return candidates.select(*_POSITION_KEY, second.alias("first"), "last", "sightings")


def find_box_visits(
    snapshots: DataFrame, box: Box, max_gap: int, max_kmh: float
) -> DataFrame:
    """Return one row per track that enters the bounding box, treating each track as one taxi.

    All valid positions are linked, including those outside the box, so ``first_seen``,
    ``last_seen`` and ``sightings`` describe the whole track. ``entered_at`` and ``left_at`` are its
    first and last observations inside the box, and ``wait_seconds`` is the time between them.
    """
    in_box_second = F.when(Position.of_row().inside(box), F.col("second"))
    tracks = link_tracks(
        _build_frames(snapshots), _build_motion_model(box, max_gap, max_kmh)
    ).groupBy(*TRACK_KEY)
    visits = tracks.agg(
        F.max("second").alias("last"),
        F.count("*").alias("sightings"),
        F.min(in_box_second).alias("entered"),
        F.max(in_box_second).alias("left"),
        F.count(in_box_second).alias("box_sightings"),
    )
    return visits.where(F.col("box_sightings") > 0).select(
        "fleet_id",
        from_seconds(F.col("track_second")).alias("first_seen"),
        "track_no",
        from_seconds(F.col("last")).alias("last_seen"),
        "sightings",
        from_seconds(F.col("entered")).alias("entered_at"),
        from_seconds(F.col("left")).alias("left_at"),
        "box_sightings",
        (F.col("left") - F.col("entered")).alias("wait_seconds"),
    )


def compute_zone_turnover(
    snapshots: DataFrame, zones: DataFrame, max_kmh: float = ROAD_KMH
) -> DataFrame:
    """Count ``sightings``, ``pickups`` and ``dropoffs`` per zone and hour from linked tracks.

    While a fleet keeps reporting, the end of a track counts as a pickup and the start of one as a
    drop-off. Feed outages and zone boundary crossings count as neither.
    """
    positions = find_track_endpoints(
        _build_frames(snapshots), _build_motion_model(AIRPORT, MAX_TRACK_GAP, max_kmh)
    )
    zone_points = points_in_boxes(
        positions, zones.select("zone_id", *Box._fields), CITY
    )
    hourly_counts = zone_points.groupBy(
        "zone_id", floor_div(F.col("second"), HOUR).alias("date_hour")
    ).agg(
        F.count_if("sighted").alias("sightings"),
        F.count_if("vanishes").alias("pickups"),
        F.count_if("appears").alias("dropoffs"),
    )
    hour_start = from_seconds(F.col("date_hour") * HOUR)
    return hourly_counts.withColumn(
        "date_hour", hour_key(format_iso_timestamp(hour_start))
    )


def _build_motion_model(queue_box: Box, max_gap: int, max_kmh: float) -> MotionLimits:
    max_speed = max_kmh / KM_PER_DEGREE / HOUR
    return MotionLimits(
        max_speed, max_gap, SLOT_SECONDS["taxi"], QUEUE_SPEEDUP_KMH / max_kmh, queue_box
    )


def _build_frames(snapshots: DataFrame) -> DataFrame:
    """Collect valid positions per fleet and second, deduplicating snapshots before the shuffle."""
    valid_coords = F.filter("coordinates", lambda pair: Position.of_pair(pair).is_fix())
    positions = F.transform(
        valid_coords,
        lambda pair: F.struct(pair[0].alias("longitude"), pair[1].alias("latitude")),
    )
    grouped = (
        taxi_documents(snapshots).dropna(subset="second").groupBy("fleet_id", "second")
    )
    frames = grouped.agg(F.flatten(F.collect_set(positions)).alias("positions"))
    # A document with no points indicates a source error rather than zero available taxis.
    return frames.where(F.array_size("positions") > 0)


def aggregate_waits_by_hour(visits: DataFrame) -> DataFrame:
    """Aggregate taxi counts, observation counts and wait times by hour of entry."""
    return visits.groupBy(
        hour_key(format_iso_timestamp(F.col("entered_at"))).alias("date_hour")
    ).agg(
        F.count("*").alias("taxis"),
        F.sum("box_sightings").alias("observations"),
        F.avg("wait_seconds").alias("mean_wait_seconds"),
        F.max("wait_seconds").alias("max_wait_seconds"),
    )


def parked_taxis(
    spark: SparkSession,
    data_dir: str,
    max_gap: int = 2 * MINUTE,
    min_stay: int = 5 * MINUTE,
) -> DataFrame:
    """Find taxis that are stationary across several snapshots and so inflate the hourly count."""
    return find_stays(read_table(spark, data_dir, "taxi_snapshots"), max_gap, min_stay)


def link_taxi_tracks(
    spark: SparkSession,
    data_dir: str,
    box: Box = AIRPORT,
    max_gap: int = MAX_TRACK_GAP,
    max_kmh: float = ROAD_KMH,
) -> DataFrame:
    """Link each fleet's positions into tracks and return airport visits with their wait times."""
    return find_box_visits(
        read_table(spark, data_dir, "taxi_snapshots"), box, max_gap, max_kmh
    )


def hourly_airport_waits(
    spark: SparkSession, data_dir: str, box: Box = AIRPORT
) -> DataFrame:
    """Estimate how many distinct taxis arrive at the airport each hour and how long they wait."""
    return aggregate_waits_by_hour(link_taxi_tracks(spark, data_dir, box))


def estimate_zone_pickups(
    spark: SparkSession, data_dir: str, max_kmh: float = ROAD_KMH
) -> DataFrame:
    """Estimate hourly pickups and drop-offs per zone from where taxi tracks end and start."""
    snapshots = read_table(spark, data_dir, "taxi_snapshots")
    return compute_zone_turnover(
        snapshots, read_table(spark, data_dir, "taxi_zones"), max_kmh
    )
