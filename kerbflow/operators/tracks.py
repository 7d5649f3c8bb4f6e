"""Link anonymous positions across consecutive frames into tracks."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.times import HOUR
from kerbflow.operators.blocks import with_time_blocks
from kerbflow.operators.reuse import checkpointed
from kerbflow.operators.workers import register_module_by_value
from kerbflow.places import GLOBE, Box

register_module_by_value(__name__)
register_module_by_value(Box.__module__)

TRACK_KEY = ("fleet_id", "track_second", "track_no")

_TRACK_POINTS_SCHEMA = """
    fleet_id long, second long, point_no long, longitude double, latitude double,
    track_second long, track_no long"""
_TRACK_ENDPOINTS_SCHEMA = """
    fleet_id long, second long, longitude double, latitude double,
    sighted boolean, appears boolean, vanishes boolean"""
# The search radius grows through these fractions of the maximum travel distance. Dense areas are
# matched at small radii, so the number of candidates stays close to the number of positions.
_SEARCH_RADIUS_FACTORS = [
    2.0**-exponent for exponent in (12, 10, 8, 6, 5, 4, 3, 2, 1, 0)
]
# Strides for encoding a frame and grid cell as one ID. A collision only adds a candidate.
_ROW_STRIDE, _FRAME_STRIDE = 2**22, 2**44


class MotionLimits(NamedTuple):
    """Limits on how far a vehicle can move between frames.

    ``max_speed`` is in degrees per second, and a gap of over ``max_gap`` seconds ends a track.
    Frames count as at least ``min_gap`` seconds apart, to allow for timestamp jitter. Within
    ``queue``, a displacement may exceed the previous one by at most ``max_speedup`` times the
    maximum travel distance: where vehicles wait side by side, a sudden jump means that one has left
    and another has arrived. A vehicle first observed there is assumed to be stationary.
    """

    max_speed: float
    max_gap: int
    min_gap: int = 0
    max_speedup: float = 1.0
    queue: Box = GLOBE

    def reach(self, elapsed: np.ndarray) -> np.ndarray:
        """Return the maximum distance in degrees for ``elapsed`` seconds, or 0 past ``max_gap``."""
        distance = np.maximum(elapsed, self.min_gap) * self.max_speed
        return np.where(elapsed <= self.max_gap, distance, 0.0)


class _PositionLinks(NamedTuple):
    """Positions of complete blocks. ``previous`` indexes each predecessor, or itself if none."""

    frame: np.ndarray
    spot: np.ndarray
    previous: np.ndarray
    # For each frame, whether it is close enough in time to the previous frame to be matched.
    follows: np.ndarray


def link_tracks(
    frames: DataFrame, limits: MotionLimits, block_seconds: int = 4 * HOUR
) -> DataFrame:
    """Return one row per position, with the key of its track.

    A frame is a distinct ``fleet_id`` and ``second`` with an array of ``positions``, structs of
    ``longitude`` and ``latitude``. Positions in consecutive frames are matched greedily by
    distance, subject to ``limits``. A track is identified by its first position: ``track_second``
    is that position's ``second``, and ``track_no`` is its ``point_no``.

    Each fleet and time block is processed independently, then the track segments are stitched.
    """
    block_seconds = max(block_seconds, 2 * limits.max_gap)
    segments = checkpointed(
        _map_time_blocks(
            frames, limits, block_seconds, _track_segments, _TRACK_POINTS_SCHEMA
        )
    )
    overlap = segments.where(
        F.pmod("second", F.lit(block_seconds)) >= block_seconds - limits.max_gap
    )
    boundary_links = overlap.select(
        "fleet_id",
        F.col("second").alias("track_second"),
        F.col("point_no").alias("track_no"),
        F.struct("track_second", "track_no").alias("origin"),
    )
    joined = segments.join(
        _resolve_root_origins(boundary_links), list(TRACK_KEY), "left"
    )
    root_keys = {
        name: F.coalesce(f"origin.{name}", name)
        for name in ("track_second", "track_no")
    }
    return joined.withColumns(root_keys).select(*segments.columns)


def find_track_endpoints(
    frames: DataFrame, limits: MotionLimits, block_seconds: int = 4 * HOUR
) -> DataFrame:
    """Flag where the tracks of ``link_tracks`` start and end, without stitching their segments.

    ``appears`` marks a track start whose fleet has a frame up to ``max_gap`` seconds earlier, and
    ``vanishes`` marks a track end with a frame up to ``max_gap`` seconds later. Each position has
    one ``sighted`` row. For a position at the end of a block, ``vanishes`` is set on a second row.
    """
    block_seconds = max(block_seconds, 2 * limits.max_gap)
    return _map_time_blocks(
        frames, limits, block_seconds, _track_endpoints, _TRACK_ENDPOINTS_SCHEMA
    )


def _sort_and_deduplicate_positions(frames: DataFrame) -> DataFrame:
    # Avoid array_distinct, which compares every pair of elements when they are structs.
    deduplicated = F.filter(
        "sorted", lambda x, i: ~x.eqNullSafe(F.get("sorted", i - 1))
    )
    with_sorted = frames.withColumn("sorted", F.sort_array("positions"))
    return with_sorted.withColumn("positions", deduplicated).drop("sorted")


def _resolve_root_origins(links: DataFrame) -> DataFrame:
    """Resolve each ``origin`` to its root by pointer jumping, doubling the blocks spanned per pass."""
    while True:
        parents = links.select(
            "fleet_id",
            F.struct("track_second", "track_no").alias("origin"),
            F.col("origin").alias("earlier"),
        )
        joined = checkpointed(links.join(parents, ["fleet_id", "origin"], "left"))
        links = joined.select(
            *TRACK_KEY, F.coalesce("earlier", "origin").alias("origin")
        )
        if joined.where(F.col("earlier") != F.col("origin")).isEmpty():
            return links


def _map_time_blocks(
    frames: DataFrame,
    limits: MotionLimits,
    block_seconds: int,
    build_output: Callable[[pa.RecordBatch, _PositionLinks], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Link a batch's blocks at once, buffering the last as the next batch may continue it."""
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            buffer = pa.concat_batches([*pending, batch])
            last_start = np.flatnonzero(_block_starts(buffer))[-1]
            if last_start > 0:
                yield build_output(
                    buffer[:last_start], _link_positions(buffer[:last_start], limits)
                )
            pending = [buffer[last_start:]]
        for buffer in pending:
            yield build_output(buffer, _link_positions(buffer, limits))

    # The acceleration check needs the previous displacement, so the lookback covers two frames.
    return (
        with_time_blocks(
            _sort_and_deduplicate_positions(frames), 2 * limits.max_gap, block_seconds
        )
        .repartition("block", "fleet_id")
        .sortWithinPartitions("block", "fleet_id", "second")
        .mapInArrow(process_batches, schema)
    )


def _block_starts(frames: pa.RecordBatch) -> np.ndarray:
    fleet = frames["fleet_id"].to_numpy()
    block = frames["block"].to_numpy()
    return np.append(True, (fleet[1:] != fleet[:-1]) | (block[1:] != block[:-1]))


def _link_positions(frames: pa.RecordBatch, limits: MotionLimits) -> _PositionLinks:
    frame = pc.list_parent_indices(frames["positions"]).to_numpy()
    coords = np.column_stack(
        [axis.to_numpy() for axis in frames["positions"].flatten().flatten()]
    )
    seconds = frames["second"].to_numpy()
    elapsed = np.diff(seconds, prepend=seconds[0])
    max_distance = np.where(_block_starts(frames), 0.0, limits.reach(elapsed))

    match = _find_predecessors(frame, coords, max_distance)
    distance = np.hypot(*(coords - coords[match]).T)
    queue_min, queue_max = np.reshape(limits.queue, (2, 2)).T
    in_queue = ((queue_min < coords) & (coords < queue_max)).all(axis=1)
    exceeds_speedup = (
        distance > distance[match] + limits.max_speedup * max_distance[frame]
    )
    previous = np.where(
        exceeds_speedup & in_queue & in_queue[match], np.arange(len(frame)), match
    )
    return _PositionLinks(frame, coords, previous, max_distance > 0)


def _track_segments(frames: pa.RecordBatch, steps: _PositionLinks) -> pa.RecordBatch:
    """Label each position with the start of its track within the block, dropping lookback rows."""
    frame = steps.frame
    index = np.arange(len(steps.frame))
    is_lookback = frames["borrowed"].to_numpy(zero_copy_only=False)[frame]
    origin = np.where(is_lookback, index, steps.previous)
    while not np.array_equal(origin, origin[origin]):
        origin = origin[origin]

    second = frames["second"].to_numpy()[frame]
    point_no = index - np.searchsorted(frame, frame)
    columns = {
        "fleet_id": frames["fleet_id"].to_numpy()[frame],
        "second": second,
        "point_no": point_no,
        "longitude": steps.spot[:, 0],
        "latitude": steps.spot[:, 1],
        "track_second": second[origin],
        "track_no": point_no[origin],
    }
    return pa.record_batch(columns).filter(~is_lookback)


def _track_endpoints(frames: pa.RecordBatch, steps: _PositionLinks) -> pa.RecordBatch:
    frame = steps.frame
    in_block = ~frames["borrowed"].to_numpy(zero_copy_only=False)
    is_start = steps.previous == np.arange(len(frame))
    is_end = np.ones(len(frame), bool)
    is_end[steps.previous[~is_start]] = False
    has_prev_frame = np.append(in_block & steps.follows, False)
    columns = {
        "fleet_id": frames["fleet_id"].to_numpy()[frame],
        "second": frames["second"].to_numpy()[frame],
        "longitude": steps.spot[:, 0],
        "latitude": steps.spot[:, 1],
        "sighted": in_block[frame],
        "appears": is_start & has_prev_frame[frame],
        "vanishes": is_end & has_prev_frame[frame + 1],
    }
    return pa.record_batch(columns).filter(columns["sighted"] | columns["vanishes"])


def _find_predecessors(
    frame: np.ndarray, coords: np.ndarray, max_distance: np.ndarray
) -> np.ndarray:
    """Return the index of each position's match in the previous frame, or its own if unmatched."""
    index = np.arange(len(frame))
    radius = max_distance[frame]
    next_radius = np.append(max_distance, 0)[frame + 1]
    match = index.copy()
    has_successor = np.zeros(len(frame), bool)
    for factor in _SEARCH_RADIUS_FACTORS:
        queries = index[(match == index) & (radius > 0)]
        candidates = index[~has_successor & (next_radius > 0)]
        query_idx, candidate_idx = _join_adjacent_cells(
            _grid_cell_ids(frame[queries], coords[queries], radius[queries] * factor),
            _grid_cell_ids(
                frame[candidates] + 1,
                coords[candidates],
                next_radius[candidates] * factor,
            ),
        )
        curr, prev = queries[query_idx], candidates[candidate_idx]
        distance = np.hypot(*(coords[curr] - coords[prev]).T)
        is_feasible = (frame[prev] == frame[curr] - 1) & (
            distance <= radius[curr] * factor
        )
        closest_first = np.lexsort(
            (prev[is_feasible], curr[is_feasible], distance[is_feasible])
        )
        curr, prev = curr[is_feasible][closest_first], prev[is_feasible][closest_first]
        # Matching all mutual nearest neighbours at once is equivalent to greedy matching.
        while len(curr):
            nearest_pairs = (
                np.unique(side, return_index=True)[1] for side in (curr, prev)
            )
            mutual = np.intersect1d(*nearest_pairs, assume_unique=True)
            match[curr[mutual]], has_successor[prev[mutual]] = prev[mutual], True
            is_unmatched = (match[curr] == curr) & ~has_successor[prev]
            curr, prev = curr[is_unmatched], prev[is_unmatched]
    return match


def _grid_cell_ids(
    frame: np.ndarray, coords: np.ndarray, cell_size: np.ndarray
) -> np.ndarray:
    column, row = np.floor(coords.T / cell_size).astype(np.int64)
    return frame * _FRAME_STRIDE + row * _ROW_STRIDE + column


def _join_adjacent_cells(
    query_cells: np.ndarray, candidate_cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, candidate) indices for the candidates in each query's 3x3 neighbourhood."""
    order = np.argsort(candidate_cells)
    row_centres = np.add.outer(query_cells, [-_ROW_STRIDE, 0, _ROW_STRIDE]).ravel()
    start, stop = np.searchsorted(
        candidate_cells[order], [row_centres - 1, row_centres + 2]
    )
    count = stop - start
    sorted_idx = np.arange(count.sum()) + np.repeat(stop - np.cumsum(count), count)
    return np.repeat(np.arange(len(row_centres)) // 3, count), order[sorted_idx]
