"""Tests comparing generic operators with brute-force results on series that span many blocks."""

import math
import random
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from kerbflow.operators.blocks import with_range_blocks, with_time_blocks
from kerbflow.operators.clustering import cluster_points
from kerbflow.operators.components import connected_cells
from kerbflow.operators.lookup import lookup_join
from kerbflow.operators.parcels import with_chunk_ids
from kerbflow.operators.running import with_max_before, with_sum_before
from kerbflow.operators.runs import collapse_runs, run_starts
from kerbflow.operators.spans import merge_spans
from kerbflow.operators.spatial import with_nearest_site
from kerbflow.operators.tracks import MotionLimits, link_tracks, find_track_endpoints
from kerbflow.places import Box
from tests.compare import get_physical_plan, collect_dicts, collect_sorted_tuples
from tests.settings import session_settings

POSITION_SCHEMA = "longitude double, latitude double"


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.fixture
def many_range_blocks(spark):
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "23",
    }
    with session_settings(spark, no_coalesce_conf):
        yield


def test_range_blocks_split_skewed_key_with_identical_timestamps(
    spark, many_range_blocks
):
    df = spark.range(23_000).withColumns({"key": F.col("id") < 100, "time": F.lit(0)})
    block_sizes = with_range_blocks(df, ["key", "time", "id"]).groupBy("block").count()
    assert max(size for _, size in block_sizes.collect()) < 2_000


def test_runs_are_merged_across_blocks(spark, chance, many_range_blocks):
    values = [
        v
        for _ in range(80)
        for v in [chance.choice("ab-")] * chance.choice([1, 1, 2, 60])
    ]
    rows = [
        (n // 900, n // 3, n, None if v == "-" else v) for n, v in enumerate(values)
    ]
    expected = []
    for (key, value), group in groupby(rows, key=lambda row: (row[0], row[3])):
        run = list(group)
        expected.append(
            (key, run[0][2], run[-1][2], value, len(run), len({r[1] for r in run}))
        )

    df = spark.createDataFrame(rows, "key int, moment int, id int, value string")
    runs_df = collapse_runs(df, ["key"], ["moment", "id"], "value")
    actual = runs_df.select("key", "first.id", "last.id", "value", "rows", "moments")
    assert sorted(map(tuple, actual.collect())) == expected


def test_run_starts_are_found_in_short_and_long_series(spark, many_range_blocks):
    rows = [("hot", n, value) for n, value in enumerate([None, *"SSSAAASLLLL"])] * 2
    df = spark.createDataFrame(
        [*rows, ("lone", 7, "S")], "key string, n int, value string"
    )
    starts_df = run_starts(df, ["key"], ["n"], "value")
    assert "Window" in get_physical_plan(starts_df)
    assert collect_sorted_tuples(
        starts_df.select("key", "starts.n", "starts.value")
    ) == [
        ("hot", [0, 1, 4, 7, 8], [None, "S", "A", "S", "L"]),
        ("lone", [7], ["S"]),
    ]


def test_running_aggregates_accumulate_across_blocks(spark, chance):
    values = [chance.choice([None, None, chance.randrange(100)]) for _ in range(200)]
    rows = [(key, n, n // 7, value) for key in "ab" for n, value in enumerate(values)]
    df = spark.createDataFrame(rows, "key string, n int, block int, value int")
    df = with_sum_before(df, "total", F.col("value"), ["key"], ["n"])
    df = with_max_before(df, "peak", F.col("value"), ["key"], ["n"])
    actual = collect_dicts(df)
    assert len(actual) == len(rows)
    for row in actual:
        preceding = [value for value in values[: row["n"]] if value is not None]
        assert (row["total"], row["peak"]) == (
            sum(preceding),
            max(preceding, default=None),
        )


def test_merge_spans_matches_sequential_scan(spark, chance):
    starts = [chance.randrange(-1500, 1500) for _ in range(300)]
    spans = sorted((start, start + chance.choice([0, 0, 3, 40])) for start in starts)
    expected = []
    for start, end in spans:
        if expected and start - expected[-1][1] <= 5:
            prev_start, prev_end, count = expected.pop()
            expected.append((prev_start, max(prev_end, end), count + 1))
        else:
            expected.append((start, end, 1))

    df = spark.createDataFrame(spans, "first long, last long")
    df = df.withColumns({"key": F.lit("k"), "count": F.lit(1)})
    assert (
        collect_sorted_tuples(merge_spans(df, ["key"], 5, {"count": F.sum}).drop("key"))
        == expected
    )


def test_chunks_are_packed_greedily_up_to_size_limit(spark, chance):
    sizes = [chance.choice([0, 1, 30, 60, 100, 101, 500]) for _ in range(300)]
    df = spark.createDataFrame([(size,) for size in sizes], "size long").coalesce(1)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        rows = collect_dicts(with_chunk_ids(df, "parcel", F.col("size"), 100))
    chunks = [
        [r["size"] for r in group] for _, group in groupby(rows, lambda r: r["parcel"])
    ]
    assert sum(chunks, []) == sizes and len(chunks) == len({r["parcel"] for r in rows})
    assert all(sum(chunk) <= 100 or len(chunk) == 1 for chunk in chunks)
    assert all(
        sum(chunk) + next_chunk[0] > 100 for chunk, next_chunk in pairwise(chunks)
    )


def test_time_blocks_overlap_by_exactly_the_lookback(spark):
    seconds_df = spark.createDataFrame([(-1,), (6,), (7,), (10,)], "second long")
    assert collect_sorted_tuples(
        with_time_blocks(seconds_df, lookback=3, width=10)
    ) == [
        (-1, -1, False),
        (-1, 0, True),
        (6, 0, False),
        (7, 0, False),
        (7, 1, True),
        (10, 1, False),
    ]


@pytest.mark.parametrize("limit, is_broadcast", [(1_000_000, True), (10, False)])
def test_lookup_is_broadcast_only_within_size_limit(spark, limit, is_broadcast):
    df = spark.range(100).withColumn("key", F.least(F.col("id"), F.lit(3)))
    lookup_df = spark.range(2, 9).select(F.col("id").alias("key"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = lookup_join(df, lookup_df, ["key"], limit)
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
        assert collect_sorted_tuples(joined_df) == [
            (min(n, 3), n) for n in range(2, 100)
        ]


def test_nearest_site_matches_brute_force_search(spark, chance):
    def sample_point(low, high):
        return chance.randint(low, high) / 64, chance.randint(low, high) / 64

    sites = [(f"s{n}", *sample_point(-20, 84)) for n in range(150)]
    points = [sample_point(0, 64) for _ in range(1500)]
    expected = sorted(
        (x, y, min(((x - sx) ** 2 + (y - sy) ** 2, name) for name, sx, sy in sites)[1])
        for x, y in points
    )
    actual = with_nearest_site(
        spark.createDataFrame(points, POSITION_SCHEMA),
        spark.createDataFrame(sites, f"site string, {POSITION_SCHEMA}"),
        "site",
        Box(0, 1, 0, 1),
    )
    assert collect_sorted_tuples(actual) == expected


def test_connected_cells_match_flood_fill(spark, chance):
    random_cells = {
        (chance.randint(-70, 70), chance.randint(-20, 20)) for _ in range(2500)
    }
    zigzag_cells = {(x, 100 + abs(x % 180 - 90)) for x in range(-600, 4500)}
    unvisited = random_cells | zigzag_cells
    expected = []
    for start in sorted(unvisited):
        frontier = {start} & unvisited
        while frontier:
            unvisited -= frontier
            expected += [(*cell, *start) for cell in frontier]
            neighbours = {
                (x + i, y + j)
                for x, y in frontier
                for i in (-1, 0, 1)
                for j in (-1, 0, 1)
            }
            frontier = neighbours & unvisited

    cells_df = spark.createDataFrame(
        list(random_cells | zigzag_cells), "cell_x int, cell_y int"
    )
    assert collect_sorted_tuples(connected_cells(cells_df)) == sorted(expected)


@pytest.mark.parametrize(
    "positions, spread", [(0, 1), (1, 1), (7, 1), (20, 1e-6), (400, 1e-4)]
)
def test_clustering_handles_few_or_dense_positions(spark, chance, positions, spread):
    coords = [
        (10.1 + chance.random() * spread, chance.random() * spread)
        for _ in range(positions)
    ]
    points = [coord for coord in coords for _ in range(chance.choice([1, 3]))]
    clusters = collect_sorted_tuples(
        cluster_points(spark.createDataFrame(points, POSITION_SCHEMA), 20, 0.001)
    )

    centroids = [(longitude, latitude) for _, longitude, latitude, _, _ in clusters]
    assert [row[0] for row in clusters] == list(range(1, min(positions, 20) + 1))
    assert centroids == sorted(set(centroids))
    nearest = [
        min(centroids, key=lambda centroid: math.dist(centroid, point))
        for point in points
    ]
    assert [row[3] for row in clusters] == [
        nearest.count(centroid) for centroid in centroids
    ]
    if positions <= 20:
        assert centroids == sorted(coords)


def _make_frames_df(spark, frames):
    schema = f"fleet_id long, second long, positions array<struct<{POSITION_SCHEMA}>>"
    return spark.createDataFrame(frames, schema)


@pytest.mark.parametrize("speedup", [1.0, 0.3])
def test_tracks_match_brute_force_greedy_assignment(spark, chance, speedup):
    limits = MotionLimits(max_speed=0.004, max_gap=100, min_gap=15, max_speedup=speedup)
    seconds = list(
        accumulate(chance.choice([20] * 20 + [1, 100, 101]) for _ in range(150))
    )
    frames = [
        (
            second,
            sorted(
                (chance.random(), chance.random()) for _ in range(chance.randrange(25))
            ),
        )
        for second in seconds
    ]
    origins = {
        (second, n): (second, n)
        for second, points in frames
        for n in range(len(points))
    }
    last_distance = {}
    for (prev_ts, prev_points), (curr_ts, curr_points) in pairwise(frames):
        elapsed = curr_ts - prev_ts
        max_distance = limits.max_speed * max(elapsed, limits.min_gap)
        pairs = [
            (math.dist(a, b), i, j)
            for i, a in enumerate(prev_points)
            for j, b in enumerate(curr_points)
        ]
        unmatched_prev = set(range(len(prev_points)))
        unmatched_curr = set(range(len(curr_points)))
        for distance, i, j in sorted(pairs):
            if (
                elapsed <= limits.max_gap
                and distance <= max_distance
                and i in unmatched_prev
                and j in unmatched_curr
            ):
                if (
                    distance
                    <= last_distance.get((prev_ts, i), 0) + speedup * max_distance
                ):
                    origins[curr_ts, j] = origins[prev_ts, i]
                last_distance[curr_ts, j] = distance
                unmatched_prev.remove(i)
                unmatched_curr.remove(j)

    frames_df = _make_frames_df(
        spark, [(fleet, *frame) for fleet in (1, 2) for frame in frames]
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        tracks_df = link_tracks(frames_df, limits, block_seconds=120)
    assert collect_sorted_tuples(tracks_df.drop("longitude", "latitude")) == sorted(
        (fleet, *point, *origin)
        for fleet in (1, 2)
        for point, origin in origins.items()
    )

    pairs_within_gap = [
        pair for pair in pairwise(seconds) if pair[1] - pair[0] <= limits.max_gap
    ]
    with_next_frame, with_prev_frame = map(set, zip(*pairs_within_gap))
    last_points = {origin: point for point, origin in origins.items()}
    endpoints = collect_dicts(
        find_track_endpoints(frames_df, limits, block_seconds=120).where("fleet_id = 1")
    )
    for flag, expected in {
        "sighted": [second for second, _ in origins],
        "appears": [second for second, _ in last_points if second in with_prev_frame],
        "vanishes": [
            second for second, _ in last_points.values() if second in with_next_frame
        ],
    }.items():
        assert sorted(row["second"] for row in endpoints if row[flag]) == sorted(
            expected
        )


def test_dense_stationary_points_keep_their_tracks(spark):
    grid_points = [(n % 100 / 1e4, n // 100 / 1e4) for n in range(10_000)]
    frames_df = _make_frames_df(
        spark, [(1, 60 * minute, grid_points) for minute in range(12)]
    )
    tracks_df = link_tracks(
        frames_df, MotionLimits(max_speed=1e-4, max_gap=60), block_seconds=60
    )
    assert tracks_df.where(
        "track_second = 0 and track_no = point_no"
    ).count() == 12 * len(grid_points)


def test_large_unrelated_frames_are_matched_without_all_pairs_search(spark):
    def generate_coord(salt: int):
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(10**9)) / 1e11

    position = F.struct(
        generate_coord(1).alias("longitude"), generate_coord(2).alias("latitude")
    )
    by_frame = spark.range(200_000).groupBy(F.lit(1).cast("long"), F.col("id") % 2 * 60)
    frames_df = by_frame.agg(F.collect_list(position)).toDF(
        "fleet_id", "second", "positions"
    )
    tracks_df = link_tracks(frames_df, MotionLimits(max_speed=3e-4, max_gap=60))
    assert tracks_df.where("track_second = 0").count() == 200_000
