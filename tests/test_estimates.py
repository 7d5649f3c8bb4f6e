"""Tests that approximate results with no exact SQL equivalent stay within their error bounds."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from kerbflow.definitions import load_sql
from kerbflow.places import AIRPORT, CITY
from kerbflow.plans.collection.lag import approx_landing_lag
from kerbflow.plans.dashboard.maps import map_point_sample, sample_by_hour
from kerbflow.plans.taxis.density import taxi_stand_centres
from kerbflow.plans.taxis.movement import (
    estimate_zone_pickups,
    hourly_airport_waits,
    link_taxi_tracks,
    parked_taxis,
)
from kerbflow.plans.taxis.quality import approx_distinct_positions
from kerbflow.sources.tables import read_table
from tests.builders import AT_AIRPORT, IN_TOWN, NOON, taxi, write_tables
from tests.compare import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)

TAXI_POINTS_SUBQUERY = f"({load_sql('taxi_points')})"


def test_distinct_positions_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""SELECT level, period, count(*) AS points,
              count(DISTINCT (fleet_id, longitude, latitude)) AS positions
            FROM (
              SELECT *, unnest(['day', 'month', 'total']) AS level,
                unnest([strftime(slot_ts, '%Y-%m-%d'), strftime(slot_ts, '%Y-%m'), 'all']) AS period
              FROM {TAXI_POINTS_SUBQUERY} WHERE on_globe)
            GROUP BY ALL ORDER BY ALL""",
    )
    assert collect_sorted_tuples(approx_distinct_positions(spark, data_dir)) == [
        (
            r["level"],
            r["period"],
            r["points"],
            pytest.approx(r["positions"], rel=0.05, abs=2),
        )
        for r in exact
    ]


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT feed, slot_ts::DATE AS day,
             list_sort(list(date_diff('microsecond', slot_ts, landed_at) / 1e6)) AS lags
           FROM (SELECT 'taxi' AS feed, slot_ts, landed_at FROM taxi_snapshots
             UNION ALL SELECT 'flights', slot_ts, landed_at FROM flight_batches
             UNION ALL SELECT 'rain', slot_ts, landed_at FROM rain_snapshots)
           GROUP BY ALL ORDER BY feed, day""",
    )
    estimated = collect_sorted_tuples(approx_landing_lag(spark, data_dir))
    for (feed, day, count, *quantiles, max_lag), group in zip(
        estimated, exact, strict=True
    ):
        lags = group["lags"]
        assert (feed, day, count, max_lag) == (
            group["feed"],
            group["day"],
            len(lags),
            lags[-1],
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count), count)
            assert lags[min_rank - 1] <= estimate <= lags[max_rank - 1]


@pytest.mark.parametrize("size", [10, 200])
def test_sample_has_expected_size_and_is_unbiased(spark, data_dir, size):
    population = run_sql(
        data_dir,
        f"""SELECT *, count(*) OVER (PARTITION BY date_hour) AS hour_points
            FROM (SELECT DISTINCT snapshot_id, point_no, date_hour, longitude, latitude
              FROM {TAXI_POINTS_SUBQUERY} WHERE on_globe AND date_hour IS NOT NULL)""",
    )
    sample = collect_dicts(map_point_sample(spark, data_dir, size))
    distinct_rows = {tuple(row.values()) for row in sample}
    assert len(distinct_rows) == len(sample)
    assert distinct_rows <= {tuple(row.values()) for row in population}
    assert Counter(row["date_hour"] for row in sample) == {
        row["date_hour"]: min(row["hour_points"], size) for row in population
    }
    for predicate in (
        lambda row: row["longitude"] < 103.8,
        lambda row: row["point_no"] < 3,
    ):
        expected = sum(
            min(size / row["hour_points"], 1) for row in population if predicate(row)
        )
        assert abs(sum(map(predicate, sample)) - expected) <= 2.5 * math.sqrt(
            len(sample)
        )


def test_sample_depends_only_on_rows_and_seed(spark, awkward_dir):
    snapshots = read_table(spark, awkward_dir, "taxi_snapshots")
    sample = collect_sorted_tuples(sample_by_hour(snapshots, 5, seed=0))
    assert (
        collect_sorted_tuples(
            sample_by_hour(snapshots.union(snapshots).repartition(7), 5, seed=0)
        )
        == sample
    )
    assert collect_sorted_tuples(sample_by_hour(snapshots, 5, seed=1)) != sample


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_taxi_stands_are_cluster_centroids(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = run_sql(
        data_dir,
        f"SELECT longitude, latitude FROM {TAXI_POINTS_SUBQUERY} WHERE in_city",
    )
    points = np.array([list(row.values()) for row in rows])
    stands = collect_sorted_tuples(taxi_stand_centres(spark, data_dir))
    centroids = [stand[1:3] for stand in stands]
    assert [stand[0] for stand in stands] == list(range(1, 21))
    assert centroids == sorted(set(centroids))

    squared_distances = ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    for stand_id, longitude, latitude, count, squared_error in stands:
        in_cluster = squared_distances.argmin(axis=1) == stand_id - 1
        assert count == in_cluster.sum() > 0
        assert squared_error == pytest.approx(
            squared_distances[in_cluster, stand_id - 1].sum()
        )
        assert (
            math.dist((longitude, latitude), points[in_cluster].mean(axis=0)) <= 0.002
        )
    assert (
        sum(stand[4] for stand in stands)
        <= 0.1 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_tracks_count_each_taxi_once(spark, tmp_path):
    def time_at(minute):
        return NOON + timedelta(minutes=minute)

    def positions_at(minute):
        approaching = [103.9775 + 0.001 * (minute + 5), 1.362]
        hired_after_noon = [AT_AIRPORT] if minute <= 1 else []
        new_arrival = [[103.993, 1.346]] if minute >= 2 else []
        return [IN_TOWN, approaching, *hired_after_noon, *new_arrival]

    snapshots = [
        taxi(n, time_at(n).isoformat(), positions_at(n))
        for n in range(-5, 5)
        if n != -3
    ]
    data_dir = write_tables(tmp_path, taxi_snapshots=snapshots + snapshots[:2])
    visits = link_taxi_tracks(spark, data_dir)
    waits = visits.select("entered_at", "first_seen", "box_sightings", "wait_seconds")
    assert collect_sorted_tuples(waits) == [
        (time_at(-5), time_at(-5), 6, 360),
        (time_at(-2), time_at(-5), 7, 360),
        (time_at(2), time_at(2), 3, 120),
    ]
    assert collect_sorted_tuples(hourly_airport_waits(spark, data_dir)) == [
        ("2024-03-01T11", 2, 13, 360.0, 360),
        ("2024-03-01T12", 1, 3, 120.0, 120),
    ]


def test_taxi_is_tracked_from_town_through_airport_at_road_speed(spark, tmp_path):
    # 0.01 degrees per minute is 67 km/h. The taxi stops for three minutes en route.
    route = [103.785 + 0.01 * step for step in (*range(21), 20, 20, *range(20, 26))]
    times = [NOON + timedelta(minutes=minute) for minute in range(-10, len(route) - 10)]
    snapshots = [
        taxi(1, ts.isoformat(), [[lon, 1.35], IN_TOWN]) for ts, lon in zip(times, route)
    ]
    visits = link_taxi_tracks(spark, write_tables(tmp_path, taxi_snapshots=snapshots))
    assert collect_sorted_tuples(
        visits.select("first_seen", "last_seen", "sightings", "wait_seconds")
    ) == [(times[0], times[-1], len(route), 180)]


def test_pickups_require_continued_fleet_reporting(spark, tmp_path):
    inside = [103.981, 1.36]
    outside = [103.979, 1.36]
    isolated = [103.7, 1.4]
    frames = [
        (-60, [IN_TOWN, inside]),
        (0, [outside, isolated]),
        (600, [outside, outside, [0, 0]]),
        (600, [AT_AIRPORT]),
        (1201, [IN_TOWN]),
    ]
    snapshots = [
        taxi(1, (NOON + timedelta(seconds=offset)).isoformat(), points)
        for offset, points in frames
    ]
    zones = [{"zone_id": 1, **AIRPORT._asdict()}, {"zone_id": 2, **CITY._asdict()}]
    data_dir = write_tables(tmp_path, taxi_snapshots=snapshots * 2, taxi_zones=zones)
    assert collect_sorted_tuples(estimate_zone_pickups(spark, data_dir)) == [
        (1, "2024-03-01T11", 1, 0, 0),
        (1, "2024-03-01T12", 1, 0, 1),
        (2, "2024-03-01T11", 2, 1, 0),
        (2, "2024-03-01T12", 5, 1, 2),
    ]


def test_zone_sightings_are_exact_and_bound_estimates(spark, data_dir):
    exact_sql = f"""
        SELECT zone_id, strftime(ts, '%Y-%m-%dT%H') AS date_hour, count(*) AS sightings
        FROM (SELECT DISTINCT fleet_id, ts, longitude, latitude FROM {TAXI_POINTS_SUBQUERY} WHERE is_fix)
        JOIN taxi_zones ON min_lon < longitude AND longitude < max_lon
          AND min_lat < latitude AND latitude < max_lat
        WHERE ts IS NOT NULL AND NOT isnan(max_lon) AND NOT isnan(max_lat) GROUP BY ALL"""
    rows = collect_dicts(estimate_zone_pickups(spark, data_dir))
    assert all(
        max(row.pop("pickups"), row.pop("dropoffs")) <= row["sightings"] for row in rows
    )
    assert_same_rows(rows, run_sql(data_dir, exact_sql))


def test_tracks_recover_taxi_count_and_mean_wait_in_busy_queue(spark, tmp_path):
    rng = random.Random(3)
    positions, waits = defaultdict(list), []
    for _ in range(600):
        arrival = rng.randrange(600)
        wait_minutes = rng.randrange(25)
        position = np.array([rng.uniform(103.983, 103.991), rng.uniform(1.349, 1.363)])
        waits.append(60 * wait_minutes)
        for minute in range(arrival, arrival + wait_minutes + 1):
            position = position + [rng.uniform(-3e-4, 3e-4), rng.uniform(-3e-4, 3e-4)]
            positions[minute].append(position.tolist())
    snapshots = [
        taxi(
            n,
            (NOON + timedelta(minutes=n, seconds=rng.randrange(50))).isoformat(),
            points,
        )
        for n, points in positions.items()
    ]
    visits = collect_dicts(
        link_taxi_tracks(spark, write_tables(tmp_path, taxi_snapshots=snapshots))
    )
    assert len(visits) == pytest.approx(len(waits), rel=0.05)
    assert np.mean([v["wait_seconds"] for v in visits]) == pytest.approx(
        np.mean(waits), rel=0.05
    )


def test_every_airport_sighting_belongs_to_exactly_one_track(spark, data_dir):
    (expected,) = run_sql(
        data_dir,
        f"""SELECT count(DISTINCT (fleet_id, ts, longitude, latitude)) FILTER (in_box) AS sightings
            FROM {TAXI_POINTS_SUBQUERY} WHERE ts IS NOT NULL""",
    )
    visits = collect_dicts(link_taxi_tracks(spark, data_dir))
    assert sum(visit["box_sightings"] for visit in visits) == expected["sightings"]


@pytest.mark.parametrize("first", [-120, -300])
def test_stay_spans_midnight_with_single_sighting_on_one_side(spark, tmp_path, first):
    times = [
        NOON + timedelta(hours=12, seconds=first + offset)
        for offset in (0, 120, 240, 300)
    ]
    snapshots = [taxi(n, time.isoformat(), [IN_TOWN]) for n, time in enumerate(times)]
    stays = parked_taxis(spark, write_tables(tmp_path, taxi_snapshots=snapshots))
    assert collect_sorted_tuples(stays) == [
        (1, *IN_TOWN, times[0], times[-1], 4, False)
    ]


@pytest.mark.parametrize("max_gap, min_stay", [(120, 300), (60, 0), (100_000, 200_000)])
def test_stays_respect_max_gap_and_min_duration(spark, awkward_dir, max_gap, min_stay):
    sql = load_sql("parked_taxis").replace("INTERVAL 120 ", f"INTERVAL {max_gap} ")
    expected = run_sql(
        awkward_dir, sql.replace("INTERVAL 300 ", f"INTERVAL {min_stay} ")
    )
    assert_same_rows(parked_taxis(spark, awkward_dir, max_gap, min_stay), expected)


def test_stays_ignore_duplicates_invalid_points_and_sign_of_zero(spark, tmp_path):
    times = [NOON + timedelta(minutes=minute) for minute in range(6)]
    invalid_points = [None, [], [103.8], [None, 1.3], [0.0, 0.0], [math.nan, 1.3]]
    snapshots = [
        taxi(
            1,
            time.isoformat(),
            [[zero, 1.3], [zero, 1.3], *invalid_points],
            fleet_id=fleet,
        )
        for time, zero in zip(times, [0.0, -0.0] * 3)
        for fleet in (1, 1, None)
    ]
    snapshots += [taxi(2, None, [[0.0, 1.3]]), taxi(3, NOON.isoformat(), None)]
    stays = parked_taxis(spark, write_tables(tmp_path, taxi_snapshots=snapshots))
    expected = [(fleet, 0.0, 1.3, times[0], times[-1], 6, False) for fleet in (1, None)]
    assert Counter(map(tuple, stays.collect())) == Counter(expected)
