"""Small synthetic cases with expected results computed by hand, not by a reference implementation."""

from datetime import datetime, timedelta

from kerbflow.plans.collection.backfills import resumed_backfill_calendar
from kerbflow.plans.flights.arrivals import carrier_punctuality, taxis_at_arrival
from kerbflow.plans.pricing.settlement import price_settlement
from kerbflow.plans.pricing.variants import surcharge_without_codeshares
from kerbflow.plans.routes.audits import driver_route_audit
from kerbflow.plans.routes.reports import route_report
from kerbflow.plans.steps.dashboard import hourly_flight_counts, hourly_flight_previews
from kerbflow.plans.steps.flights import aircraft_types
from tests.builders import (
    AT_AIRPORT,
    NOON,
    make_flight_batch,
    make_flight,
    plane_types,
    rain,
    taxi,
    write_tables,
)
from tests.compare import collect_sorted_tuples


def _timestamp_at_minute(minute: int) -> datetime:
    return NOON + timedelta(minutes=minute)


def _iso_timestamp_at_minute(minute: int) -> str:
    return _timestamp_at_minute(minute).isoformat()


def test_missing_aircraft_type_defaults_to_empty_string(spark, golden_dir):
    type_codes = [
        row[-1] for row in collect_sorted_tuples(aircraft_types(spark, golden_dir))
    ]
    assert type_codes == ["388", "77W", "AT7", "ZZZ", "", "74F", "320"]


def test_aircraft_are_deduplicated_with_null_origin_or_published_time(spark, tmp_path):
    codeshare_flights = [
        make_flight(code, _iso_timestamp_at_minute(5), plane_type="X")
        for code in ("AA1", "BB2")
    ]
    null_origin_flights = [
        make_flight(
            code, _iso_timestamp_at_minute(5), plane_type="X", departure_airport=None
        )
        for code in ("CC3", "DD4")
    ]
    unpublished_flight = make_flight(
        "EE5", None, plane_type="X", gate_arrival=_iso_timestamp_at_minute(9)
    )
    records = [
        *codeshare_flights,
        *null_origin_flights,
        unpublished_flight,
        make_flight("FF6", _iso_timestamp_at_minute(5)),
    ]
    data_dir = write_tables(
        tmp_path,
        flight_batches=[make_flight_batch(1, *records), make_flight_batch(2, *records)],
        taxi_snapshots=[taxi(1, _iso_timestamp_at_minute(0), [AT_AIRPORT] * 2)],
        rain_snapshots=[rain(1, _iso_timestamp_at_minute(0), S33=0)],
        plane_types=plane_types(X=100),
    )
    prices_df = surcharge_without_codeshares(spark, data_dir)
    assert collect_sorted_tuples(prices_df) == [
        ("2024-03-01T12", 1000, 500, 5, 400, 200)
    ]


def test_busy_hour_has_full_count_and_truncated_preview(spark, tmp_path):
    noon_flights = [
        make_flight(code, _iso_timestamp_at_minute(0))
        for code in ["BB2", "AA1", *["CC3"] * 500]
    ]
    one_pm_flights = [
        make_flight(code, _iso_timestamp_at_minute(60))
        for code in ("DD4", "AA1", "AA1", "BB2")
    ]
    data_dir = write_tables(
        tmp_path, flight_batches=[make_flight_batch(1, *noon_flights, *one_pm_flights)]
    )
    assert [
        row[1] for row in collect_sorted_tuples(hourly_flight_counts(spark, data_dir))
    ] == [502, 4]
    previews = [
        row[1] for row in collect_sorted_tuples(hourly_flight_previews(spark, data_dir))
    ]
    assert previews == ["AA1,BB2,CC3, ....", "AA1,AA1,BB2,DD4"]


def test_price_is_available_after_slowest_feed_and_final_after_last_row(
    spark, tmp_path
):
    taxi_snapshots = [
        taxi(
            n,
            _iso_timestamp_at_minute(0),
            [AT_AIRPORT],
            landed_at=_timestamp_at_minute(n),
        )
        for n in (1, 900)
    ]
    data_dir = write_tables(
        tmp_path,
        taxi_snapshots=[
            *taxi_snapshots,
            taxi(2, _iso_timestamp_at_minute(60), [AT_AIRPORT]),
        ],
        flight_batches=[
            make_flight_batch(
                1,
                make_flight("AA1", _iso_timestamp_at_minute(30)),
                landed_at=_timestamp_at_minute(-100),
            )
        ],
        rain_snapshots=[
            rain(
                n, _iso_timestamp_at_minute(5), landed_at=_timestamp_at_minute(n), S33=0
            )
            for n in (20, 40)
        ],
    )
    settlement_df = price_settlement(spark, data_dir)
    assert collect_sorted_tuples(settlement_df) == [
        ("2024-03-01T12", _timestamp_at_minute(20), "rain", _timestamp_at_minute(900))
    ]


def test_backfill_resumes_from_first_failed_response(spark, tmp_path):
    base_run = {"feed": "rain", "start_ts": NOON}
    end_minute_by_run = {1: 17, 2: 4}
    responses = [(1, 0, 200), (1, 5, 503), (1, 10, 200), (2, 0, 200)]
    data_dir = write_tables(
        tmp_path,
        collection_runs=[
            base_run | {"run_id": n, "end_ts": _timestamp_at_minute(end)}
            for n, end in end_minute_by_run.items()
        ],
        feed_responses=[
            {
                "response_id": n,
                "run_id": run_id,
                "slot_ts": _timestamp_at_minute(slot),
                "http_status": status,
            }
            | {"feed": "rain", "received_at": NOON}
            for n, (run_id, slot, status) in enumerate(responses)
        ],
    )
    requests_df = resumed_backfill_calendar(spark, data_dir).select("run_id", "slot_ts")
    assert collect_sorted_tuples(requests_df) == [
        (1, _timestamp_at_minute(5)),
        (1, _timestamp_at_minute(10)),
        (1, _timestamp_at_minute(15)),
    ]


def test_carrier_punctuality_and_taxi_counts_at_arrival(spark, tmp_path):
    landed_flights = [
        make_flight(
            code,
            _iso_timestamp_at_minute(published),
            status="L",
            gate_arrival=_iso_timestamp_at_minute(actual),
        )
        for code, published, actual in (("AA1", 5, 2), ("AA2", 0, 15), ("AA3", -32, 16))
    ]
    stale_batch = make_flight_batch(
        2,
        make_flight("AA1", _iso_timestamp_at_minute(5), status="C"),
        fetched_at=_timestamp_at_minute(-60),
    )
    taxi_observations = [(1, 0, 4), (1, 5, 1), (2, 2, 3), (2, 17, 9)]
    data_dir = write_tables(
        tmp_path,
        flight_batches=[
            make_flight_batch(
                1,
                *landed_flights,
                make_flight("AA4", _iso_timestamp_at_minute(0), status="C"),
            ),
            stale_batch,
        ],
        taxi_snapshots=[
            taxi(0, _iso_timestamp_at_minute(minute), [AT_AIRPORT] * count, fleet_id)
            for fleet_id, minute, count in taxi_observations
        ],
    )
    assert collect_sorted_tuples(carrier_punctuality(spark, data_dir)) == [
        ("AA", 4, 1, 3, 1, 1, 20.0, 15.0)
    ]
    waiting_taxis_df = taxis_at_arrival(spark, data_dir).select(
        "flight_number", "fleets", "waiting_taxis"
    )
    assert collect_sorted_tuples(waiting_taxis_df) == [
        ("1", 2, 7),
        ("2", 1, 1),
        ("3", 0, 0),
    ]


def test_route_audit_flags_time_window_capacity_and_shift_violations(spark, tmp_path):
    arrivals = [
        ("depot", "8:00"),
        ("a", "8:59"),
        ("b", "10:01"),
        ("x", "11:00"),
        ("depot", "12:20"),
    ]
    stops = [
        {"location_id": location_id, "arrival_time": arrival_time}
        for location_id, arrival_time in arrivals
    ]
    plan = {
        "plan_id": 1,
        "visits": [
            (location_id, {"start": "9:00", "end": "10:00", "load": 3})
            for location_id in "cba"
        ],
        "fleet": [("kim", {"shift_end": "12:00", "capacity": 5})],
        "solution": [("kim", stops), ("lee", stops[:1])],
    }
    assert collect_sorted_tuples(
        driver_route_audit(spark, write_tables(tmp_path, route_plans=[plan]))
    ) == [
        (1, "kim", 2, 6, 1, 1, True, 20),
        (1, "lee", 0, 0, 0, 0, None, None),
    ]


def test_visit_lookup_in_large_route_plan_avoids_linear_search(spark, tmp_path):
    location_ids = range(100_000)
    plan = {
        "plan_id": 1,
        "visits": [
            (str(location_id), {"load": location_id}) for location_id in location_ids
        ],
        "solution": [
            ("kim", [{"location_id": str(location_id)} for location_id in location_ids])
        ],
    }
    report_df = route_report(spark, write_tables(tmp_path, route_plans=[plan]))
    assert report_df.where("load = stop_no").count() == len(location_ids) - 1
