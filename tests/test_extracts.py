"""Tests for the files and tables written by the extract and dashboard jobs."""

import csv
import json
from datetime import date, timedelta
from pathlib import Path

from hypothesis import example, given, settings
from hypothesis import strategies as st

from kerbflow.plans.dashboard.maps import hourly_map_layers
from kerbflow.plans.dashboard.result import (
    dashboard_feed,
    publish_result_csv,
    row_at_position,
)
from kerbflow.plans.flights.extracts import (
    explode_flights,
    landed_flights,
    landed_flights_from_folder,
)
from kerbflow.plans.rain.gauges import explode_rain_readings
from kerbflow.plans.steps.routes import stops_in_report_order
from kerbflow.plans.taxis.extracts import (
    explode_taxi_points,
    taxi_count_series,
    taxi_count_series_from_folder,
)
from kerbflow.sinks.output import OutputFolder
from tests import golden
from tests.builders import AT_AIRPORT, IN_TOWN, NOON, taxi, write_tables
from tests.compare import read_data_lines, collect_sorted_tuples


def test_landed_flights_csv(spark, golden_dir, output_dir):
    landed_flights(spark, golden_dir, output_dir)
    assert read_data_lines(f"{output_dir}/landed_flights") == golden.LANDED_LINES


def test_extracts_from_mixed_folders_match_table_extracts(spark, golden_dir, tmp_path):
    folders = golden.write_spool(tmp_path)
    flights = landed_flights_from_folder(spark, folders["flights_dir"])
    counts = taxi_count_series_from_folder(spark, folders["taxi_dir"])
    assert collect_sorted_tuples(flights) == collect_sorted_tuples(
        landed_flights(spark, golden_dir)
    )
    assert [count for _, count in collect_sorted_tuples(counts)] == [4, 2, 2, 1, 2]


def test_taxi_counts_csv_has_empty_fields_for_nulls(spark, tmp_path, output_dir):
    snapshots = [taxi(1, None, []), taxi(2, " padded", [])]
    taxi_count_series(
        spark, write_tables(tmp_path / "data", taxi_snapshots=snapshots), output_dir
    )
    assert read_data_lines(f"{output_dir}/taxi_counts") == [
        "timestamp,count",
        ",",
        " padded,",
    ]


@settings(max_examples=8)
@given(st.lists(st.text('a ,"\\\r\n\t#|\0é', min_size=1), min_size=30))
@example(texts=['"\0', '\0"', "\r\n", '\\"', " "])
def test_csv_round_trip_preserves_text(spark, texts):
    output = OutputFolder.of(spark, None)
    df = spark.createDataFrame(
        [(text, 1, text) for text in texts], "a string, n int, z string"
    )
    output.write_csv("texts", df)
    assert collect_sorted_tuples(
        output.read_csv("texts", df.schema)
    ) == collect_sorted_tuples(df)


def test_taxi_points_overwrite_only_matching_date_partitions(
    spark, tmp_path, output_dir
):
    tomorrow = NOON + timedelta(days=1)
    both_days = [taxi(1, "t", [IN_TOWN]), taxi(2, "t", [IN_TOWN] * 2, slot_ts=tomorrow)]
    corrected = [taxi(3, "t", [AT_AIRPORT], slot_ts=tomorrow)]
    for name, snapshots in (("first", both_days), ("second", corrected)):
        data_dir = write_tables(tmp_path / name, taxi_snapshots=snapshots)
        table = explode_taxi_points(
            spark, data_dir, output_dir, unordered=name == "first"
        )
    assert collect_sorted_tuples(
        table.select("snapshot_id", "slot_date", "in_box")
    ) == [
        (1, date(2024, 3, 1), False),
        (3, date(2024, 3, 2), True),
    ]


def test_rerun_overwrites_flattened_tables(spark, awkward_dir, golden_dir, output_dir):
    for job, expected_count in ((explode_flights, 7), (explode_rain_readings, 15)):
        job(spark, awkward_dir, output_dir)
        assert job(spark, golden_dir, output_dir).count() == expected_count


def test_published_csv_has_expected_columns_and_rows(
    spark, awkward_dir, golden_dir, output_dir
):
    publish_result_csv(spark, awkward_dir, output_dir)
    publish_result_csv(spark, golden_dir, output_dir)
    header, *rows = csv.reader(read_data_lines(f"{output_dir}/published"))
    assert header[3:] == [
        "nb_taxi",
        "nb_passenger",
        "flight_codes",
        "rain_effect",
        "surcharge",
    ]
    assert rows == [
        ["2024-03-01T08", "2024-03-01", "8", "3", "536", "AA1|BB2|EE5", "5", "356"],
        ["2024-03-01T09", "2024-03-01", "9", "2", "68", "CC3", "3", "34"],
        ["2024-03-01T10", "2024-03-01", "10", "1", "", "DD4", "0", ""],
    ]


def test_dashboard_metrics(spark, golden_dir):
    assert collect_sorted_tuples(dashboard_feed(spark, golden_dir)) == [
        ("2024-03-01T08", 0, 536, 3, "AA1,BB2,EE5", 5, 0, 356),
        ("2024-03-01T09", 0, 68, 1, "CC3", 3, 1, 34),
        ("2024-03-01T10", 0, None, 1, "DD4", 0, 4, None),
    ]


def test_out_of_range_positions_return_no_rows(spark, golden_dir):
    actual = {
        pos: collect_sorted_tuples(row_at_position(spark, golden_dir, pos))
        for pos in (-1, 0, 3, 4)
    }
    assert actual == {
        -1: [],
        0: [],
        3: [(3, "2024-03-01T10", golden.PRICE_LINES[2])],
        4: [],
    }


def test_map_layers_can_write_one_geojson_file_per_hour(spark, golden_dir, output_dir):
    layers = hourly_map_layers(spark, golden_dir, output_dir, file_per_hour=True)
    (file,) = Path(output_dir, "map_layers", "period=2024-03-01T09").glob("part-*")
    document = json.loads(file.read_text())
    assert (document["type"], document["coordinates"]) == (
        "MultiPoint",
        [AT_AIRPORT] * 2,
    )
    assert collect_sorted_tuples(layers) == collect_sorted_tuples(
        hourly_map_layers(spark, golden_dir)
    )


def test_stops_are_sorted_in_report_order(spark, awkward_dir):
    stops = stops_in_report_order(spark, awkward_dir).collect()
    sort_keys = [(stop.plan_id, stop.line_no) for stop in stops]
    assert sort_keys == sorted(sort_keys)
