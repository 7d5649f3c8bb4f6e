"""Tests for the surcharge job's entry points and persisted output."""

from datetime import timedelta
from pathlib import Path

import pytest

from kerbflow.places import CITY
from kerbflow.plans.pricing import from_raw
from kerbflow.plans.pricing.revisions import (
    IncrementalPriceTable,
    capacity_upsert_restatement,
    merge_seat_lists,
    surcharge_late_merge,
)
from kerbflow.plans.pricing.surcharge import hourly_surcharge, compute_hourly_prices
from kerbflow.plans.pricing.variants import surcharge_fractional
from kerbflow.sinks.output import OutputFolder
from kerbflow.sources.capacity import clean_capacity
from kerbflow.sources.tables import Feeds, read_table
from tests import golden
from tests.builders import (
    AT_AIRPORT,
    NOON,
    make_flight_batch,
    make_flight,
    plane_types,
    rain,
    taxi,
    write_table,
    write_tables,
)
from tests.compare import read_data_lines, collect_sorted_tuples


def test_prices_are_returned_saved_and_previewed(spark, golden_dir, output_dir, capsys):
    assert (
        collect_sorted_tuples(
            hourly_surcharge(spark, golden_dir, output_dir, preview=True)
        )
        == golden.PRICES
    )
    assert read_data_lines(f"{output_dir}/surcharge") == golden.PRICE_LINES
    assert "2024-03-01T09" in capsys.readouterr().out


def test_rerun_overwrites_result_and_preserves_other_files(
    spark, golden_dir, output_dir
):
    hourly_surcharge(spark, golden_dir, output_dir)
    Path(output_dir, "notes.txt").write_text("keep")
    hourly_surcharge(spark, golden_dir, output_dir, box=CITY, stations=["S01"])
    assert read_data_lines(f"{output_dir}/surcharge") == ["2024-03-01T08,6,536,1,89"]
    assert Path(output_dir, "notes.txt").read_text() == "keep"


def test_prices_ignore_row_order_and_partitioning(spark, awkward_dir):
    feeds = Feeds.read(spark, awkward_dir)
    repartitioned_feeds = Feeds(*(df.repartition(13) for df in feeds))
    assert collect_sorted_tuples(
        compute_hourly_prices(repartitioned_feeds)
    ) == collect_sorted_tuples(compute_hourly_prices(feeds))


def test_rain_step_is_configurable(spark, golden_dir):
    prices_df = hourly_surcharge(spark, golden_dir, rain_step=1)
    assert [row[4] for row in collect_sorted_tuples(prices_df)] == [
        178 * 6,
        34 * 4,
        None,
    ]


def test_fractional_prices(spark, golden_dir):
    fractional_prices = [
        row[3] for row in collect_sorted_tuples(surcharge_fractional(spark, golden_dir))
    ]
    assert fractional_prices == [pytest.approx(312.666667), 59.5, None]


def test_surcharge_from_folders_quarantines_invalid_files_once(
    spark, tmp_path, output_dir
):
    spool_dirs = golden.write_spool(tmp_path / "spool")
    capacity_path = tmp_path / "capacity.csv"
    capacity_path.write_bytes(golden.CAPACITY_CSV.encode())
    for _ in range(2):
        prices_df = from_raw.surcharge_from_folders(
            spark, **spool_dirs, capacity_file=str(capacity_path), output_dir=output_dir
        )
    assert collect_sorted_tuples(prices_df) == golden.PRICES
    quarantined_rows = spark.read.parquet(f"{output_dir}/quarantine").collect()
    assert sorted(
        (Path(row.file_path).name, row.verdict) for row in quarantined_rows
    ) == ([("empty.json", "empty")] * 3 + [("twice.json", "malformed")] * 3)


@pytest.mark.parametrize("stopped", [0, 1, 2])
def test_pipeline_reruns_only_incomplete_stages(
    spark, golden_dir, output_dir, monkeypatch, stopped
):
    stages = ["archive_responses", "land_documents", "save_prices"]
    calls = []

    def wrap_stage(name, stage_fn):
        def wrapper(*args):
            stage_fn(*args)
            calls.append(name)
            if calls == stages[: stopped + 1]:
                raise InterruptedError

        return wrapper

    for name in stages:
        monkeypatch.setattr(from_raw, name, wrap_stage(name, getattr(from_raw, name)))
    with pytest.raises(InterruptedError):
        from_raw.responses_to_surcharge(spark, golden_dir, output_dir)
    prices_df = from_raw.responses_to_surcharge(spark, golden_dir, output_dir)

    assert collect_sorted_tuples(prices_df) == golden.PRICES
    assert calls == stages[: stopped + 1] + stages[stopped:]
    rejected_df = spark.read.parquet(f"{output_dir}/rejected").select(
        "response_id", "reason"
    )
    quarantined_df = spark.read.parquet(f"{output_dir}/landed/table=quarantine")
    assert collect_sorted_tuples(rejected_df) == [(99, "bad_status")]
    assert collect_sorted_tuples(quarantined_df.select("body_text", "verdict")) == [
        ("[]", "wrong_shape")
    ]


def test_pipeline_detects_changed_responses_and_seat_capacity(
    spark, tmp_path, output_dir
):
    def run_pipeline() -> list[tuple]:
        return collect_sorted_tuples(
            from_raw.responses_to_surcharge(spark, str(tmp_path), output_dir)
        )

    write_tables(tmp_path)
    assert run_pipeline() == []
    write_tables(tmp_path, **golden.build_golden_tables())
    assert run_pipeline() == golden.PRICES
    archived_paths = set(Path(output_dir, "archive").rglob("*"))
    write_table(tmp_path / "plane_types.parquet", "plane_types", plane_types(AT7=10))
    assert [row[4] for row in run_pipeline()] == [None, 5, None]
    assert set(Path(output_dir, "archive").rglob("*")) == archived_paths


def test_late_merge_is_idempotent(spark, awkward_dir, output_dir):
    first_result = collect_sorted_tuples(
        surcharge_late_merge(spark, awkward_dir, output_dir)
    )
    assert (
        collect_sorted_tuples(surcharge_late_merge(spark, awkward_dir, output_dir))
        == first_result
    )


def test_merge_with_new_lateness_threshold_replaces_previous_result(
    spark, sample_dir, output_dir
):
    expected_prices = collect_sorted_tuples(hourly_surcharge(spark, sample_dir))
    for late_hours in (12, 48, 1000, -1000):
        merged_rows = collect_sorted_tuples(
            surcharge_late_merge(spark, sample_dir, output_dir, late_hours)
        )
        assert [row[:5] for row in merged_rows] == expected_prices
    assert {row[5] for row in merged_rows} == {"inserted"}


def test_reload_deletes_prices_for_hours_no_longer_in_input(
    spark, sample_dir, golden_dir, output_dir
):
    surcharge_late_merge(spark, sample_dir, output_dir)
    merged_rows = collect_sorted_tuples(
        surcharge_late_merge(spark, golden_dir, output_dir)
    )
    assert [row[:5] for row in merged_rows] == golden.PRICES


def test_late_load_rewrites_only_affected_month_partitions(spark, tmp_path, output_dir):
    january_8am, march_8am, march_9am, march_10am = timestamps = [
        f"2024-{hour}:00:00"
        for hour in ("01-05T08", "03-01T08", "03-01T09", "03-01T10")
    ]
    late_landed_at = NOON + timedelta(days=1)
    data_dir = write_tables(
        tmp_path / "data",
        taxi_snapshots=[
            *[
                taxi(n, ts, [AT_AIRPORT])
                for n, ts in enumerate([january_8am, march_8am, march_10am])
            ],
            taxi(8, march_8am, [AT_AIRPORT], landed_at=late_landed_at),
            taxi(9, march_9am, [AT_AIRPORT], landed_at=late_landed_at),
        ],
        flight_batches=[
            make_flight_batch(
                1, *[make_flight("AA1", ts, plane_type="X") for ts in timestamps]
            )
        ],
        rain_snapshots=[
            *[rain(n, ts, S33=0) for n, ts in enumerate(timestamps)],
            rain(10, march_10am, landed_at=late_landed_at, S33=0),
        ],
        plane_types=plane_types(X=100),
    )
    feeds = Feeds.read(spark, data_dir)
    price_table = IncrementalPriceTable(OutputFolder(spark, output_dir))
    january_partition = Path(output_dir, "hourly_prices", "part=2024-01")
    price_table.merge("1", feeds.where("landed_at = slot_ts"))
    files_before = set(january_partition.iterdir())
    price_table.merge("2", feeds.where("landed_at > slot_ts"))

    assert set(january_partition.iterdir()) == files_before
    assert [row[4:] for row in collect_sorted_tuples(price_table.changes_by("2"))] == [
        (100, "unchanged", 100),
        (50, "updated", 100),
        (100, "inserted", None),
        (100, "unchanged", 100),
    ]


def test_seat_capacity_upsert_is_idempotent(spark, awkward_dir, output_dir):
    capacity_upsert_restatement(spark, awkward_dir, output_dir)
    merged_df = spark.read.parquet(f"{output_dir}/seat_list")
    updates_df = clean_capacity(read_table(spark, awkward_dir, "capacity_lines"))
    assert collect_sorted_tuples(
        merge_seat_lists(merged_df, updates_df)
    ) == collect_sorted_tuples(merged_df)
    assert collect_sorted_tuples(
        merged_df.where("seats is not null").select("iata_code", "seats")
    ) == [
        ("", 9),
        ("051", 70),
        ("320", 7),
        ("51", -3),
        ("77W", 396),
        ("NUL", 90),
    ]
