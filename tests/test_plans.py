"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from kerbflow.catalog import get_table_jobs
from kerbflow.definitions import load_sql
from kerbflow.operators.parcels import with_chunk_ids
from kerbflow.plans.pricing.surcharge import compute_hourly_prices
from kerbflow.sinks.output import OutputFolder
from kerbflow.sources.tables import Feeds, read_table
from tests.compare import assert_same_rows, get_physical_plan, run_sql
from tests.settings import session_settings

JOBS = get_table_jobs()
JOBS_WITH_JOINS = [
    "capacity_upsert_restatement",
    "dashboard_feed",
    "driver_route_audit",
    "local_rain_supply",
    "missing_slot_gaps",
    "route_report",
    "supply_demand_lag_correlation",
    "taxi_density_grid",
    "taxis_at_arrival",
    "unknown_aircraft_types",
    "zone_hourly_supply",
]


def _extract_read_schemas(plan: str) -> str:
    return " ".join(re.findall(r"ReadSchema: (.*)", plan))


def test_hourly_prices_reads_only_required_columns(spark, sample_dir):
    plan = get_physical_plan(compute_hourly_prices(Feeds.read(spark, sample_dir)))
    assert "scheduledEquipmentIataCode" in _extract_read_schemas(plan)
    for unused_column in (
        "taxi_count",
        "carrierFsCode",
        "flightDurations",
        "landed_at",
        "type_name",
    ):
        assert unused_column not in _extract_read_schemas(plan)
    assert "BroadcastHashJoin LeftOuter" in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name", ["stale_snapshot_runs", "approx_landing_lag", "taxi_count_series"]
)
def test_time_based_jobs_prune_coordinates(spark, sample_dir, name):
    assert "coordinates" not in _extract_read_schemas(
        get_physical_plan(JOBS[name](spark, sample_dir))
    )


@pytest.mark.parametrize("name", ["landed_flights", "route_report", "total_deliveries"])
def test_row_level_jobs_do_not_shuffle(spark, sample_dir, name):
    assert "Exchange" not in get_physical_plan(JOBS[name](spark, sample_dir))


def test_points_are_repartitioned_above_input_split_count_before_sort(
    spark, sample_dir
):
    def check_plan_and_count_partitions(max_partition_bytes: str) -> int:
        with session_settings(
            spark, {"spark.sql.files.maxPartitionBytes": max_partition_bytes}
        ):
            num_splits = read_table(
                spark, sample_dir, "taxi_snapshots"
            ).rdd.getNumPartitions()
            plan = get_physical_plan(JOBS["parked_taxis"](spark, sample_dir))
        operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
        assert not re.search(
            "Aggregate|Sort", " ".join(operators[: operators.index("Exchange")])
        )
        assert operators[: operators.index("Window")].count("Exchange") == 1
        num_partitions = int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1])
        assert num_partitions > num_splits
        return num_partitions

    assert check_plan_and_count_partitions("64k") > check_plan_and_count_partitions(
        "64m"
    )


@pytest.mark.parametrize("name", ["route_report", "stop_visits", "driver_route_audit"])
def test_route_jobs_trigger_no_actions_during_planning(spark, sample_dir, name):
    spark.sparkContext.setJobGroup(name, "planning")
    JOBS[name](spark, sample_dir)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup(name) == []


def test_arrival_terminals_prunes_unused_flight_fields(spark, sample_dir):
    read_schemas = _extract_read_schemas(
        get_physical_plan(JOBS["arrival_terminals"](spark, sample_dir))
    )
    assert "arrivalTerminal" in read_schemas and "operationalTimes" not in read_schemas


@pytest.mark.parametrize("name", ["hourly_flight_counts", "hourly_flight_previews"])
def test_hourly_flight_jobs_use_window_group_limit(spark, sample_dir, name):
    assert "WindowGroupLimit" in get_physical_plan(JOBS[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "archive_snapshots",
        "parse_json_documents",
        "reassemble_rolled_files",
        "responses_to_surcharge",
        "surcharge_from_files",
    ],
)
def test_raw_text_is_never_cached_and_bodies_are_shuffled_at_most_once(
    spark, sample_dir, monkeypatch, name
):
    original_write_table = OutputFolder.write_table

    def check_shuffles_and_write(output, table, df, *args):
        exchanges = re.findall(r"\) Exchange\nInput .*body_text", get_physical_plan(df))
        assert len(exchanges) <= (table != "landed")
        original_write_table(output, table, df, *args)

    monkeypatch.setattr(
        type(spark.range(0)), "persist", lambda *_: pytest.fail("cached")
    )
    monkeypatch.setattr(OutputFolder, "write_table", check_shuffles_and_write)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not JOBS[name](spark, sample_dir).isEmpty()


def test_chunk_ids_are_assigned_without_sending_file_text_to_python(spark, sample_dir):
    files_df = read_table(spark, sample_dir, "spool_files")
    plan = get_physical_plan(
        with_chunk_ids(files_df, "roll", F.octet_length("file_text"), 1000)
    )
    assert re.search(r"numbers\(coalesce\(cast\(octet_length", plan)
    assert not re.search("MapInArrow|Exchange", plan)


def test_filters_on_stored_points_are_pushed_down(spark, golden_dir):
    points_df = JOBS["explode_taxi_points"](spark, golden_dir)
    plan = get_physical_plan(
        points_df.where("slot_date = DATE '2024-03-01' AND longitude > 103.9")
    )
    assert re.search(r"PartitionFilters: .*slot_date", plan)
    assert re.search(r"PushedFilters: .*GreaterThan\(longitude", plan)


@pytest.mark.parametrize("name", JOBS_WITH_JOINS)
def test_jobs_use_equi_joins_with_auto_broadcast_disabled(spark, awkward_dir, name):
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.ansi.enabled": "false",
    }
    with session_settings(spark, conf_overrides):
        result_df = JOBS[name](spark, awkward_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|Python", get_physical_plan(result_df)
        )
        assert_same_rows(result_df, run_sql(awkward_dir, load_sql(name)))
