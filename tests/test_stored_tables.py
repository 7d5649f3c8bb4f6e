"""Tests that incrementally updated tables stay correct after interrupted or repeated loads."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbflow.definitions import load_sql
from kerbflow.plans.flights.register import LatestFlightStore, split_into_loads
from kerbflow.sinks import journal
from kerbflow.sinks.filesystem import Location
from kerbflow.sinks.output import OutputFolder
from kerbflow.sinks.tables import LoadPartitionedTable, MergedTable
from kerbflow.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql, collect_sorted_tuples

SCHEMA = "day string, amount bigint"


@pytest.fixture
def output(spark, output_dir):
    return OutputFolder(spark, output_dir)


@pytest.fixture
def table(spark, output):
    table = MergedTable(output, "amounts", SCHEMA, F.col("day"))
    table.upsert(spark.createDataFrame([("mon", 1), ("tue", 2)], SCHEMA), ["day"])
    return table


def _add_ten(table, load_id):
    table.revise(
        load_id,
        lambda partition: True,
        lambda df: df.withColumn("amount", df.amount + 10),
    )


def test_load_is_applied_exactly_once(table):
    for load_id in ("a", "a", "b", "a"):
        _add_ten(table, load_id)
    assert collect_sorted_tuples(table.read()) == [("mon", 21), ("tue", 22)]


@pytest.mark.parametrize("marker", ["ready", "done"])
def test_load_interrupted_before_marker_write_can_be_retried(
    table, monkeypatch, marker
):
    original_touch = Location.touch

    def fail_on_marker(location):
        if marker in Path(location.path).parts[-2:]:
            raise InterruptedError
        original_touch(location)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "touch", fail_on_marker)
        _add_ten(table, "a")
    _add_ten(table, "a")
    assert collect_sorted_tuples(table.read()) == [("mon", 11), ("tue", 12)]


def test_next_load_restores_partition_lost_during_publish(table, monkeypatch):
    def delete_partition_and_fail(self, df):
        shutil.rmtree(self.output.path_of("amounts/part=mon"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MergedTable, "overwrite_parts", delete_partition_and_fail)
        _add_ten(table, "a")
    _add_ten(table, "b")
    assert collect_sorted_tuples(table.read()) == [("mon", 21), ("tue", 22)]


def test_revision_can_empty_partition_and_cleans_up_staging_files(spark, table, output):
    table.revise(
        "a",
        lambda partition: partition == "mon",
        lambda df: df.withColumn("day", F.lit("wed")),
    )
    parquet_df = spark.read.parquet(output.path_of("amounts")).drop("part")
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(parquet_df)
        == [("tue", 2), ("wed", 1)]
    )
    assert not list(Path(output.path_of("loads")).rglob("*.parquet"))


def test_reload_overwrites_only_rows_with_same_load_id(spark, output):
    partitioned_table = LoadPartitionedTable(output, "ledger", SCHEMA, F.col("day"))
    loads = [
        ("01", [("mon", 1), ("tue", 2)]),
        ("02", [("mon", 5)]),
        ("02", [("mon", 6)]),
    ]
    for load_id, rows in loads:
        partitioned_table.record(load_id, spark.createDataFrame(rows, SCHEMA))
    assert collect_sorted_tuples(partitioned_table.read(["mon", "sun"])) == [
        ("mon", 1, "01"),
        ("mon", 6, "02"),
    ]


def test_reload_removes_its_rows_from_stale_partitions(spark, output):
    partitioned_table = LoadPartitionedTable(output, "ledger", SCHEMA, F.col("day"))
    partitioned_table.record(
        "01", spark.createDataFrame([("mon", 1), ("tue", 2)], SCHEMA)
    )
    assert partitioned_table.record(
        "01", spark.createDataFrame([("tue", 3)], SCHEMA)
    ) == {"mon", "tue"}
    assert collect_sorted_tuples(partitioned_table.read()) == [("tue", 3, "01")]


def test_journal_compacts_files_and_reads_by_hour(spark, output, monkeypatch):
    monkeypatch.setattr(journal, "WRITES_PER_TIER", 3)
    facts_journal = journal.Journal(
        output, "facts", "id bigint", F.nullifzero(F.col("id") % 3)
    )
    for row_id in range(9):
        assert facts_journal.append(spark.range(row_id, row_id + 1)) == {row_id % 3}
    assert collect_sorted_tuples(facts_journal.read({0, 2, -30})) == [
        (n,) for n in (0, 2, 3, 5, 6, 8)
    ]
    files = Path(output.path_of("facts")).rglob("part-*")
    assert sorted(
        filter(None, (pq.read_metadata(file).num_rows for file in files))
    ) == [2, 7]


def test_flight_merge_is_order_independent_and_idempotent(spark, awkward_dir, output):
    flight_store = LatestFlightStore(output)
    first_df, second_df, third_df = split_into_loads(
        read_table(spark, awkward_dir, "flight_batches"), 3
    )
    for load_df in (third_df, first_df, second_df, first_df):
        flight_store.merge(load_df)

    assert_same_rows(
        flight_store.flights(), run_sql(awkward_dir, load_sql("flight_status_upsert"))
    )
    null_key_sql = f"""
        SELECT DISTINCT batch_id, record_no FROM ({load_sql("flight_records")})
        WHERE code || departure_airport || published_arrival IS NULL"""
    quarantined_df = flight_store.quarantined().select("batch_id", "record_no")
    assert_same_rows(quarantined_df, run_sql(awkward_dir, null_key_sql))
