"""Tests that streaming jobs match batch results regardless of input order or restarts."""

import json
import os
import shutil
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kerbflow.catalog import get_table_jobs
from kerbflow.definitions import load_sql
from kerbflow.sinks.filesystem import Location
from kerbflow.sinks.journal import Journal
from kerbflow.sinks.output import OutputFolder
from kerbflow.streaming.counts import stream_taxi_counts
from kerbflow.streaming.deduplication import start_deduplicating, stream_dedup_snapshots
from kerbflow.streaming.fleet_silence import stream_fleet_silence
from kerbflow.streaming.ingestion import (
    stream_all_feeds,
    stream_spool_folders,
    land_feeds_throttled,
)
from kerbflow.streaming.rain_episodes import stream_rain_episodes
from kerbflow.streaming.runtime import Pace, await_all, stream_table
from kerbflow.streaming.supply import start_sliding_supply, window_table
from kerbflow.streaming.wet_landings import stream_arrival_rain
from tests import golden
from tests.builders import (
    AT_AIRPORT,
    NOON,
    make_flight_batch,
    make_flight,
    rain,
    make_spool_file,
    taxi,
    write_table,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql, collect_sorted_tuples

STREAMING_JOBS = {
    name: job
    for name, job in get_table_jobs().items()
    if ".streaming." in job.__module__
}
STREAMED_TABLES = ("taxi_snapshots", "flight_batches", "rain_snapshots", "spool_files")
MIDNIGHT = NOON + timedelta(hours=12)


@pytest.fixture
def inbox(spark, tmp_path) -> Path:
    """Create an input directory with an empty subdirectory for each streamed table."""
    for table in STREAMED_TABLES:
        (tmp_path / "data" / f"{table}.parquet").mkdir(parents=True)
    return tmp_path / "data"


@pytest.fixture
def journal_reads(monkeypatch) -> list[int]:
    """Record the number of input files for each call to `Journal.read`."""
    file_counts, original_read = [], Journal.read

    def read_and_count_files(journal, hours):
        df = original_read(journal, hours)
        file_counts.append(len(df.inputFiles()))
        return df

    monkeypatch.setattr(Journal, "read", read_and_count_files)
    return file_counts


def _get_next_file_path(input_dir: Path, table: str) -> Path:
    table_dir = input_dir / f"{table}.parquet"
    return table_dir / f"{len(list(table_dir.iterdir()))}.parquet"


def _write_input_batch(input_dir: Path, table: str, *rows: dict) -> None:
    write_table(_get_next_file_path(input_dir, table), table, list(rows))


def _timestamp_at_minute(minute: int):
    return MIDNIGHT + timedelta(minutes=minute)


def _delete_last_commits(output_dir: str) -> None:
    """Delete each query's last commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(output_dir, "progress").rglob("commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


def test_single_file_is_ingested_exactly_once_in_bounded_batches(
    spark, sample_dir, output_dir
):
    for _ in range(2):
        ingested_df = stream_all_feeds(spark, sample_dir, output_dir, Pace(batches=5))
    assert_same_rows(ingested_df, run_sql(sample_dir, load_sql("stream_all_feeds")))
    for feed in ("taxi", "rain", "flights"):
        assert (
            len(
                list(Path(output_dir, f"progress/landing/{feed}/commits").glob("[0-9]"))
            )
            == 5
        )


def test_batches_respect_max_bytes_except_for_single_oversized_file(
    spark, tmp_path, output_dir
):
    files = [
        make_spool_file(f"{size}.json", "é" * size)
        for size in (*range(0, 300, 20), 2000)
    ]
    data_dir = write_tables(tmp_path, spool_files=files)
    assert land_feeds_throttled(
        spark, data_dir, output_dir, max_bytes=1500
    ).count() == len(files)
    for metadata_log in Path(output_dir, "landing/taxi/_spark_metadata").glob("[0-9]"):
        paths = [
            json.loads(line)["path"]
            for line in metadata_log.read_text().splitlines()[1:]
        ]
        sizes = [
            len(row.file_text.encode()) for row in spark.read.parquet(*paths).collect()
        ]
        assert sum(sizes) <= 1500 or sizes == [4000]


@pytest.mark.parametrize(
    "pace, batches", [(Pace(max_files=2), 3), (Pace(max_bytes=1), 5)]
)
def test_directory_is_ingested_in_bounded_batches(
    spark, inbox, output_dir, pace, batches
):
    for snapshot_id in range(5):
        _write_input_batch(inbox, "taxi_snapshots", taxi(snapshot_id, "t", []))
    assert stream_taxi_counts(spark, str(inbox), output_dir, pace).count() == 5
    assert (
        len(list(Path(output_dir, "progress/live_taxi_counts/commits").glob("[0-9]")))
        == batches
    )


@pytest.mark.parametrize("job", [stream_all_feeds, stream_taxi_counts])
def test_processing_time_trigger_rejects_single_file_source(spark, golden_dir, job):
    with pytest.raises(ValueError, match="single file"):
        job(spark, golden_dir, pace=Pace(every="1 second"))


@pytest.mark.parametrize(
    "name, table, rewritten",
    [
        ("stream_fleet_silence", "fleet_silences", {"2024-03-04"}),
        ("stream_flight_status_changes", "status_paths", {"2024-03-03"}),
        ("stream_rain_episodes", "rain_episodes", {"2024-03-03"}),
        ("stream_arrival_rain", "wet_landings", {"2024-03-03"}),
    ],
)
def test_late_row_rewrites_only_affected_partitions(
    spark, inbox, output_dir, name, table, rewritten
):
    def ingest_and_list_files(*minutes: int) -> set[Path]:
        timestamps = [_timestamp_at_minute(minute) for minute in minutes]
        landings = [
            make_flight("AA1", ts.isoformat(), status="L", gate_arrival=ts.isoformat())
            for ts in timestamps
        ]
        _write_input_batch(
            inbox,
            "taxi_snapshots",
            *(taxi(1, "t", [], slot_ts=ts) for ts in timestamps),
        )
        _write_input_batch(
            inbox,
            "rain_snapshots",
            *(rain(1, ts.isoformat(), S33=1) for ts in timestamps),
        )
        _write_input_batch(inbox, "flight_batches", make_flight_batch(1, *landings))
        STREAMING_JOBS[name](spark, str(inbox), output_dir)
        return set(Path(output_dir, table).rglob("part-*"))

    files_before = ingest_and_list_files(*range(600, 6 * 1440, 1440))
    changed_files = files_before ^ ingest_and_list_files(1440 + 605)
    assert {
        file.parent.name.removeprefix("part=") for file in changed_files
    } == rewritten


def test_rows_appended_to_single_file_are_ingested_once_including_duplicates(
    spark, tmp_path
):
    output_dir = str(tmp_path / "output")
    for timestamps in ("a", "aab"):
        data_dir = write_tables(
            tmp_path, taxi_snapshots=[taxi(1, ts, []) for ts in timestamps]
        )
        counts_df = stream_taxi_counts(spark, data_dir, output_dir)
        assert collect_sorted_tuples(counts_df) == [(ts, None) for ts in timestamps]


def test_spool_stream_ingests_file_with_old_mtime_after_restart(
    spark, tmp_path, output_dir
):
    spool_dirs = golden.write_spool(tmp_path / "spool")
    count_before = stream_spool_folders(
        spark, **spool_dirs, output_dir=output_dir
    ).count()
    late_file = Path(spool_dirs["rain_dir"], "straggler")
    late_file.write_text("é")
    os.utime(late_file, (1e9, 1e9))
    ingested_df = stream_spool_folders(spark, **spool_dirs, output_dir=output_dir)
    assert (count_before, ingested_df.count()) == (26, 27)
    assert ingested_df.where("file_path like '%straggler'").first().text_bytes == 2


def test_appended_files_respect_rows_per_file_limit(spark, awkward_dir, output_dir):
    stream_taxi_counts(spark, awkward_dir, output_dir, rows_per_file=50)
    files = Path(output_dir, "live_taxi_counts").glob("part-*")
    assert max(pq.read_metadata(file).num_rows for file in files) == 50


def test_incomplete_snapshots_are_quarantined(spark, inbox, output_dir):
    _write_input_batch(
        inbox, "taxi_snapshots", taxi(1, None, []), taxi(2, "t", None), taxi(3, "t", [])
    )
    assert collect_sorted_tuples(
        stream_dedup_snapshots(spark, str(inbox), output_dir)
    ) == [(1, "t", 0, 0)]
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantined_snapshots")
    reasons_df = quarantined_df.select("snapshot_id", "reason")
    assert collect_sorted_tuples(reasons_df) == [
        (1, "no_timestamp"),
        (2, "no_coordinates"),
    ]


def test_deduplication_reads_snapshots_once_without_rereading_digests(
    spark, inbox, output_dir, journal_reads
):
    _write_input_batch(
        inbox, "taxi_snapshots", taxi(1, None, []), taxi(2, "t", []), taxi(3, "t", [])
    )
    output = OutputFolder(spark, output_dir)
    snapshots_df = stream_table(str(inbox), "taxi_snapshots", output, Pace())
    queries = start_deduplicating(snapshots_df, output)
    await_all(*queries)
    assert (
        sum(
            progress.numInputRows
            for query in queries
            for progress in query.recentProgress
        )
        == 3
    )
    assert journal_reads == [0]


def test_each_incomplete_duplicate_is_quarantined_across_restarts(
    spark, inbox, output_dir, monkeypatch
):
    def run_stream():
        return collect_sorted_tuples(
            stream_dedup_snapshots(spark, str(inbox), output_dir)
        )

    def fail_on_marker(location, original_touch=Location.touch):
        if location.path.endswith("_saved"):
            raise InterruptedError
        original_touch(location)

    empty_snapshot = taxi(2, "t", []) | {"features": None}
    rows = [taxi(1, "t", None), empty_snapshot, taxi(3, "t", [None, AT_AIRPORT])] * 2
    _write_input_batch(inbox, "taxi_snapshots", *rows)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Location, "touch", fail_on_marker)
        run_stream()
    run_stream()
    _delete_last_commits(output_dir)
    _write_input_batch(inbox, "taxi_snapshots", *rows)
    assert run_stream() == [(1, "t", 2, 1)]
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantined_snapshots")
    assert quarantined_df.columns == [*empty_snapshot, "reason"]
    reason_counts = Counter(
        collect_sorted_tuples(quarantined_df.select("snapshot_id", "reason"))
    )
    assert reason_counts == {(1, "no_coordinates"): 4, (2, "no_timestamp"): 4}


def test_fleet_silence_alert_is_raised_closed_and_retracted(spark, inbox, output_dir):
    def ingest_and_get_alerts(*slots):
        rows = [
            taxi(0, "t", [], fleet_id=fleet_id, slot_ts=_timestamp_at_minute(minute))
            for fleet_id, minute in slots
        ]
        _write_input_batch(inbox, "taxi_snapshots", *rows)
        return collect_sorted_tuples(
            stream_fleet_silence(spark, str(inbox), output_dir)
        )

    assert ingest_and_get_alerts((1, -12), (2, -2)) == []
    assert ingest_and_get_alerts((2, 3)) == [(1, _timestamp_at_minute(-12), None, 900)]
    assert ingest_and_get_alerts((1, 8)) == [
        (1, _timestamp_at_minute(-12), _timestamp_at_minute(8), 1200)
    ]
    assert ingest_and_get_alerts((1, -2)) == []


def test_late_reading_merges_episodes_across_midnight(spark, inbox, output_dir):
    def ingest_and_get_episodes(*readings):
        rows = [
            rain(0, _timestamp_at_minute(minute).isoformat(), S01=rain_mm)
            for minute, rain_mm in readings
        ]
        _write_input_batch(inbox, "rain_snapshots", *rows)
        return [
            row[1:]
            for row in collect_sorted_tuples(
                stream_rain_episodes(spark, str(inbox), output_dir)
            )
        ]

    old_episode = (_timestamp_at_minute(-5000), _timestamp_at_minute(-5000), 1, 9.0)
    assert len(ingest_and_get_episodes((-5000, 9), (-10, 1), (20, 2))) == 3
    assert ingest_and_get_episodes((5, 1)) == [
        old_episode,
        (_timestamp_at_minute(-10), _timestamp_at_minute(20), 3, 2.0),
    ]
    assert ingest_and_get_episodes((-10, 4)) == [
        old_episode,
        (_timestamp_at_minute(-10), _timestamp_at_minute(20), 3, 4.0),
    ]


def test_rain_batch_reads_only_journal_files_from_earlier_batches(
    spark, inbox, output_dir, journal_reads
):
    for minute in (0, 5):
        _write_input_batch(
            inbox,
            "rain_snapshots",
            rain(0, _timestamp_at_minute(minute).isoformat(), S01=1),
        )
    episodes_df = stream_rain_episodes(spark, str(inbox), output_dir, Pace(max_files=1))
    assert collect_sorted_tuples(episodes_df) == [
        ("S01", _timestamp_at_minute(0), _timestamp_at_minute(5), 2, 1.0)
    ]
    assert journal_reads == [0, 1]


def test_readings_are_validated_and_deduplicated_across_restarts(
    spark, inbox, output_dir, monkeypatch
):
    def fail_append(*_):
        raise InterruptedError

    ts = _timestamp_at_minute(0).isoformat()
    dirty_snapshot = rain(
        1, ts, S01=1, S02=None, S03=float("nan"), S04=float("inf"), S05=-1
    )
    dirty_snapshot["rain_items"][0]["readings"] += [
        None,
        {"station_id": None, "value": 1},
    ]
    _write_input_batch(
        inbox,
        "rain_snapshots",
        dirty_snapshot,
        dirty_snapshot,
        rain(2, None, S01=9),
        dirty_snapshot | {"rain_items": None},
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Journal, "append", fail_append)
        stream_rain_episodes(spark, str(inbox), output_dir)
    for rain_mm in (3, 2):
        _write_input_batch(inbox, "rain_snapshots", rain(1, ts, S01=rain_mm))
        episodes_df = stream_rain_episodes(spark, str(inbox), output_dir)
        assert collect_sorted_tuples(episodes_df) == [
            ("S01", _timestamp_at_minute(0), _timestamp_at_minute(0), 1, 3.0)
        ]


def test_multi_day_episodes_handle_out_of_order_input(spark, inbox, output_dir):
    episode_ranges = {
        "stuck": (0, 9 * 1440),
        "overnight": (1440, 4305),
        "shower": (5745, 5775),
    }
    for day in (3, 8, 1, 2, 6, 7, 0, 5, 9, 4):
        readings = [
            rain(0, _timestamp_at_minute(minute).isoformat(), **{station: 1})
            for station, (start, end) in episode_ranges.items()
            for minute in range(start, end + 1, 15)
            if minute // 1440 == day
        ]
        _write_input_batch(inbox, "rain_snapshots", *readings)
    stream_rain_episodes(spark, str(inbox), output_dir, Pace(max_files=1))
    short_episode_files = set(
        Path(output_dir, "rain_episodes").glob("part=2024-03-06/*")
    )

    late_readings = rain(0, "1970-01-01T00:00:00", reset=1), rain(
        0, _timestamp_at_minute(0).isoformat(), stuck=7
    )
    _write_input_batch(inbox, "rain_snapshots", *late_readings)
    episodes_df = stream_rain_episodes(spark, str(inbox), output_dir).where(
        "station_id != 'reset'"
    )
    assert collect_sorted_tuples(episodes_df) == [
        (
            station,
            _timestamp_at_minute(start),
            _timestamp_at_minute(end),
            (end - start) // 15 + 1,
            7 if station == "stuck" else 1,
        )
        for station, (start, end) in sorted(episode_ranges.items())
    ]
    assert short_episode_files and all(file.exists() for file in short_episode_files)


def test_late_rain_reading_joins_previously_ingested_landing(spark, inbox, output_dir):
    landing = make_flight(
        "AA1", None, status="L", runway_arrival=_timestamp_at_minute(10).isoformat()
    )
    _write_input_batch(inbox, "flight_batches", make_flight_batch(1, landing))
    assert stream_arrival_rain(spark, str(inbox), output_dir).isEmpty()
    window_start = _timestamp_at_minute(-20)
    before_window = _timestamp_at_minute(-20) - timedelta(seconds=1)
    readings = rain(1, window_start.isoformat(), S33=1), rain(
        2, before_window.isoformat(), S79=1
    )
    _write_input_batch(inbox, "rain_snapshots", *readings)
    matched_df = stream_arrival_rain(spark, str(inbox), output_dir)
    assert collect_sorted_tuples(matched_df) == [
        ("AA", "1", _timestamp_at_minute(10), 1, window_start)
    ]


def test_processing_time_trigger_keeps_ingesting_new_files(spark, inbox, output_dir):
    output = OutputFolder(spark, output_dir)
    stream_options = Pace(every="100 milliseconds")
    snapshots_df = stream_table(str(inbox), "taxi_snapshots", output, stream_options)
    query = start_sliding_supply(snapshots_df, output, stream_options)
    try:
        for expected_count in (1, 2):
            staged_file = inbox / "finished.parquet"
            write_table(
                staged_file, "taxi_snapshots", [taxi(1, NOON.isoformat(), [AT_AIRPORT])]
            )
            staged_file.rename(_get_next_file_path(inbox, "taxi_snapshots"))
            query.processAllAvailable()
            assert [row.nb_taxi for row in window_table(output).read().collect()] == [
                expected_count
            ] * 3
    finally:
        query.stop()
