"""Tests for the collection jobs' stored outputs and rerun behavior."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.plans.collection.archive import archive_snapshots
from kerbflow.plans.collection.backfills import (
    SLOTS_PER_BLOCK,
    BackfillFailed,
    backfill_stop_and_resume,
    missing_slot_gaps,
    snapshot_calendar,
)
from kerbflow.plans.collection.landing import parse_json_documents, scan_capacity_file
from kerbflow.plans.collection.reassembly import reassemble_rolled_files
from kerbflow.plans.collection.schema_drift import infer_feed_schemas, outline
from kerbflow.plans.collection.spool import read_rolls, roll_spool_files
from kerbflow.sinks.output import OutputFolder
from kerbflow.sources.schemas import FEEDS
from tests import golden
from tests.builders import NOON, make_spool_file, write_tables
from tests.compare import (
    assert_same_rows,
    read_data_lines,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.settings import session_settings


def _make_run(run_id, feed, start, end) -> dict:
    return {"run_id": run_id, "feed": feed, "start_ts": start, "end_ts": end}


def _timestamp_at_minute(minute: int) -> datetime:
    return NOON + timedelta(minutes=minute)


def _make_responses(statuses: list[tuple[int, int | None]]) -> list[dict]:
    common_fields = {"run_id": 1, "feed": "taxi", "received_at": NOON}
    return [
        common_fields
        | {
            "response_id": n,
            "slot_ts": _timestamp_at_minute(slot),
            "http_status": status,
        }
        for n, (slot, status) in enumerate(statuses)
    ]


def test_archive_is_partitioned_and_idempotent(spark, awkward_dir, output_dir):
    first_run_rows = collect_sorted_tuples(
        archive_snapshots(spark, awkward_dir, output_dir)
    )
    assert (
        collect_sorted_tuples(archive_snapshots(spark, awkward_dir, output_dir))
        == first_run_rows
    )
    assert Path(output_dir, "archive", "feed=rain", "slot_date=2024-03-10").is_dir()
    reasons = {
        row.reason for row in spark.read.parquet(f"{output_dir}/rejected").collect()
    }
    assert reasons == {"unknown_feed", "timeout", "bad_status", "empty", "malformed"}


def test_landed_tables_match_schema_and_quarantine_preserves_raw_text(
    spark, awkward_dir, output_dir
):
    verdicts = collect_dicts(parse_json_documents(spark, awkward_dir, output_dir))
    for feed, feed_spec in FEEDS.items():
        landed_df = spark.read.parquet(f"{output_dir}/landed/table={feed}")
        expected_schema = StructType.fromDDL(
            f"{feed_spec.column} {feed_spec.array_type}"
        )
        assert landed_df.select(feed_spec.column).schema == expected_schema

    quarantine_df = spark.read.parquet(f"{output_dir}/landed/table=quarantine")
    rejected_paths = {row["file_path"] for row in verdicts if row["verdict"] != "ok"}
    files = run_sql(awkward_dir, "SELECT file_path, file_text FROM spool_files")
    assert_same_rows(
        quarantine_df.select("file_path", "file_text"),
        [row for row in files if row["file_path"] in rejected_paths],
    )


def test_scan_capacity_file_returns_cleaned_rows(spark, tmp_path):
    path = tmp_path / "capacity.csv"
    path.write_bytes(golden.CAPACITY_CSV.encode())
    assert collect_sorted_tuples(scan_capacity_file(spark, str(path))) == [
        ("320", 269, "padded"),
        ("388", 425, "NA"),
        ("74F", 368, "freighter"),
        ("77W", 267, "wide-body"),
        ("AT7", 68, "turboprop"),
    ]


def test_long_calendars_include_start_and_end_slots(spark, tmp_path):
    runs = [
        _make_run(
            1, "taxi", datetime(2023, 2, 21, 4, 50), datetime(2023, 3, 15, 23, 59)
        ),
        _make_run(
            2, "rain", datetime(2023, 2, 25, 8, 20), datetime(2023, 3, 4, 23, 59)
        ),
        _make_run(3, "flights", datetime(2023, 3, 23), datetime(2023, 3, 26, 23)),
    ]
    calendar_df = snapshot_calendar(spark, write_tables(tmp_path, collection_runs=runs))
    assert collect_sorted_tuples(calendar_df.groupBy("run_id").count()) == [
        (1, 32_830),
        (2, 2_204),
        (3, 16),
    ]


def test_gaps_span_blocks_in_run_too_long_to_materialize(spark, tmp_path):
    distant_slot = 5 * SLOTS_PER_BLOCK
    last_slot = 3_000_000_000
    data_dir = write_tables(
        tmp_path,
        collection_runs=[_make_run(1, "taxi", NOON, _timestamp_at_minute(last_slot))],
        feed_responses=_make_responses(
            [(0, 200), (1, None), (2 * SLOTS_PER_BLOCK, 503), (distant_slot, 200)]
        ),
    )
    assert collect_sorted_tuples(
        missing_slot_gaps(spark, data_dir).drop("run_id", "feed")
    ) == [
        (
            _timestamp_at_minute(1),
            _timestamp_at_minute(distant_slot - 1),
            distant_slot - 1,
            2,
        ),
        (
            _timestamp_at_minute(distant_slot + 1),
            _timestamp_at_minute(last_slot),
            last_slot - distant_slot,
            0,
        ),
    ]


def test_strict_mode_reports_failed_slot_and_saves_progress(
    spark, tmp_path, output_dir
):
    runs = [_make_run(1, "taxi", NOON, _timestamp_at_minute(3))]
    responses = _make_responses([(0, 200)])
    pending_dir = write_tables(
        tmp_path / "a", collection_runs=runs, feed_responses=responses
    )
    assert (
        backfill_stop_and_resume(spark, pending_dir, strict=True).first().state
        == "pending"
    )

    responses = _make_responses([(0, 200), (1, None), (1, 503), (2, 200)])
    failed_dir = write_tables(
        tmp_path / "b", collection_runs=runs, feed_responses=responses
    )
    with pytest.raises(
        BackfillFailed, match="run 1 .* 2024-03-01 12:01:00 with status 503"
    ):
        backfill_stop_and_resume(spark, failed_dir, output_dir, strict=True)
    progress_df = spark.read.parquet(f"{output_dir}/progress")
    assert collect_sorted_tuples(progress_df) == [
        (1, 4, 1, _timestamp_at_minute(1), "failed", 503)
    ]


def test_rolls_respect_size_threshold_and_round_trip_all_files(
    spark, awkward_dir, output_dir
):
    threshold_bytes = 20_000
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        index = collect_dicts(
            roll_spool_files(spark, awkward_dir, output_dir, threshold_bytes)
        )
    roll_by_path = {row["file_path"]: row["roll_no"] for row in index}
    files = run_sql(
        awkward_dir,
        "SELECT file_path, file_text, feed FROM spool_files ORDER BY landed_at, file_path",
    )
    for feed in {file["feed"] for file in files}:
        roll_no, roll_bytes, total_bytes = 1, 0, 0
        for file in (file for file in files if file["feed"] == feed):
            if roll_by_path[file["file_path"]] == roll_no + 1 and total_bytes:
                roll_no, roll_bytes = roll_no + 1, 0
            assert (
                roll_by_path[file["file_path"]] == roll_no
                and roll_bytes < threshold_bytes
            )
            file_bytes = len(file["file_text"].encode())
            roll_bytes = roll_bytes + file_bytes
            total_bytes = total_bytes + file_bytes
        assert roll_no <= 1 + total_bytes // threshold_bytes

    expected = [file | {"roll_no": roll_by_path[file["file_path"]]} for file in files]
    assert_same_rows(read_rolls(OutputFolder(spark, output_dir)), expected)
    part_files = list(Path(output_dir, "rolls").rglob("part-*"))
    assert len(part_files) == len({(row["feed"], row["roll_no"]) for row in index})


def test_reassembles_documents_split_across_rolled_files(spark, tmp_path, output_dir):
    documents = golden.serialize_feed_documents("taxi")
    # The first document is deliberately truncated and then resent.
    lines = documents[0].split("\n")[:3] + "\n".join(documents).split("\n")
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    rolled_files = [
        {"agent_id": 1, "roll_no": roll_no, "feed": "taxi", "file_text": text}
        for roll_no, text in enumerate(texts, 990)
    ]
    reassemble_rolled_files(
        spark, write_tables(tmp_path / "data", rolled_files=rolled_files), output_dir
    )

    reassembled = read_data_lines(f"{output_dir}/documents/feed=taxi")
    assert sorted(reassembled) == sorted(text.replace("\n", "") for text in documents)
    assert collect_sorted_tuples(spark.read.parquet(f"{output_dir}/fragments")) == [
        (1, 990, n, "taxi", line) for n, line in enumerate(lines[:3], 1)
    ]


def test_reassembly_assigns_every_line_to_document_or_fragment(
    spark, awkward_dir, output_dir
):
    index = collect_dicts(reassemble_rolled_files(spark, awkward_dir, output_dir))
    texts = [row["file_text"] for row in run_sql(awkward_dir, "FROM rolled_files")]
    line_count = sum(len(text.removesuffix("\n").split("\n")) for text in texts if text)
    fragment_count = spark.read.parquet(f"{output_dir}/fragments").count()
    assert fragment_count + sum(row["line_count"] for row in index) == line_count


def test_splits_file_with_many_documents_in_linear_time(spark, tmp_path):
    rolled_files = [
        {"agent_id": 1, "roll_no": 1, "feed": "rain", "file_text": "{\n}\n" * 130_000}
    ]
    index_df = reassemble_rolled_files(
        spark, write_tables(tmp_path, rolled_files=rolled_files)
    )
    assert index_df.count() == 130_000


def test_inferred_paths_and_types(spark, tmp_path):
    documents = [
        {
            "whole": 1,
            "mixed": 1,
            "drift": 1,
            "flag": True,
            "none": None,
            "deep": [[{"a.b": 1}]],
        },
        {
            "whole": 10**30,
            "mixed": 2.0,
            "drift": True,
            "flag": None,
            "Whole": "1",
            "empty": [{}],
        },
    ]
    texts = [*map(json.dumps, documents), '{"power": 1e2, "twice": 1, "twice": "x"}']
    # These are deliberately not single JSON objects.
    texts += ['{"a": NaN}', '{"a": 1}{"a": 1}', '[{"a": 1}]', "", "[" * 100_000]
    files = [make_spool_file(f"{n}.json", text) for n, text in enumerate(texts)]
    files += [
        make_spool_file("x.JSON", '{"a": 1}'),
        make_spool_file("r.json", '{"whole": [1, 2]}', "rain"),
    ]
    assert collect_sorted_tuples(
        infer_feed_schemas(spark, write_tables(tmp_path, spool_files=files))
    ) == [
        ("rain", "whole[]", 1, "bigint"),
        ("taxi", "Whole", 1, "string"),
        ("taxi", "deep[][].a.b", 1, "bigint"),
        ("taxi", "drift", 2, "string"),
        ("taxi", "flag", 2, "boolean"),
        ("taxi", "mixed", 2, "double"),
        ("taxi", "none", 1, "string"),
        ("taxi", "power", 1, "double"),
        ("taxi", "twice", 1, "string"),
        ("taxi", "whole", 2, "bigint"),
    ]


def test_schema_inference_handles_deep_nesting_and_long_numbers(spark, tmp_path):
    text = f'{{"deep": {"[" * 30_000}1{"]" * 30_000}, "long": {"9" * 9000}, "s": "{"é" * 90_000}"}}'
    data_dir = write_tables(tmp_path, spool_files=[make_spool_file("a.json", text)])
    assert collect_sorted_tuples(
        infer_feed_schemas(spark, data_dir).select("path", "inferred_type")
    ) == [
        ("deep" + "[]" * 30_000, "bigint"),
        ("long", "bigint"),
        ("s", "string"),
    ]


def test_outline_collapses_values_and_duplicates_but_preserves_syntax_errors(spark):
    def is_valid_json(text: str) -> bool:
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    points_json = json.dumps(
        {"[1, 1]": [[103.8 + n / 1e6, 1.3] for n in range(50_000)]}, indent=2
    )
    valid_json = r'{"a\"1" : [0, 0, -1.5e3, "x\u00e9", "", true], "b": [{"c": 10}, {"c": 2}, [], []]}'
    # Each generated variant is deliberately corrupted at one position.
    rng = random.Random(1)
    texts = [points_json, valid_json]
    for pos in rng.choices(range(len(valid_json)), k=3000):
        texts.append(
            valid_json[:pos]
            + rng.choice([*'"\\,:[]{}0.-e \t', ""])
            + valid_json[pos + pos % 2 :]
        )
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
    outlines = [row[0] for row in texts_df.select(outline(F.col("text"))).collect()]
    assert outlines[:2] == [
        '{"[1, 1]":[[0.5]]}',
        r'{"a\"1":[0,0.5,"",true],"b":[{"c":0},[]]}',
    ]
    assert [
        text
        for text, outlined in zip(texts, outlines)
        if is_valid_json(text) != is_valid_json(outlined)
    ] == []


def test_inferred_file_counts_match_reference_sql(spark, data_dir):
    reference_sql = r"""
        SELECT feed, replace(regexp_replace(fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS path,
          count(DISTINCT file_path) AS files
        FROM (SELECT *, try_cast(file_text AS JSON) AS document FROM spool_files),
          json_tree(document)
        WHERE ends_with(file_path, '.json') AND json_type(document) = 'OBJECT'
          AND type NOT IN ('OBJECT', 'ARRAY')
        GROUP BY ALL"""
    inferred_df = infer_feed_schemas(spark, data_dir).drop("inferred_type")
    assert_same_rows(inferred_df, run_sql(data_dir, reference_sql))
