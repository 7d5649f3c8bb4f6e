"""Tests that jobs ingest every file in real spool folders, regardless of file name or size."""

import time
import tracemalloc
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import fs

from kerbflow.plans.dashboard.serving import serve_dashboard, serve_frames, serve_row
from kerbflow.plans.taxis.extracts import taxi_count_series_from_folder
from kerbflow.sinks.output import OutputFolder
from kerbflow.sources.files import _list_entries, _iter_entry_pages, read_whole_files
from kerbflow.streaming.dashboard import folders_to_dashboard
from kerbflow.streaming.ingestion import list_landed_files, stream_spool_folders
from kerbflow.streaming.runtime import Pace
from tests import golden
from tests.compare import collect_sorted_tuples


def test_every_file_is_read_once(spark, tmp_path):
    folder = tmp_path / "spöol 100%"
    names = [
        "a.json",
        "_b.json",
        ".c.json",
        "_d/.e/x=1/f.json",
        "[g]* ?#%20é.json",
        "h.gz",
    ]
    contents = {name: f"{name}\r\n" for name in names} | {"empty.json": ""}
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    (folder / "hollow.json").mkdir()
    for suffix in ("", ".json"):
        assert collect_sorted_tuples(
            read_whole_files(spark, {"taxi": str(folder)}, suffix)
        ) == sorted(
            (f"file:{folder}/{name}", "taxi", text)
            for name, text in contents.items()
            if name.endswith(suffix)
        )


def test_listing_memory_does_not_scale_with_file_count(tmp_path):
    root_entry = {
        "feed": ["taxi"],
        "root": [tmp_path.as_uri()],
        "place": [""],
        "file_path": [""],
    }

    def measure_peak_bytes(n_files: int) -> int:
        names = [f"/{number:06}.json" for number in range(n_files)]
        for name in names:
            Path(f"{tmp_path}{name}").touch()
        root_batches = [pa.record_batch(root_entry)]
        tracemalloc.start()
        try:
            listing = pa.Table.from_batches(_list_entries(root_batches))
            peak = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
        assert sorted(listing["place"].to_pylist()) == names
        return peak

    assert 1.5 * measure_peak_bytes(10_000) > measure_peak_bytes(40_000)


def test_local_and_other_filesystems_list_same_files(tmp_path):
    names = [f"{number:04}.json" for number in range(5000)]
    for name in names:
        (tmp_path / name).touch()
    (tmp_path / "link").symlink_to(names[0])
    (tmp_path / "dangling").symlink_to("nowhere")
    local = fs.LocalFileSystem()
    for filesystem, path in (
        (local, str(tmp_path)),
        (fs.SubTreeFileSystem(str(tmp_path), local), ""),
    ):
        entries = [
            entry for page in _iter_entry_pages(filesystem, path) for entry in page
        ]
        assert sorted(entry.base_name for entry in entries if entry.is_file) == [
            *names,
            "link",
        ]


def test_missing_folder_raises_error(spark, tmp_path):
    with pytest.raises(Exception, match="mistyped"):
        read_whole_files(spark, {"taxi": str(tmp_path / "mistyped")})


def test_extract_quarantines_invalid_files(spark, tmp_path, output_dir):
    taxi_count_series_from_folder(
        spark, golden.write_spool(tmp_path)["taxi_dir"], output_dir
    )
    quarantine = spark.read.parquet(f"{output_dir}/landed/table=quarantine")
    assert collect_sorted_tuples(quarantine.select("verdict")) == [
        ("empty",),
        ("malformed",),
    ]


def test_spool_to_dashboard_end_to_end_across_restart(spark, tmp_path, output_dir):
    folders = golden.write_spool(tmp_path / "spool")
    capacity = tmp_path / "capacity.csv"
    capacity.write_bytes(golden.CAPACITY_CSV.encode())

    def run_pipeline() -> list[tuple]:
        options = {
            "capacity_file": str(capacity),
            "output_dir": output_dir,
            "roll_bytes": 1000,
        }
        return collect_sorted_tuples(folders_to_dashboard(spark, **folders, **options))

    assert run_pipeline() == [
        (1, "2024-03-01T08", 3, 536, "AA1|BB2|EE5", 5, 356, 0, 3, "AA1,BB2,EE5", 5, 0),
        (2, "2024-03-01T09", 2, 68, "CC3", 3, 34, 0, 1, "CC3", 3, 1),
        (3, "2024-03-01T10", 1, None, "DD4", 0, None, 0, 1, "DD4", 0, 4),
    ]
    two_taxis_at_nine = golden.serialize_feed_documents("taxi")[2]
    late_files = {
        "_b.json": two_taxis_at_nine,
        ".c.json": two_taxis_at_nine,
        "_.json": "",
    }
    for name, text in late_files.items():
        Path(folders["taxi_dir"], name).write_text(text)
    dashboard_rows = run_pipeline()
    assert dashboard_rows[1] == (
        2,
        "2024-03-01T09",
        6,
        68,
        "CC3",
        3,
        11,
        1,
        1,
        "CC3",
        3,
        1,
    )
    assert list_landed_files(OutputFolder(spark, output_dir)).count() == 29
    assert spark.read.parquet(f"{output_dir}/quarantine").count() == 7

    parts = [
        pq.ParquetFile(file).read()
        for file in Path(output_dir, "landing").rglob("part-*")
    ]
    sizes_by_part = [
        [len(text.encode()) for text in part["file_text"].to_pylist()] for part in parts
    ]
    assert (
        all(sum(sizes) <= 1000 or len(sizes) == 1 for sizes in sizes_by_part)
        and len(sizes_by_part) < 29
    )

    serving_dir = tmp_path / "elsewhere"
    serving_dir.mkdir()
    (serving_dir / "published").symlink_to(f"{output_dir}/published")
    assert (
        collect_sorted_tuples(serve_dashboard(spark, str(serving_dir)))
        == dashboard_rows
    )
    assert (
        serve_row(spark, str(serving_dir), 2).first().row_text
        == "2024-03-01T09,6,68,3,11"
    )
    assert collect_sorted_tuples(serve_frames(spark, str(serving_dir), 1)) == [
        (1, *golden.PRICES[0])
    ]


def test_running_stream_discovers_new_files(spark, tmp_path, output_dir):
    folders = golden.write_spool(tmp_path / "spool")
    options = Pace(every="200 milliseconds")

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 180
        while not Path(
            output_dir, f"progress/landing/rain/commits/{batch_id}"
        ).exists():
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            stream_spool_folders, spark, **folders, output_dir=output_dir, pace=options
        )
        try:
            wait_for_batch(0)
            Path(folders["rain_dir"], ".late").touch()
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert (
        list_landed_files(OutputFolder(spark, output_dir))
        .where("feed = 'rain'")
        .count()
        == 10
    )
