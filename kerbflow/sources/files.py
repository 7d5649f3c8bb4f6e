"""Read directories of raw files as one row of ``file_path`` and ``file_text`` per file.

Spark's built-in readers list a directory on a single node, and skip empty files and names that
start with ``_`` or a dot. Here the executors list and read every file using PyArrow filesystems:
a shared mount, HDFS, S3, GCS or Azure.
"""

import os
import re
from collections.abc import Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.reuse import checkpointed
from kerbflow.operators.workers import register_module_by_value
from kerbflow.sinks.filesystem import Location

register_module_by_value(__name__)

JSON_SUFFIX = ".json"
# `root` is the URI of a feed's directory, and `place` is the file's path relative to it.
LISTING_SCHEMA = (
    "feed string, root string, place string, file_path string, bytes bigint"
)

_READ_AHEAD_BYTES = 8 << 20
_ENTRIES_PER_PAGE = 4096


def list_files(spark: SparkSession, feed_dirs: Mapping[str, str]) -> DataFrame:
    """Recursively list each feed's files as ``LISTING_SCHEMA`` rows, one level per pass."""
    roots = {feed: Location(spark, path) for feed, path in feed_dirs.items()}
    root_rows = [
        (feed, root.uri(), "", root.full_path(), None) for feed, root in roots.items()
    ]
    pending_dirs = spark.createDataFrame(root_rows, LISTING_SCHEMA)
    files = pending_dirs.limit(0)
    while num_dirs := pending_dirs.count():
        num_partitions = min(num_dirs, spark.sparkContext.defaultParallelism)
        entries = checkpointed(
            pending_dirs.repartition(num_partitions).mapInArrow(
                _list_entries, LISTING_SCHEMA
            )
        )
        files = files.union(entries.dropna())
        pending_dirs = entries.where(F.isnull("bytes"))
    return files


def read_listed_files(listing: DataFrame) -> DataFrame:
    """Read a batch or streaming listing's files as ``file_path``, ``feed`` and ``file_text``."""
    repartitioned_df = listing.repartition(
        listing.sparkSession.sparkContext.defaultParallelism, "file_path"
    )
    files = repartitioned_df.mapInArrow(
        _read_files, "file_path string, feed string, file_text binary"
    )
    return files.withColumn("file_text", F.col("file_text").cast("string"))


def read_whole_files(
    spark: SparkSession, feed_dirs: Mapping[str, str], suffix: str = ""
) -> DataFrame:
    """Read every file ending in ``suffix`` (case-sensitive) under each feed's directory."""
    return read_listed_files(
        list_files(spark, feed_dirs).where(F.col("file_path").endswith(suffix))
    )


def _iter_rows_with_filesystem(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, fs.FileSystem, str]]:
    fs_cache = {}
    for batch in batches:
        for row in batch.to_pylist():
            if row["root"] not in fs_cache:
                fs_cache[row["root"]] = fs.FileSystem.from_uri(
                    re.sub("^s3a:", "s3:", row["root"])
                )
            filesystem, root_path = fs_cache[row["root"]]
            yield row, filesystem, root_path.rstrip("/") + row["place"]


def _iter_entry_pages(
    filesystem: fs.FileSystem, path: str
) -> Iterator[list[fs.FileInfo]]:
    """Yield a directory's entries in pages. Only locally mounted directories are listed lazily."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(path) as entries:
            while paths := [entry.path for entry in islice(entries, _ENTRIES_PER_PAGE)]:
                yield filesystem.get_file_info(paths)
    else:
        entries = iter(filesystem.get_file_info(fs.FileSelector(path)))
        while page := list(islice(entries, _ENTRIES_PER_PAGE)):
            yield page


def _list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for parent, filesystem, path in _iter_rows_with_filesystem(batches):
        for page in _iter_entry_pages(filesystem, path):
            entries = [
                entry for entry in page if entry.type.name in ("File", "Directory")
            ]
            if entries:
                columns = {
                    name: [parent[name]] * len(entries) for name in ("feed", "root")
                }
                for name in ("place", "file_path"):
                    columns[name] = [
                        f"{parent[name]}/{entry.base_name}" for entry in entries
                    ]
                sizes = [entry.size if entry.is_file else None for entry in entries]
                yield pa.record_batch(columns | {"bytes": pa.array(sizes, pa.int64())})


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files, buffered_bytes = [], 0
    for row, filesystem, path in _iter_rows_with_filesystem(batches):
        with filesystem.open_input_stream(path, compression=None) as stream:
            content = stream.read()
        files.append(
            dict(file_path=row["file_path"], feed=row["feed"], file_text=content)
        )
        buffered_bytes += len(path) + len(content)
        if buffered_bytes >= _READ_AHEAD_BYTES:
            yield pa.RecordBatch.from_pylist(files)
            files, buffered_bytes = [], 0
    if files:
        yield pa.RecordBatch.from_pylist(files)
