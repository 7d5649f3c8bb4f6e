"""Helpers for running NumPy code over a text column in size-bounded Arrow batches."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.llm.arrays import pack, unpack

CHUNK_BYTES = 1 << 20
_STRIPE_CELLS = 1 << 16
_LANES = 256


class _PickleByValue:
    """Wrapper that pickles a value with its class definitions and unpickles as that value."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size without requiring this package on the executors."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with operator columns."""
    return docs_df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def estimate_num_partitions(
    docs_df: DataFrame, partition_bytes: int, min_row_bytes: int = 64
) -> int:
    """Estimate the partition count for about ``partition_bytes`` of text per partition.

    Each row counts as at least ``min_row_bytes``, which bounds the rows per partition.
    """
    total_bytes = docs_df.agg(
        F.sum(F.greatest(F.octet_length("text"), F.lit(min_row_bytes)))
    ).first()[0]
    return math.ceil((total_bytes or 1) / partition_bytes)


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``CHUNK_BYTES`` of ``text`` each. Rows are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_chunks(
    df: DataFrame, transform_fn: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``transform_fn``, which returns a dict of output columns, to each chunk of ``df``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(transform_fn(chunk)) for chunk in iter_chunks(batches))

    return df.mapInArrow(process_partition, schema)


def count_cells(
    docs_df: DataFrame, index_fn: Callable[[pa.Array], np.ndarray], size: int
) -> np.ndarray:
    """Build a fixed-size histogram of the cell indices that ``index_fn`` returns for all texts.

    Each task builds a local histogram. These are summed per stripe in a two-stage aggregation on
    the executors, so the driver collects only one histogram regardless of the task count.
    """
    schema = "start long, counts binary"

    def encode_stripe(start: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"start": [start], "counts": [pack(counts)]})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for chunk in iter_chunks(batches):
            np.add.at(counts, index_fn(chunk["text"]), 1)
        for start in range(0, size, _STRIPE_CELLS):
            stripe = counts[start : start + _STRIPE_CELLS]
            if stripe.any():
                yield encode_stripe(start, stripe)

    def sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for stripe in batch.to_pylist():
                sums[stripe["start"]] = sums.get(stripe["start"], 0) + unpack(
                    stripe["counts"]
                )
        return (encode_stripe(start, counts) for start, counts in sums.items())

    stripes_df = docs_df.select("text").mapInArrow(count_partition, schema)
    salted_df = stripes_df.withColumn(
        "lane", F.spark_partition_id() % _LANES
    ).repartition("start", "lane")
    partial_sums_df = salted_df.mapInArrow(sum_stripes, schema).repartition("start")
    histogram = np.zeros(size, np.int64)
    for start, counts in partial_sums_df.mapInArrow(sum_stripes, schema).collect():
        histogram[start : start + _STRIPE_CELLS] = unpack(counts)
    return histogram
