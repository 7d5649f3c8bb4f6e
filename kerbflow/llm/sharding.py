"""Hilbert curve sharding on metadata columns, so that a filter on any of them can skip files.

Exact quantiles and partition boundaries are computed from the metadata alone. The full rows are
then shuffled once into runs: range partitions of the curve with known global row offsets.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.collections import count_leading
from kerbflow.llm.arrays import sizes_to_offsets
from kerbflow.llm.batches import broadcast
from kerbflow.llm.joins import unique_column_name
from kerbflow.operators.blocks import with_range_blocks
from kerbflow.operators.reuse import checkpointed
from kerbflow.operators.running import with_sum_before
from kerbflow.sinks.output import OutputFolder

RUN_BYTES = 128 << 20
MAX_CURVE_BITS = 40
MAX_DIMENSION_BITS = 10


class _Ranges(NamedTuple):
    least_values: list
    n_rows: list[int]


def shard_documents(
    docs: DataFrame,
    dimensions: Sequence[str] = ("lang", "source", "n_chars"),
    shards: int = 16,
    bits: int = 8,
    run_bytes: int = RUN_BYTES,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, replacing any columns with the same names.

    Each dimension can be of any orderable type and is split into at most ``2**bits`` quantile bins,
    with nulls in the lowest. Rows are sorted by their cell's Hilbert index and split into shards
    whose row counts differ by at most one. ``slot`` is the zero-based row number within a shard.

    Ties within a cell are broken by a hash of id and text, so skewed cells are spread across tasks
    and the result is independent of input order. Every row gets its own slot, including duplicates
    and rows with a null id or text. If there are fewer rows than shards, some shards are empty.
    """
    curve_bits = len(dimensions) * bits
    if bits > MAX_DIMENSION_BITS or not 0 < curve_bits <= MAX_CURVE_BITS:
        raise ValueError(
            f"use up to {MAX_DIMENSION_BITS} bits each and {MAX_CURVE_BITS} in all"
        )
    row_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), curve_bits + 1)
    dimension_cols = [f"dimension_{idx}" for idx in range(len(dimensions))]
    size = F.zeroifnull(F.octet_length("text")) + 1
    metadata = checkpointed(
        docs.select(*dimensions, row_hash, size).toDF(*dimension_cols, "tie", "size")
    )
    n_rows, n_bytes = metadata.agg(F.count("*"), F.zeroifnull(F.sum("size"))).first()
    quantiles = [
        _compute_balanced_ranges(
            metadata.select(name, F.lit(1)).dropna(), n_rows / 2**bits
        ).least_values[1:]
        for name in dimension_cols
    ]

    def build_axes(columns: Sequence[str], tie_breaker: Column) -> list[Column]:
        coordinates = (
            _quantize(F.col(column), edges, bits)
            for column, edges in zip(columns, quantiles)
        )
        return [*coordinates, tie_breaker]

    spark = docs.sparkSession
    keys = metadata.select(
        _curve_position(spark, build_axes(dimension_cols, F.col("tie")), bits)["key"],
        "size",
    )
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = _compute_balanced_ranges(keys, min(run_bytes, n_bytes / n_partitions))
    key_col, run_col, rank_col = (
        unique_column_name(docs, name) for name in ("key", "run", "rank")
    )
    position = _curve_position(spark, build_axes(dimensions, row_hash), bits, runs)
    with_position = docs.withColumns(
        {
            key_col: position["key"],
            run_col: position["run"],
            rank_col: position["rows_before"],
        }
    )
    run_window = Window.partitionBy(run_col).orderBy(key_col, "doc_id")
    ranked = with_position.repartitionById(
        max(len(runs.n_rows), 1), run_col
    ).withColumn(rank_col, F.col(rank_col) + F.row_number().over(run_window) - 1)
    shard_expr = f"({rank_col} * {shards} div {max(n_rows, 1)})"
    output_columns = {
        "curve_index": F.shiftright(key_col, 63 - curve_bits),
        "shard": F.expr(shard_expr).cast("int"),
        "slot": F.expr(
            f"{rank_col} - ({shard_expr} * {n_rows} + {shards - 1}) div {shards}"
        ),
    }
    return ranked.withColumns(output_columns).drop(key_col, run_col, rank_col)


def write_shards(sharded: DataFrame, output: OutputFolder) -> DataFrame:
    """Write rows to ``shards/shard=N``, one contiguous curve range per file, and read them back.

    Parquet stores min/max statistics in each file, which readers use for data skipping.
    """
    output.write_table(
        "shards", sharded.sortWithinPartitions("shard", "slot"), ["shard"]
    )
    return output.read_table("shards", sharded.schema)


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute each point's Hilbert index in a hypercube of side ``2**bits`` (Skilling, 2004)."""
    axes = [np.array(axis, np.int64) for axis in coordinates]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = axis >> level & 1 == 1
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
    index = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code, which is decoded in the same pass.
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _compute_balanced_ranges(weighted: DataFrame, target_weight: float) -> _Ranges:
    """Split (value, weight) rows into ranges of similar weight, keeping equal values together."""
    grouped = weighted.toDF("value", "weight").groupBy("value")
    totals = grouped.agg(F.sum("weight").alias("weight"), F.count("*").alias("n_rows"))
    blocks = checkpointed(with_range_blocks(totals, ["value"]))
    cumulative = with_sum_before(blocks, "before", F.col("weight"), [], ["value"])
    range_id = F.floor(F.col("before") / max(target_weight, 1)).alias("number")
    ranges = sorted(
        cumulative.groupBy(range_id).agg(F.min("value"), F.sum("n_rows")).collect()
    )
    return _Ranges([row[1] for row in ranges], [row[2] for row in ranges])


def _quantize(value: Column, edges: list, bits: int) -> Column:
    """Return the value's bin index, scaled to the full axis range ``[0, 2**bits)``."""
    if not edges:
        return F.lit(0)
    bin_index = count_leading(F.lit(edges), lambda edge: edge <= value)
    return F.floor(F.shiftleft(bin_index, bits) / (len(edges) + 1))


def _curve_position(
    spark: SparkSession,
    axes: Sequence[Column],
    bits: int,
    runs: _Ranges = _Ranges([], []),
) -> Column:
    """Map coordinates and a tie breaker to a sort ``key``, ``run`` and the run's ``rows_before``."""
    min_keys, sizes = (np.array(values, np.int64) for values in runs)
    runs_broadcast = broadcast(spark, (min_keys[1:], sizes_to_offsets(sizes)))

    @F.arrow_udf("key long, run int, rows_before long")
    def compute_position(*columns: pa.Array) -> pa.Array:
        *coordinates, tie_breakers = (column.to_numpy() for column in columns)
        keys = (
            hilbert_index(coordinates, bits) << (63 - len(coordinates) * bits)
            | tie_breakers
        )
        boundaries, row_offsets = runs_broadcast.value
        run_ids = np.searchsorted(boundaries, keys, "right").astype(np.int32)
        fields = {"key": keys, "run": run_ids, "rows_before": row_offsets[run_ids]}
        return pa.record_batch(fields).to_struct_array()

    return compute_position(*axes)
