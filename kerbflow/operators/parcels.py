"""Limit output file size in bytes, since Spark only supports a limit on row count."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.workers import register_module_by_value

register_module_by_value(__name__)


def with_chunk_ids(
    df: DataFrame, output_col: str, size: Column, max_bytes: int
) -> DataFrame:
    """Add a chunk ID that groups each task's consecutive rows into chunks of at most ``max_bytes``.

    An oversized row gets its own chunk. Partitioning a write by ``output_col`` produces one file
    per chunk. Only the sizes leave the JVM and there is no shuffle, so this also works on streams.
    """

    @F.arrow_udf("long")
    def assign_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_id, chunk_bytes = 0, 0
        for sizes in batches:
            offsets = np.append(0, np.cumsum(sizes.to_numpy()))
            start_flags = np.zeros(len(sizes), np.int64)
            start_offset = -chunk_bytes
            row = max(
                np.searchsorted(offsets, start_offset + max_bytes, "right") - 1, 0
            )
            while row < len(sizes):
                start_flags[row], start_offset = 1, offsets[row]
                row = max(
                    np.searchsorted(offsets, start_offset + max_bytes, "right") - 1,
                    row + 1,
                )
            yield pa.array(chunk_id + np.cumsum(start_flags))
            chunk_id = chunk_id + start_flags.sum()
            chunk_bytes = offsets[-1] - start_offset

    # IDs depend on preceding rows, so mark the UDF nondeterministic to prevent filter pushdown.
    return df.withColumn(
        output_col, assign_ids.asNondeterministic()(F.zeroifnull(size.cast("long")))
    )
