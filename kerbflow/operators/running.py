"""Running aggregates over series that are too long for one task.

Each block is scanned independently. A second scan, over one row per block, computes the carry-over
from preceding blocks. The input needs a ``block`` column that is non-decreasing in the sort order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_sum_before(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over preceding rows per key, or 0 if none."""
    scanned = _scan(df, F.sum, value, keys, order)
    total = F.zeroifnull("inherited") + F.zeroifnull("within_block")
    return scanned.select(*df.columns, total.alias(output_col))


def with_max_before(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add ``output_col``, the maximum ``value`` over preceding rows per key, or null if none."""
    scanned = _scan(df, F.max, value, keys, order)
    return scanned.select(
        *df.columns, F.greatest("inherited", "within_block").alias(output_col)
    )


def _scan(
    df: DataFrame,
    agg_func: Callable[[Column], Column],
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    preceding = (Window.unboundedPreceding, -1)
    row_window = (
        Window.partitionBy(*keys, "block").orderBy(*order).rowsBetween(*preceding)
    )
    block_window = Window.partitionBy(*keys).orderBy("block").rowsBetween(*preceding)
    carry_over = (
        df.groupBy(*keys, "block")
        .agg(agg_func(value).alias("whole"))
        .select(
            *keys,
            "block",
            agg_func(F.col("whole")).over(block_window).alias("inherited")
        )
    )
    local_scan = df.withColumn("within_block", agg_func(value).over(row_window))
    return local_scan.join(carry_over, [*keys, "block"], "left")
