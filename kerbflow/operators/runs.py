"""Run-length encoding of ordered series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.operators.blocks import with_range_blocks


def run_starts(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Return one row per key with ``starts``, an array of each run's first order columns and value.

    Duplicate rows are ignored. Runs are collapsed first, so only their starts are collected.
    """
    first_rows = collapse_runs(df.distinct(), keys, order, value).select(
        *keys, "first.*", value
    )
    starts = F.sort_array(F.collect_list(F.struct(*order, value)))
    return first_rows.groupBy(*keys).agg(starts.alias("starts"))


def collapse_runs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Return one row per run, a maximal sequence of a key's consecutive rows with equal ``value``.

    ``order`` must be unique within a key. The output has the keys, the value, ``first`` and
    ``last`` (structs of the order columns), ``rows`` (the row count) and ``moments`` (the distinct
    count of the leading order column).

    Runs are computed within range blocks. Only runs at block boundaries are merged across blocks.
    """
    return _merge_partial_runs(
        _collapse_within_blocks(df, keys, order, value), keys, order[0], value
    )


def _collapse_within_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    block_window = Window.partitionBy("block", *keys).orderBy(*order)
    sort_key = F.struct(*order)
    leading_col = F.col(order[0])
    flagged = with_range_blocks(df, [*keys, *order]).withColumns(
        {
            "changes": ~F.col(value).eqNullSafe(F.lag(value).over(block_window)),
            "new_moment": ~leading_col.eqNullSafe(
                F.lag(leading_col).over(block_window)
            ),
            "at_end": F.lag("block").over(block_window).isNull()
            | F.lead("block").over(block_window).isNull(),
        }
    )
    return (
        flagged.withColumn("piece", F.count_if("changes").over(block_window))
        .groupBy("block", *keys, "piece", value)
        .agg(
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            F.count("*").alias("rows"),
            F.count_if(F.col("changes") | F.col("new_moment")).alias("moments"),
            F.bool_or("at_end").alias("at_end"),
        )
    )


def _merge_partial_runs(
    partial_runs: DataFrame, keys: Sequence[str], order_col: str, value: str
) -> DataFrame:
    # Interior runs are complete and stay partitioned by block. A key's boundary runs get a null
    # ``lane``, which puts them in the same window partition.
    bucketed = partial_runs.withColumn("lane", F.when(~F.col("at_end"), F.col("block")))
    merge_window = Window.partitionBy(*keys, "lane").orderBy("block", "piece")
    previous = F.lag(F.struct("block", value, "last")).over(merge_window)
    continues_run = (previous["block"] != F.col("block")) & previous[value].eqNullSafe(
        F.col(value)
    )
    flagged = bucketed.withColumns(
        {
            "starts": ~continues_run,
            "shares_moment": continues_run
            & (previous["last"][order_col] == F.col("first")[order_col]),
        }
    )
    return (
        flagged.withColumn("run", F.count_if("starts").over(merge_window))
        .groupBy(*keys, "lane", "run", value)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("rows").alias("rows"),
            (F.sum("moments") - F.count_if("shares_moment")).alias("moments"),
        )
        .drop("lane", "run")
    )
