"""Sessionization: merge timestamps or time spans that fall within a maximum gap."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.arithmetic import floor_div


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    measures: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_gap`` apart.

    A span is given by the integer columns ``first`` and ``last``. ``measures`` maps each additional
    column to an aggregate function, which must be safe to apply twice (such as sum, min or max).
    The output has the same columns as the input, so it can be merged with later spans.

    Spans that start in the same ``max_gap``-wide bucket always share a session and are aggregated
    before the shuffle. A key's window size is therefore bounded by its time range, not row count.
    """
    aggregates = [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        *[agg_func(name).alias(name) for name, agg_func in (measures or {}).items()],
    ]
    window = Window.partitionBy(*keys).orderBy("first")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*keys, floor_div(F.col("first"), max_gap).alias("stretch"))
        .agg(*aggregates)
        .withColumn("after_gap", F.col("first") - max_previous_end > max_gap)
        .withColumn("session", F.count_if("after_gap").over(window))
        .groupBy(*keys, "session")
        .agg(*aggregates)
        .drop("session")
    )
