"""Join helpers that tolerate skewed keys."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.reuse import checkpointed

MAX_BROADCAST_BYTES = 16 << 20


def aggregate_by_key(
    df: DataFrame, key: str, *aggregates: Column, having: str = "true"
) -> DataFrame:
    """Aggregate by ``key`` and checkpoint the result for joining back to ``df``.

    The checkpoint is needed because Spark splits skewed join partitions only when both sides read
    directly from a shuffle, which is not the case when one side ends in an aggregation.
    """
    return checkpointed(df.groupBy(key).agg(*aggregates).where(having))


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and hint a broadcast join if it is small, otherwise a sort-merge join."""
    df = checkpointed(df)
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return df.hint("broadcast" if size_bytes <= MAX_BROADCAST_BYTES else "merge")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_lookup_columns(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add or replace columns derived from each row's lookup value, which is null if unmatched.

    ``lookup_df`` must have two columns: a unique join key and a value.
    """
    key_col = unique_column_name(df, "known")
    value_col = unique_column_name(df, "fact")
    lookup = materialize_for_join(lookup_df).toDF(key_col, value_col)
    joined = df.join(lookup, key == F.col(key_col), "left")
    return joined.withColumns(dict(build_columns(F.col(value_col)))).drop(
        key_col, value_col
    )
