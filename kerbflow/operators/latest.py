"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key.

    Uses an aggregate instead of a window, so each task shuffles one row per key however many
    duplicates it reads. Spark uses a sort-based aggregate here, which is fastest when the first key
    has the highest cardinality.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest = df.groupBy(*keys).agg(F.max(F.struct(*order, *value_cols)).alias("latest"))
    return latest.select(*keys, "latest.*").select(*df.columns)
