"""Join a large DataFrame to a derived lookup table whose size Spark can't estimate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.reuse import checkpointed

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
SALTS = 32


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner join ``df`` to ``lookup``, broadcasting the lookup if its measured size allows.

    Larger lookups use a salted shuffle join, which spreads each key of ``df`` over several tasks.
    """
    lookup = checkpointed(lookup)
    size_bytes = (
        lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= max_broadcast_bytes:
        return df.join(F.broadcast(lookup), list(keys))
    salted = df.withColumn("salt", F.spark_partition_id() % SALTS)
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    )
    return salted.join(replicated_lookup, [*keys, "salt"]).drop("salt")
