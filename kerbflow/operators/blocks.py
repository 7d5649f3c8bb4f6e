"""Split an ordered series into blocks, so that a window partition never holds an entire key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.arithmetic import floor_div
from kerbflow.functions.times import DAY


def with_time_blocks(df: DataFrame, lookback: int = 0, width: int = DAY) -> DataFrame:
    """Add ``block``, the time bucket of ``width`` seconds that contains each row's ``second``.

    Rows within ``lookback`` seconds of their block's end are copied into the next block and flagged
    ``borrowed``, so a window partitioned by block has the full lookback for each original row.
    """
    if lookback > width:
        raise ValueError("a block must be at least as long as the lookback")
    source_block = floor_div(F.col("second"), width)
    last_block = floor_div(F.col("second") + lookback, width)
    exploded = df.withColumn("block", F.explode(F.sequence(source_block, last_block)))
    return exploded.withColumn("borrowed", F.col("block") != source_block)


def with_range_blocks(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition the rows about evenly by ``order_cols``, with the partition id as ``block``.

    Unlike time blocks, these stay small when many rows share a timestamp. Partition boundaries come
    from sampling, so checkpoint the result before reusing it.
    """
    return df.repartitionByRange(*order_cols).withColumn(
        "block", F.spark_partition_id()
    )
