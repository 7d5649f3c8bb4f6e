"""Inventory and small-file compaction for the collectors' spool folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.arithmetic import div
from kerbflow.functions.text import file_suffix, sha256, strip_newlines
from kerbflow.operators.blocks import with_range_blocks
from kerbflow.operators.reuse import checkpointed
from kerbflow.operators.running import with_sum_before
from kerbflow.sinks.output import OutputFolder
from kerbflow.sources.tables import read_table

ROLL_BYTES = 524_288

_ROLLS = "rolls"


def summarize_files(files: DataFrame) -> DataFrame:
    """Aggregate file statistics by feed and suffix. The distinct text count ignores newlines."""
    text = F.col("file_text")
    file_metadata = files.select(
        "feed",
        file_suffix(F.col("file_path")).alias("suffix"),
        F.octet_length(text).alias("bytes"),
        F.unhex(sha256(strip_newlines(text))).alias("digest"),
    )
    return file_metadata.groupBy("feed", "suffix").agg(
        F.count("*").alias("files"),
        F.sum("bytes").alias("total_bytes"),
        F.count_if(F.col("bytes") == 0).alias("empty_files"),
        F.count_distinct("digest").alias("distinct_texts"),
    )


def assign_rolls(files: DataFrame, roll_bytes: int = ROLL_BYTES) -> DataFrame:
    """Assign each file a ``roll_no`` by cumulative size within its feed, in landing order.

    A file is assigned to the roll that contains its first byte. File sizes are capped at
    ``roll_bytes`` in the running total, so an oversized file ends its roll and no number is skipped.
    """
    order_cols = ["landed_at", "file_path"]
    size = F.octet_length("file_text").cast("long").alias("text_bytes")
    # Range sampling scans its input twice, so checkpoint the sizes to read the text only once.
    sizes = checkpointed(files.select("feed", *order_cols, size))
    blocks = checkpointed(with_range_blocks(sizes, ["feed", *order_cols]))
    capped_size = F.least("text_bytes", F.lit(roll_bytes))
    return with_sum_before(blocks, "offset", capped_size, ["feed"], order_cols).select(
        "file_path",
        "feed",
        "text_bytes",
        (div(F.col("offset"), roll_bytes) + 1).alias("roll_no"),
    )


def write_rolls(files: DataFrame, rolls: DataFrame, output: OutputFolder) -> None:
    """Write one JSON Lines file per feed and roll, with the path and text of each input file."""
    line = F.to_json(F.struct("file_path", "file_text"))
    partitioned = (
        files.join(rolls.select("file_path", "roll_no"), "file_path")
        .repartition("feed", "roll_no")
        .sortWithinPartitions("feed", "roll_no", "landed_at", "file_path")
    )
    output.write_lines(
        _ROLLS, partitioned.select("feed", "roll_no", line), ["feed", "roll_no"]
    )


def read_rolls(output: OutputFolder) -> DataFrame:
    """Read the files compacted by ``write_rolls``."""
    schema = "file_path string, file_text string, feed string, roll_no bigint"
    # Spark writes an empty-string partition value as null.
    return output.spark.read.json(output.path_of(_ROLLS), schema).fillna({"feed": ""})


def spool_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the spool's files, bytes, empty files and distinct texts, by feed and suffix."""
    return summarize_files(read_table(spark, data_dir, "spool_files"))


def roll_spool_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    roll_bytes: int = ROLL_BYTES,
) -> DataFrame:
    """Compact each feed's small files into rolls of a target size, without splitting any file.

    Writes ``rolls`` and ``roll_index``, and returns the index.
    """
    files = read_table(spark, data_dir, "spool_files")
    output = OutputFolder.of(spark, output_dir)
    rolls = output.stored("roll_index", assign_rolls(files, roll_bytes))
    write_rolls(files, rolls, output)
    return rolls
