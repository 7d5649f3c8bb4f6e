"""Reassemble JSON documents that were split across files by size-based rolling.

The documents are pretty-printed, so each starts with a line containing only ``{`` and ends with one
containing only ``}``. Each file is split into segments at these lines. A segment with both is a
complete document and is never shuffled. The remaining segments are assigned to documents using a
few flags per file before their text is shuffled and concatenated. The text is not persisted, so
each output rescans the files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.arithmetic import floor_div
from kerbflow.functions.text import sha256
from kerbflow.operators.reuse import checkpointed
from kerbflow.operators.running import with_max_before
from kerbflow.sinks.output import OutputFolder
from kerbflow.sources.tables import read_table

OPENING, CLOSING = "{", "}"
ROLLS_PER_BLOCK = 1000


def recover_documents(rolled_files: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the reassembled documents and unmatched fragments, and return the document index.

    ``documents`` has one line per document, partitioned by feed. ``fragments`` has the lines that
    belong to no document. ``document_index`` has each document's location, length and checksum.
    """
    files = rolled_files.withColumn("lines", _split_lines(F.col("file_text"))).drop(
        "file_text"
    )
    is_complete = F.col("opens") & F.col("closes")
    segments = _split_into_segments(files)
    assignments = checkpointed(_assign_spanning_segments(segments))
    partials = segments.where(~is_complete).join(
        assignments, ["agent_id", "roll_no", "first_line"], "left"
    )
    output.set_aside(
        "fragments", _explode_fragment_lines(partials.where(F.isnull("first_roll")))
    )
    documents = _segments_as_documents(segments.where(is_complete)).unionByName(
        _merge_segments(partials.where(F.isnotnull("first_roll")))
    )
    output.write_lines("documents", documents.select("feed", "text"), ["feed"])
    index = documents.withColumn("document_sha256", sha256(F.col("text"))).drop("text")
    return output.stored("document_index", index)


def _split_lines(text: Column) -> Column:
    """Split text into lines. The trailing newline is optional unless the last line is empty."""
    has_trailing_empty = (text == "") | text.endswith("\n")
    parts = F.split(text, "\n")
    return F.slice(parts, 1, F.array_size(parts) - has_trailing_empty.cast("int"))


def _split_into_segments(files: DataFrame) -> DataFrame:
    """Split files before each opening and after each closing line. An empty file is one segment."""
    lines = F.col("lines")
    end = F.array_size(lines) + 1
    split_points = F.transform(
        lines,
        lambda line, i: F.when(line == OPENING, i + 1).when(line == CLOSING, i + 2),
    )
    inner_split_points = F.array_except(
        F.array_compact(split_points), F.array(F.lit(1), end)
    )

    def build_segment(start: Column, stop: Column) -> Column:
        segment_lines = F.slice(lines, start, stop - start)
        return F.struct(start.alias("first_line"), segment_lines.alias("part"))

    bounds = F.array_prepend("cuts", 1), F.array_append("cuts", end)
    return (
        files.withColumn("cuts", inner_split_points)
        .select(
            "agent_id", "roll_no", "feed", F.inline(F.zip_with(*bounds, build_segment))
        )
        .withColumnRenamed("part", "lines")
        .withColumn("opens", F.try_element_at(lines, F.lit(1)).eqNullSafe(OPENING))
        .withColumn("closes", F.try_element_at(lines, F.lit(-1)).eqNullSafe(CLOSING))
    )


def _assign_spanning_segments(segments: DataFrame) -> DataFrame:
    """Map each segment of a complete multi-file document to that document's ``first_roll``."""
    has_brace = F.col("opens") | F.col("closes")
    file_boundaries = checkpointed(
        segments.groupBy("agent_id", "roll_no")
        .agg(
            F.bool_or(
                (F.col("first_line") == 1) & F.col("closes") & ~F.col("opens")
            ).alias("ends"),
            F.max(F.when(has_brace, F.struct("roll_no", "first_line", "closes"))).alias(
                "last_braced"
            ),
        )
        .withColumn("block", floor_div(F.col("roll_no"), ROLLS_PER_BLOCK))
    )
    # A file continues the nearest preceding segment with a brace, if that segment is unclosed.
    with_start = with_max_before(
        file_boundaries, "start", F.col("last_braced"), ["agent_id"], ["roll_no"]
    )
    first_roll = F.col("start.roll_no")
    complete_spans = (
        with_start.where(~F.col("start.closes"))
        .groupBy("agent_id", "start")
        .agg(
            F.bool_or("ends").alias("ended"),
            F.max("roll_no").alias("last_roll"),
            F.count("*").alias("further_files"),
        )
        .where(
            F.col("ended") & (F.col("further_files") == F.col("last_roll") - first_roll)
        )
    )
    rolls = complete_spans.withColumn(
        "roll_no", F.explode(F.sequence(first_roll, "last_roll"))
    )
    first_line = F.when(
        F.col("roll_no") == first_roll, F.col("start.first_line")
    ).otherwise(1)
    return rolls.select(
        "agent_id",
        "roll_no",
        first_line.alias("first_line"),
        first_roll.alias("first_roll"),
    )


def _segments_as_documents(segments: DataFrame) -> DataFrame:
    return segments.select(
        "agent_id",
        F.col("roll_no").alias("first_roll"),
        "first_line",
        "feed",
        F.col("roll_no").alias("last_roll"),
        F.array_size("lines").cast("long").alias("line_count"),
        F.array_join("lines", "").alias("text"),
    )


def _merge_segments(segments: DataFrame) -> DataFrame:
    texts = F.collect_list(F.struct("roll_no", F.array_join("lines", "").alias("text")))
    return segments.groupBy("agent_id", "first_roll").agg(
        F.min_by("first_line", "roll_no").alias("first_line"),
        F.min_by("feed", "roll_no").alias("feed"),
        F.max("roll_no").alias("last_roll"),
        F.sum(F.array_size("lines")).alias("line_count"),
        F.array_join(F.sort_array(texts)["text"], "").alias("text"),
    )


def _explode_fragment_lines(segments: DataFrame) -> DataFrame:
    lines = segments.select("*", F.posexplode("lines").alias("offset", "line_text"))
    line_no = (F.col("first_line") + F.col("offset")).alias("line_no")
    return lines.select("agent_id", "roll_no", line_no, "feed", "line_text")


def reassemble_rolled_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover complete documents from the ingestion agents' rolled files and quarantine the rest.

    Writes ``documents``, ``fragments`` and ``document_index``, and returns the index.
    """
    rolled_files = read_table(spark, data_dir, "rolled_files")
    return recover_documents(rolled_files, OutputFolder.of(spark, output_dir))
