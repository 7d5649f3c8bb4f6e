"""Column expressions for line-level text processing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow.functions.collections import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_lines(text: Column) -> Column:
    """Split text on line feeds."""
    return F.split(text, "\n")


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the zero-based ``line_numbers``. A null array removes nothing."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda idx: F.get(lines, idx)), "\n"
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        let(split_lines(text), join_remaining_lines)
    )
