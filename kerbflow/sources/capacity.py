"""The seat capacity lookup table, which gives the passenger count for each aircraft type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.text import null_if_empty, split_and_trim
from kerbflow.operators.latest import latest_per_key

UNNAMED_TYPE = "NA"

_WHOLE_NUMBER = r"\A[0-9]{1,9}\z"
_BYTE_ORDER_MARK = r"\A\uFEFF"


def read_capacity_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a capacity CSV file as ``line_no`` and ``line_text``."""
    text = F.regexp_replace("value", _BYTE_ORDER_MARK, "")
    lines = spark.read.text(path, wholetext=True).select(
        F.posexplode(F.split(text, "\n"))
    )
    return lines.select(
        (F.col("pos") + 1).alias("line_no"), F.col("col").alias("line_text")
    )


def is_data_line(fields: Column, header: Column) -> Column:
    """Check that a line's first field is non-empty and differs from the header's."""
    return (fields[0] != "") & (fields[0] != header[0])


def clean_capacity(lines: DataFrame) -> DataFrame:
    """Parse the hand-edited CSV into ``iata_code``, ``seats`` and ``type_name`` per aircraft type.

    Deduplicates by code, keeping the last line. Codes remain strings, so ``051`` and ``51`` differ.
    Seat counts that aren't plain unsigned integers become null.
    """
    split_df = lines.select(
        "line_no", split_and_trim(F.col("line_text")).alias("fields")
    )
    header = split_df.select(F.min_by("fields", "line_no")).scalar()
    code, seats, name = (F.get("fields", position) for position in range(3))
    typed_df = split_df.where(is_data_line(F.col("fields"), header)).select(
        "line_no",
        code.alias("iata_code"),
        F.when(seats.rlike(_WHOLE_NUMBER), seats.try_cast("long")).alias("seats"),
        F.coalesce(null_if_empty(name), F.lit(UNNAMED_TYPE)).alias("type_name"),
    )
    return latest_per_key(typed_df, ["iata_code"], ["line_no"]).drop("line_no")


def with_seats(df: DataFrame, plane_types: DataFrame) -> DataFrame:
    """Left join ``seats`` and ``type_name`` on ``plane_type``; both are null for unmatched rows.

    The broadcast hint is deliberately omitted: Spark broadcasts the lookup table if it is small
    enough, and otherwise falls back to a shuffle join that splits skewed keys.
    """
    lookup_df = plane_types.select(
        F.col("iata_code").alias("plane_type"),
        "seats",
        F.coalesce("type_name", F.lit(UNNAMED_TYPE)).alias("type_name"),
    )
    return df.join(lookup_df, "plane_type", "left")
