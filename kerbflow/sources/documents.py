"""Parse raw JSON documents into each feed's typed array."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.strict_json import is_json, parse_member
from kerbflow.functions.text import is_blank
from kerbflow.sources.files import JSON_SUFFIX
from kerbflow.sources.schemas import FEEDS

OK = "ok"

_ARRAY_COLUMNS = [spec.column for spec in FEEDS.values()]


def parse_feed(text: Column, feed: str) -> Column:
    """Parse the feed's array from JSON text, or return null if it isn't a valid feed document."""
    return parse_member(text, FEEDS[feed].member, FEEDS[feed].array_type)


def json_files(files: DataFrame) -> DataFrame:
    """Filter to rows whose ``file_path`` has the JSON extension."""
    return files.where(F.col("file_path").endswith(JSON_SUFFIX))


def classify_documents(raw_df: DataFrame, text_column: str) -> DataFrame:
    """Parse each row's text with the schema of its ``feed`` and add a validation ``verdict``.

    The verdict is ``ok``, or the first of ``empty``, ``malformed`` and ``wrong_shape`` that
    applies. Each feed gets an array column, which is populated for its valid rows. The raw text is
    retained only for invalid rows.
    """
    text = F.col(text_column)
    parsed_df = raw_df.withColumns(
        {
            spec.column: F.when(F.col("feed") == feed, parse_feed(text, feed))
            for feed, spec in FEEDS.items()
        }
    )
    is_valid = reduce(or_, [F.col(name).isNotNull() for name in _ARRAY_COLUMNS])
    verdict = (
        F.when(is_valid, OK)
        .when(is_blank(text), "empty")
        .when(~is_json(text), "malformed")
        .otherwise("wrong_shape")
    )
    return parsed_df.withColumns(
        {"verdict": verdict, text_column: F.when(~is_valid, text)}
    )
