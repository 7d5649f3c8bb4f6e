"""Derived flight fields and their fallback rules.

These expressions expect the flattened columns produced by ``kerbflow.sources.flights``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow.functions.text import null_if_empty
from kerbflow.functions.times import to_seconds, wall_clock


def has_landed() -> Column:
    """Return whether the status is exactly ``L``."""
    return F.col("status") == "L"


def is_cancelled() -> Column:
    """Return whether the status is exactly ``C``."""
    return F.col("status") == "C"


def flight_code() -> Column:
    """Concatenate the carrier code and flight number, returning null if either is null."""
    return F.concat("carrier_code", "flight_number")


def actual_arrival() -> Column:
    """Return the gate arrival time, falling back to the runway arrival time."""
    return F.coalesce("gate_arrival", "runway_arrival")


def arrival_time() -> Column:
    """Return the actual arrival time, falling back to the published arrival time."""
    return F.coalesce(actual_arrival(), "published_arrival")


def delay_seconds() -> Column:
    """Return actual minus published arrival, or null if not landed or either time is invalid."""
    actual = to_seconds(wall_clock(actual_arrival()))
    published = to_seconds(wall_clock(F.col("published_arrival")))
    return F.when(has_landed(), actual - published)


def departure_time() -> Column:
    """Coalesce estimated gate departure, departure date and published departure, in that order."""
    return F.coalesce("estimated_departure", "departure_date", "published_departure")


def flight_duration() -> Column:
    """Return scheduled block minutes, falling back to air minutes. A source 0 means unknown."""
    return F.coalesce(F.nullifzero("block_minutes"), F.nullifzero("air_minutes"))


def arrival_terminal() -> Column:
    """Return the terminal, or an empty string if it is null."""
    return F.coalesce("terminal", F.lit(""))


def aircraft_type() -> Column:
    """Coalesce the actual and scheduled aircraft types, treating empty strings as null."""
    return F.coalesce(
        null_if_empty(F.col("actual_type")), null_if_empty(F.col("plane_type"))
    )
