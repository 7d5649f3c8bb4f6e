"""Timezone-naive (wall-clock) timestamp expressions.

The feeds report local time, with or without a UTC offset, and are joined on wall-clock time.
These functions never convert to a timezone-aware timestamp. That rules out ``date_format``,
``date_trunc`` and ``timestampdiff``, which would shift timestamps that fall in a daylight-saving
gap of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow.functions.arithmetic import div, floor_div

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

UNDATED = "undated"

_ISO_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_TIME_OF_DAY_PATTERN = r"\A\d\d?:[0-5]\d\z"


def hour_key(time_text: Column) -> Column:
    """The text before the first colon, such as ``2024-03-01T08``, on which feeds are joined."""
    return F.substring_index(time_text, ":", 1)


def wall_clock(time_text: Column) -> Column:
    """Parse a leading ``yyyy-MM-ddTHH:mm:ss``, ignoring any offset. Return null if invalid."""
    return F.regexp_substr(time_text, F.lit(_ISO_DATETIME_PATTERN)).try_cast(
        "timestamp_ntz"
    )


def hour_start(date_hour: Column) -> Column:
    """Return the start timestamp of a ``yyyy-MM-ddTHH`` hour key, or null if it is invalid."""
    return wall_clock(F.concat(date_hour, F.lit(":00:00")))


def format_iso_timestamp(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss``."""
    return F.replace(F.substring(time.cast("string"), 1, 19), F.lit(" "), F.lit("T"))


def truncate_to_minute(time_text: Column) -> Column:
    """Set the seconds of a timestamp string to ``00`` and drop anything after them."""
    return F.concat(F.substring(time_text, 1, 17), F.lit("00"))


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in microseconds."""
    return div(end - start, F.expr("INTERVAL 1 MICROSECOND"))


def add_seconds(time: Column, seconds: Column) -> Column:
    """Add an integer number of seconds to a timestamp."""
    return time + F.expr("INTERVAL 1 SECOND") * seconds


def to_seconds(time: Column) -> Column:
    """Convert a timestamp to whole seconds since the epoch."""
    return (time - _epoch()).cast("long")


def to_epoch_hours(time: Column) -> Column:
    """Convert a timestamp to whole hours since the epoch."""
    return floor_div(to_seconds(time), HOUR)


def from_seconds(seconds: Column) -> Column:
    """Convert seconds since the epoch to a timestamp."""
    return add_seconds(_epoch(), seconds)


def to_micros(time: Column) -> Column:
    """Convert a timestamp to microseconds since the epoch."""
    return micros_between(_epoch(), time)


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the epoch to a timestamp."""
    return _epoch() + F.expr("INTERVAL 1 MICROSECOND") * micros


def date_partition_value(time: Column) -> Column:
    """Return the ``yyyy-MM-dd`` partition value, or ``undated`` for a null timestamp."""
    return F.coalesce(time.cast("date").cast("string"), F.lit(UNDATED))


def month_label(time: Column) -> Column:
    """Return the ``yyyy-MM`` partition value, or ``undated`` for a null timestamp."""
    return F.substring_index(date_partition_value(time), "-", 2)


def clock_minutes(time_of_day: Column) -> Column:
    """Parse ``H:mm`` or ``HH:mm`` as minutes since midnight, or null. Hours may exceed 23."""
    hours = F.substring_index(time_of_day, ":", 1).try_cast("int")
    minutes = F.substring_index(time_of_day, ":", -1).try_cast("int")
    return F.when(time_of_day.rlike(_TIME_OF_DAY_PATTERN), hours * 60 + minutes)


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
