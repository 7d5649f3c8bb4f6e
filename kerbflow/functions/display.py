"""Display metrics and text formatting for the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow.functions.arithmetic import floor_div

CODE_SEPARATOR = "|"

# Number of observations that the dashboard counts as one taxi.
OBSERVATIONS_PER_TAXI = 4

# Maximum number of flight codes displayed; on overflow, the marker replaces the last one.
PREVIEW_CODES = 4
MORE_CODES_MARKER = ", ...."

# The dashboard shows one weather icon per region.
REGIONS = 4


def available_taxis(
    observations: Column, per_taxi: int = OBSERVATIONS_PER_TAXI
) -> Column:
    """Convert an hourly observation count to a taxi count."""
    return floor_div(observations, per_taxi)


def split_codes(flight_codes: Column) -> Column:
    """Split delimited flight codes into an array. Null or empty input gives an empty array."""
    codes = F.split(flight_codes, f"[{CODE_SEPARATOR}]")
    return F.when(flight_codes != "", codes).otherwise(F.array())


def flight_count(flight_codes: Column) -> Column:
    """Count the flight codes in a delimited string."""
    return F.array_size(split_codes(flight_codes)).cast("long")


def flight_code_preview(codes: Column) -> Column:
    """Join codes with commas, truncating with a marker if there are more than ``PREVIEW_CODES``."""
    truncated = F.array_join(F.slice(codes, 1, PREVIEW_CODES - 1), ",")
    return F.when(
        F.array_size(codes) > PREVIEW_CODES,
        F.concat(truncated, F.lit(MORE_CODES_MARKER)),
    ).otherwise(F.array_join(codes, ","))


def weather_icon_counts(rain_effect: Column) -> list[Column]:
    """Return the ``rainy`` and ``sunny`` icon counts. Only ``sunny`` is clamped at zero."""
    return [
        rain_effect.alias("rainy"),
        F.greatest(REGIONS - rain_effect, F.lit(0)).alias("sunny"),
    ]


def row_to_text(*columns: str) -> Column:
    """Concatenate columns with commas, without quoting. Nulls become empty fields."""
    fields = F.array(*[F.col(name).cast("string") for name in columns])
    return F.array_join(fields, ",", null_replacement="")
