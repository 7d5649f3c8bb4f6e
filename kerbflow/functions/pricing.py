"""Surcharge formula: passengers per taxi, scaled by a rain multiplier."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow.functions.arithmetic import div

# Amount of rain effect that increases the price multiplier by 1.
RAIN_STEP = 4


def is_wet(millimetres: Column) -> Column:
    """Return whether a reading counts as rain for pricing: any nonzero value, even if negative."""
    return millimetres != 0


def rain_flag(millimetres: Column) -> Column:
    """Return ``is_wet`` as 1 or 0, preserving nulls."""
    return is_wet(millimetres).cast("int")


def surcharge(
    taxis: Column, passengers: Column, rain: Column, rain_step: int = RAIN_STEP
) -> Column:
    """Compute ``(passengers div taxis) * (1 + rain div rain_step)``.

    Returns null if ``taxis`` is 0 or any input is null. Both divisions truncate, so the result is
    0 when taxis outnumber passengers, and rain below ``rain_step`` has no effect.
    """
    return div(passengers, F.nullifzero(taxis)) * (1 + div(rain, rain_step))


def fractional_surcharge(
    taxis: Column, passengers: Column, rain: Column, rain_step: int = RAIN_STEP
) -> Column:
    """Compute ``surcharge`` using floating-point division."""
    return F.try_divide(passengers, taxis) * (1 + rain / rain_step)
