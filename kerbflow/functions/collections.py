"""Helpers for array and map columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MapLookup = Callable[[Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def count_leading(
    sorted_array: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Count matching elements using binary search. Matches must form a prefix of the array."""

    def search_step(count: Column, exponent: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(
            predicate(F.get(sorted_array, candidate - 1)), candidate
        ).otherwise(count)

    exponents = F.sequence(F.length(F.bin(F.array_size(sorted_array))) - 1, F.lit(0))
    return F.aggregate(exponents, F.lit(0), search_step)


def with_map_lookup(map_col: Column, body: Callable[[MapLookup], Column]) -> Column:
    """Return ``body(lookup)``, where ``lookup(key)`` returns a ``(key, value)`` struct or null.

    Spark's map lookup is a linear scan, so looking up every key takes quadratic time. This sorts
    the entries once and uses binary search instead.
    """

    def apply_body(entries: Column) -> Column:
        def lookup(key: Column) -> Column:
            candidate = F.get(
                entries, count_leading(entries, lambda entry: entry["key"] <= key) - 1
            )
            return let(candidate, lambda entry: F.when(entry["key"] == key, entry))

        return body(lookup)

    return let(F.sort_array(F.map_entries(map_col)), apply_body)
