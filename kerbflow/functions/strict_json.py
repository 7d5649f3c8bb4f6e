"""Strict JSON parsing that accepts exactly one well-formed value.

``from_json`` stops after the first value, so it accepts concatenated documents and trailing data.
To reject these, the input is wrapped in an array with a sentinel as its second element. The
sentinel is parsed at that index only if the input is one complete value. It is derived from the
input's own hash so that the input can't contain it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow.functions.collections import let

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one JSON value of any type. Never returns null."""
    sentinel = _sentinel_hash(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    values = F.from_json(wrapped, "array<string>", _STANDARD_JSON)
    return F.get(values, 1).eqNullSafe(sentinel)


def parse_member(text: Column, field_name: str, field_type: str) -> Column:
    """Validate a JSON object and extract one typed field in a single parse.

    Returns null if the text isn't exactly one object, the field is missing, or any value in the
    field doesn't match ``field_type``. Other fields are not type-checked.
    """
    sentinel = _sentinel_hash(text)
    wrapped = F.concat(
        F.lit('{"pair":['), text, F.lit(',{"seal":"'), sentinel, F.lit('"}]}')
    )
    parsed = F.from_json(
        wrapped,
        f"pair array<struct<`{field_name}`: {field_type}, seal: string>>, unparsed string",
        {**_STANDARD_JSON, "columnNameOfCorruptRecord": "unparsed"},
    )

    def extract_if_valid(result: Column) -> Column:
        is_valid = result["unparsed"].isNull() & (
            F.get(result["pair"], 1)["seal"] == sentinel
        )
        return F.when(is_valid, F.get(result["pair"], 0)[field_name])

    return let(parsed, extract_if_valid)


def _sentinel_hash(text: Column) -> Column:
    return F.xxhash64(text).cast("string")
