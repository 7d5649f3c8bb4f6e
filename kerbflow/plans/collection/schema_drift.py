"""Infer the observed schema of the raw documents, for comparison with the declared schema.

Spark's built-in inference merges everything into one type and can't report how many files contain
a field. Instead, each file is reduced in the JVM to a structural outline with placeholder values
and repeated elements collapsed, so a list of coordinates becomes ``[[0.5]]``. Python then traverses
the distinct outlines and emits counts per path.
"""

import json
import sys
from collections import Counter
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.workers import register_module_by_value
from kerbflow.sources.documents import json_files
from kerbflow.sources.tables import read_table

register_module_by_value(__name__)

# One bit flag per scalar type. Null sets no bit, so it never affects a path's inferred type.
_INTEGER, _FRACTION, _BOOLEAN, _TEXT = 1, 2, 4, 8
_TYPE_FLAGS = {
    type(None): 0,
    int: _INTEGER,
    float: _FRACTION,
    bool: _BOOLEAN,
    str: _TEXT,
}

_STRING_CONTENT = r'(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_STRING = f'"{_STRING_CONTENT}"'
_SPACE = r"[ \t\r\n]"
_PUNCTUATION = r"[\[\]{},:]"
_END = r"(?=[,\]}])"
_INTEGER_PART = "-?(?:0|[1-9][0-9]*+)"
_NUMBER = rf"{_INTEGER_PART}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_SCALAR = r'0\.5|0|""|true|false|null'
_FLAT_VALUE = rf'[\[{{](?:[^\[\]{{}}"]++|{_STRING})*+[\]}}]'


def profile_paths(files: DataFrame) -> DataFrame:
    """Return one row per feed and scalar field path, such as ``items[].readings[].value``.

    ``files`` counts the JSON objects that contain the path, and ``inferred_type`` is the narrowest
    of ``bigint``, ``double``, ``boolean`` and ``string`` that can represent all its values.
    """
    counts = files.select(
        "feed", outline(F.col("file_text")).alias("outline")
    ).mapInArrow(_count_paths, "feed string, path string, kinds long, files long")
    type_mask = F.bit_or("kinds")
    inferred_type = (
        F.when(type_mask == _INTEGER, "bigint")
        .when(type_mask.isin(_FRACTION, _INTEGER | _FRACTION), "double")
        .when(type_mask == _BOOLEAN, "boolean")
        .otherwise("string")
    )
    return counts.groupBy("feed", "path").agg(
        F.sum("files").alias("files"), inferred_type.alias("inferred_type")
    )


def outline(text: Column) -> Column:
    """Reduce JSON to its paths and value types. The result is valid if and only if the input is."""
    padding = f"(?<={_PUNCTUATION}){_SPACE}++|(?<!{_SPACE}){_SPACE}++(?={_PUNCTUATION})"
    key_or_quotes = f'({_STRING})(?={_SPACE}*+:)|("){_STRING_CONTENT}(")'
    text = F.regexp_replace(text, f"{key_or_quotes}|{padding}", "$1$2$3")
    # Each replacement skips object keys so that part of a key is never mistaken for a value.
    for excluded, number, placeholder in (
        (_INTEGER_PART, _NUMBER, "0.5"),
        (r"0\.5", _INTEGER_PART, "0"),
    ):
        prefix = rf'\G((?:[^"0-9-]++|{_STRING}|{excluded}{_END})*+)'
        text = F.regexp_replace(text, f"{prefix}{number}{_END}", rf"$1\{placeholder}")
    for value in (_SCALAR, _FLAT_VALUE):
        text = F.regexp_replace(
            text, rf"(?<=[\[,])({value})(?:,\1(?=[,\]]))++|({_STRING})", "$1$2"
        )
    return text


def _count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter[tuple[str, str, int]] = Counter()
        outlines = Counter(zip(batch["feed"].to_pylist(), batch["outline"].to_pylist()))
        for (feed, text), file_count in outlines.items():
            if isinstance(document := _try_parse_json(text), tuple):
                counts.update(
                    {
                        (feed, *entry): file_count
                        for entry in _collect_types_by_path(document).items()
                    }
                )
        if counts:
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "feed": feed,
                        "path": _sanitize_surrogates(path),
                        "kinds": type_mask,
                        "files": file_count,
                    }
                    for (feed, path, type_mask), file_count in counts.items()
                ]
            )


def _try_parse_json(text: str) -> object:
    """Parse JSON, or return None if invalid. Objects are tuples of pairs to keep duplicate keys."""
    decoder = json.JSONDecoder(object_pairs_hook=tuple, parse_constant=_reject_constant)
    original_limit = sys.getrecursionlimit()
    try:
        with suppress(RecursionError):
            return decoder.decode(text)
        # Unlike the C scanner, the pure-Python scanner respects a raised recursion limit.
        decoder.scan_once = json.scanner.py_make_scanner(decoder)
        sys.setrecursionlimit(original_limit + 2 * len(text))
        return decoder.decode(text)
    except ValueError:
        return None
    finally:
        sys.setrecursionlimit(original_limit)


def _collect_types_by_path(document: tuple) -> dict[str, int]:
    type_masks: dict[str, int] = {}
    stack = list(document)
    while stack:
        path, value = stack.pop()
        if isinstance(value, tuple):
            stack += [(f"{path}.{name}", child) for name, child in value]
        elif isinstance(value, list):
            element_path = f"{path}[]"
            stack += [(element_path, element) for element in value]
        else:
            type_masks[path] = type_masks.get(path, 0) | _TYPE_FLAGS[type(value)]
    return type_masks


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} isn't JSON")


def _sanitize_surrogates(path: str) -> str:
    """Replace unpaired surrogates, which JSON escapes allow but UTF-8 can't encode."""
    return path.encode(errors="replace").decode()


def infer_feed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's schema from all its documents to detect new fields and type drift."""
    return profile_paths(json_files(read_table(spark, data_dir, "spool_files")))
