"""Helpers for comparing results with floating-point tolerance, ignoring row order."""

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def read_data_lines(directory: Path | str) -> list[str]:
    """Read the lines of all part files under a directory, in file path order."""
    texts = [
        path.read_bytes().decode() for path in sorted(Path(directory).rglob("part-*"))
    ]
    return "".join(texts).split("\n")[:-1]


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    return sorted((tuple(row.values()) for row in collect_dicts(df)), key=_sort_key)


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    rows = collect_dicts(actual) if isinstance(actual, DataFrame) else actual
    actual_rows = _normalize_rows(rows)
    expected_rows = _normalize_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{dict(actual_row)} != {dict(expected_row)}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_rows(rows: list[dict]) -> list[list[tuple]]:
    return sorted((list(row.items()) for row in rows), key=_sort_key)


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(element) for element in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (0, 0) if value is None else (1, value)


def _is_close(one, other) -> bool:
    if isinstance(one, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
