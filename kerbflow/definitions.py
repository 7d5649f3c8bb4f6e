"""Unoptimized DuckDB SQL reference implementations used to test the jobs.

Each query is a file in the ``sql`` directory next to its job and references the input tables by
name. A ``{{name}}`` placeholder expands to the named query as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a reference query exists. Estimates, samples and forecasts can't have one."""
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Load a reference query and recursively expand its placeholders."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
