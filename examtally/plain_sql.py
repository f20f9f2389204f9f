"""Reference SQL for each query, used to validate results on a single machine.

Each package keeps its statements in its ``sql`` folder, in DuckDB's dialect. They favour simplicity
over scalability, so they share no algorithm with the Spark jobs. A ``{{name}}`` placeholder
includes another statement as a subquery.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/**/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def expand(statement: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with its subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{plain_sql(match[1])})", statement)


def plain_sql(name: str) -> str:
    """Return the named statement as a self-contained query over the raw tables."""
    return expand(_load_statements()[name])


def has_plain_sql(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _load_statements()
