"""Reference SQL (DuckDB dialect) defining each job's expected output, stored as ``.sql`` files next to its code.

The statements are written for clarity, not speed, and the tests compare every job with its statement.
``${other}`` inside a file expands to the statement in ``other.sql``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Return the named statement with its includes expanded recursively."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: "\n" + load_statement(match[1]), sql)
