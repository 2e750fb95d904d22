"""Reference implementations of the queries in plain DuckDB SQL.

The statements live in ``sql`` directories next to the query code and expect each table to be registered as a view
of the same name. They favour clarity over speed, and the tests validate the Spark results against them. A statement
declares its dependencies in a ``-- uses:`` line.
"""

from __future__ import annotations

import functools
import re
from pathlib import Path


@functools.cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def names() -> list[str]:
    """Return the sorted names of all SQL statements, including shared dependencies."""
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a runnable query for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_files()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    match = re.search(r"^-- uses: (.+)$", _load_sql_files()[name], re.MULTILINE)
    return [
        *(
            cte_name
            for dep in (match[1].split(", ") if match else [])
            for cte_name in _resolve_dependencies(dep)
        ),
        name,
    ]
