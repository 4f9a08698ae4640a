"""Reference implementations of each job, written as plain DuckDB SQL over the input tables.

These statements favour clarity over scalability. They implement the same logic as the Spark plans,
and the tests compare the results of the two. A statement declares its dependencies on other
statements in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    filenames = (entry.name for entry in files(__package__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    statements: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            statements |= _load_with_dependencies(dependency)
    return statements | {name: sql}


def build_query(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
