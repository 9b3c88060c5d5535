"""Reference implementations of the jobs in plain DuckDB SQL, not intended to scale.

The statements are stored in the ``sql`` directory next to each job's code, and the tests compare
job output against them. A ``-- uses: a, b as c`` line declares dependencies on other statements,
which are read as tables.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses: "


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def list_sql_definitions() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_load_statements())


def build_sql_query(name: str) -> str:
    """Build the named query over the source tables, inlining its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        source, _, alias = reference.partition(" as ")
        for line in _load_statements()[source].splitlines():
            if line.startswith(_DEPENDENCY_PREFIX):
                for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split(", "):
                    add_cte(dependency)
        ctes.setdefault(alias or source, _load_statements()[source])

    add_cte(name)
    cte_sql = ",\n".join(
        f"{table} AS (\n{statement})" for table, statement in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
