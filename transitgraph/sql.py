"""Reference implementations of the jobs in DuckDB SQL.

The queries are stored in a ``sql`` directory next to each job's code and favour clarity over performance. The tests
compare the Spark jobs against them. A query may read the input tables and the queries listed in its ``-- uses:`` line.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.stem: file.read_text("utf-8")
        for file in Path(__file__).parent.glob("*/sql/*.sql")
    }


def statement_names() -> set[str]:
    return set(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    header = _load_sql_files()[name].partition("\n")[0]
    dependencies = (
        header.removeprefix(_USES_PREFIX).split()
        if header.startswith(_USES_PREFIX)
        else []
    )
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in dependencies
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
