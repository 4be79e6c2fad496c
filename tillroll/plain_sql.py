"""Reference implementations of the jobs in plain SQL for DuckDB.

The ``sql`` folder next to a job expresses the same logic as directly as possible, without optimizing for
scale. Tests compare each job with its reference statement, which also serves as a specification.
A statement reads the raw tables, and may reference any other statement by its file name.
"""

import re
from functools import cache
from pathlib import Path


def build_query(name: str, *extra_packages: Path) -> str:
    """Build a single query for the named statement, with its dependencies prepended as CTEs.

    Statements are looked up in this package and in any ``extra_packages`` with the same layout.
    """
    sql_by_name = _read_sql_files(Path(__file__).parent, *extra_packages)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in _resolve_dependencies(name, sql_by_name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _read_sql_files(*packages: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for package in packages
        for path in package.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str, sql_by_name: dict[str, str]) -> list[str]:
    """Return the statement's transitive dependencies in topological order, followed by its own name."""
    dependencies = [
        relation
        for relation in re.findall(r"(?:FROM|JOIN) (\w+)", sql_by_name[name])
        if relation in sql_by_name
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dependency in dependencies
                    for cte_name in _resolve_dependencies(dependency, sql_by_name)
                ),
                name,
            ]
        )
    )
