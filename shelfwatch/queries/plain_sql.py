"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The statements in ``sql/`` favour readability over scalability, and the tests validate the Spark
jobs against them. A file may start with ``-- uses: a, b`` to declare dependencies on other files.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_DEPENDENCY_PREFIX = "-- uses:"


def exists(name: str) -> bool:
    """Return whether ``name`` has a SQL file. Estimates, samples and models have none."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load the named SQL statement with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    if sql.startswith(_DEPENDENCY_PREFIX):
        header, _, sql = sql.partition("\n")
        for dependency in header.removeprefix(_DEPENDENCY_PREFIX).split(","):
            _collect_dependencies(dependency.strip(), ctes)
    ctes.setdefault(name, sql)
