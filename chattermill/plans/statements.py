"""DuckDB SQL reference implementations of the queries, for validating their results on any dataset.

``sql/<query>.sql`` is a single SELECT over views named after the stored tables. It may also reference
the common table expressions (CTEs) in ``sql/shared``, which are prepended as needed. ``sql/bounds``
computes the exact values used to bound approximate and nondeterministic results.
"""

import re
from importlib import resources
from importlib.resources.abc import Traversable

_SQL_DIR = resources.files(__package__) / "sql"
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def load_all_statements() -> dict[str, str]:
    """Load all reference SQL statements with their required CTEs, keyed by query name."""
    return {name: _prepend_ctes(sql) for name, sql in _read_sql_files(_SQL_DIR).items()}


def load_bounds_statement(name: str) -> str:
    """Load ``sql/bounds/<name>.sql`` with its required CTEs."""
    return _prepend_ctes(_read_sql_files(_SQL_DIR / "bounds")[name])


def _prepend_ctes(sql: str) -> str:
    """Prepend the shared CTEs that a SELECT depends on."""
    shared_ctes = _read_sql_files(_SQL_DIR / "shared")
    definitions = [
        f"{name} AS MATERIALIZED (\n{shared_ctes[name]})"
        for name in _resolve_cte_dependencies(sql, shared_ctes)
    ]
    return (
        "WITH " + ",\n".join(definitions) + f"\nSELECT * FROM (\n{sql})"
        if definitions
        else sql
    )


def _read_sql_files(directory: Traversable) -> dict[str, str]:
    sql_files = sorted(
        (file for file in directory.iterdir() if file.name.endswith(".sql")),
        key=lambda file: file.name,
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def _resolve_cte_dependencies(sql: str, shared_ctes: dict[str, str]) -> list[str]:
    """Return the names of a SELECT's direct and transitive shared CTE dependencies, in topological order."""
    direct_deps = [
        name for name in _TABLE_REFERENCE_PATTERN.findall(sql) if name in shared_ctes
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (
                *_resolve_cte_dependencies(shared_ctes[name], shared_ctes),
                name,
            )
        )
    )
