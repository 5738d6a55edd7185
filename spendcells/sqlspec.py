"""Reference implementations of the queries in DuckDB SQL, used to verify the Spark results.

The statements live in the ``sql`` folder next to the code. Each references the input tables by name
and may reference other statements by their file name, without the extension.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
STATEMENT_NAMES = frozenset(_SQL_FILES)


def build_statement(name: str) -> str:
    """Build the named SQL statement, with its dependencies as common table expressions."""
    *dependencies, _ = _resolve_dependencies(name)
    ctes = ",\n".join(
        f"{dependency} AS MATERIALIZED (\n{_read_sql(dependency)})"
        for dependency in dependencies
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(name)})"
        if dependencies
        else _read_sql(name)
    )


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    direct_dependencies = [
        table
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _read_sql(name))
        if table in _SQL_FILES
    ]
    return list(
        dict.fromkeys(
            [
                dependency
                for table in direct_dependencies
                for dependency in _resolve_dependencies(table)
            ]
            + [name]
        )
    )
