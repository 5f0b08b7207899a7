"""Independent DuckDB SQL reference implementations of the queries, used to verify results in tests.

Each file is named after its result and reads the dataset's tables as views. A file can declare
dependencies on other files in a ``-- uses:`` line; these are prepended as common table expressions.
"""

from __future__ import annotations

import re
from importlib.resources import files


def names() -> set[str]:
    return {
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }


def build_statement(name: str) -> str:
    """Build the full SQL statement for a file, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f'"{cte_name}" AS MATERIALIZED (\n{_read_sql(cte_name)})'
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return f'WITH {ctes}\nSELECT * FROM "{name}"'


def _read_sql(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = (
        " ".join(re.findall(r"^-- uses: (.*)$", _read_sql(name), re.MULTILINE))
        .replace(",", " ")
        .split()
    )
    return [
        cte_name
        for dependency in dependencies
        for cte_name in _resolve_dependencies(dependency)
    ] + [name]
