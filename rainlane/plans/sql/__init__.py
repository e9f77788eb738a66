"""DuckDB SQL reference implementations of the jobs, for single-machine use and tests.

Each file contains one query. A query can reference the input tables as views of the same name, and the
result of any other query in this package by its file name.
"""

import re
from importlib.resources import files


def build_query(name: str) -> str:
    """Build a standalone SQL statement for the named query, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        file = files(__name__) / f"{cte_name}.sql"
        if cte_name not in ctes and file.is_file():
            sql = file.read_text(encoding="utf-8")
            for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
                add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    if name not in ctes:
        raise KeyError(f"No SQL states {name}")
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
