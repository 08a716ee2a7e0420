"""Reference implementations of the queries in plain DuckDB SQL, used by tests to validate the Spark results.

The statements favour clarity over performance and use the default parameters. A statement may reference
another by its file name. They read the source tables by name and expect the session time zone to be UTC.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_sql_scripts() -> dict[str, str]:
    scripts = (
        entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return {
        script.name.removesuffix(".sql"): script.read_text(encoding="utf-8")
        for script in scripts
    }


def has_sql_statement(name: str) -> bool:
    """Return whether the named query has a SQL reference implementation."""
    return name in _load_sql_scripts()


def build_sql_statement(name: str) -> str:
    """Build a self-contained statement for ``name``, with its dependencies as common table expressions."""
    sql_by_name = _load_sql_scripts()
    ctes: dict[str, str] = {}

    def add_cte(query_name: str) -> None:
        for dependency in re.findall(
            r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[query_name]
        ):
            if dependency in sql_by_name and dependency not in ctes:
                add_cte(dependency)
        ctes[query_name] = f"{query_name} AS MATERIALIZED (\n{sql_by_name[query_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
