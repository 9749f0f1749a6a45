"""DuckDB reference queries that define the exact jobs' expected results independently of Spark.

Each query is stored in the ``sql`` directory next to its job and reads the input tables by name.
Two directives avoid duplication: a first line of ``-- uses: a, b`` includes other files as CTEs,
and the ``@rule(column)`` macro expands to the expression in ``functions/sql/rule.sql`` with that
column substituted for ``$cell``.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_statement(name: str) -> str:
    """Load the named SQL file and its dependencies as one self-contained statement."""
    ctes = ",\n".join(
        f"{dependency} AS MATERIALIZED (\n{_read_sql_file(dependency)}\n)"
        for dependency in _resolve_dependencies(name)
    )
    return expand_rule_macros(f"WITH {ctes}\nSELECT * FROM {name}")


def has_statement(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return any(_PACKAGE.glob(f"*/sql/{name}.sql"))


def _read_sql_file(name: str) -> str:
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8").strip()


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.match(r"-- uses: (.+)", _read_sql_file(name))
    direct_dependencies = uses_match[1].split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            [
                *(
                    table
                    for dependency in direct_dependencies
                    for table in _resolve_dependencies(dependency)
                ),
                name,
            ]
        )
    )


def expand_rule_macros(sql: str) -> str:
    """Recursively expand every ``@rule(column)`` macro in the statement."""

    def expand_macro(match: re.Match) -> str:
        return (
            "("
            + expand_rule_macros(_read_sql_file(match[1]).replace("$cell", match[2]))
            + ")"
        )

    return re.sub(r"@(\w+)\(([\w.]+)\)", expand_macro, sql)
