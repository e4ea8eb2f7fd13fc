"""Reference SQL for the queries, written in the DuckDB dialect against views named after the input tables.

Each file in ``sql`` contains one statement. A statement can query other files as tables by declaring
them in a ``-- uses: first, second`` line. Alternatively, a ``{name}`` placeholder inlines that
definition, which then sees any tables that the enclosing statement has redefined.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a SQL definition."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement with all dependencies prepended as CTEs."""
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{_expand_placeholders(cte_name)})"
        for cte_name in _resolve_dependency_order(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _expand_placeholders(name: str) -> str:
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: build_sql_definition(match.group(1)),
        _read_sql(name),
    )


def _resolve_dependency_order(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    dependencies = uses_match.group(1).split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dependency in dependencies
                    for cte_name in _resolve_dependency_order(dependency)
                ),
                name,
            ]
        )
    )
