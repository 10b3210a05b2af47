"""Reference DuckDB SQL that defines each query's expected result as simply as possible.

The tests compare the Spark jobs with these statements, which read the snapshot's tables as views. Each file
is named after what it computes, and may begin with ``-- uses: a, b`` to declare dependencies on other files.
An entry ``a = c`` substitutes file ``c`` for ``a``, to apply the same logic to a different input.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__name__)


def has_statement(name: str) -> bool:
    """Return whether a query has reference SQL. Only queries with an exactly specified result do."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, ctes)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def _collect_ctes(entry: str, ctes: dict[str, str]) -> None:
    name, _, override = entry.partition(" = ")
    if name not in ctes:
        sql = (_SQL_FOLDER / f"{override or name}.sql").read_text(encoding="utf-8")
        header = re.match(r"-- uses: (.*)", sql)
        for dependency in header.group(1).split(", ") if header else ():
            _collect_ctes(dependency, ctes)
        ctes[name] = sql
