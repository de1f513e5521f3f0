"""Reference implementations of the queries in plain DuckDB SQL.

The statements in ``sql/`` are written for clarity rather than scale, and the tests compare query
results against them. They read the tables through views with the same names, and may reference
the shared CTEs in ``sql/shared/``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_SHARED_SQL_DIR = _SQL_DIR / "shared"


def load_statement(name: str) -> str | None:
    """Load the named SQL statement with its shared CTEs, or return None if it does not exist."""
    sql_file = _SQL_DIR / f"{name}.sql"
    return (
        prepend_shared_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def prepend_shared_ctes(statement: str) -> str:
    """Prefix ``statement`` with the definitions of the shared CTEs it references."""
    ctes = _resolve_shared_ctes(statement)
    if not ctes:
        return statement
    definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{statement}\n)"


def _resolve_shared_ctes(statement: str) -> dict[str, str]:
    """Recursively collect the shared CTEs that ``statement`` references, in dependency order."""
    ctes = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
        sql_file = _SHARED_SQL_DIR / f"{name}.sql"
        if sql_file.is_file():
            cte_sql = sql_file.read_text(encoding="utf-8")
            ctes |= _resolve_shared_ctes(cte_sql) | {name: cte_sql}
    return ctes
