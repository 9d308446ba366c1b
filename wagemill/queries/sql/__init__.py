"""Independent DuckDB SQL reference implementations of the queries, over the same input tables.

Each ``<query>.sql`` is a single statement. It may select from the relations defined in ``shared/``,
which are prepended as common table expressions (CTEs).
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL file."""
    return sorted(
        path.name[:-4] for path in _SQL_DIR.iterdir() if path.name.endswith(".sql")
    )


def _resolve_shared_ctes(statement: str) -> dict[str, str]:
    """Recursively collect the shared CTEs that a statement references, in dependency order."""
    ctes = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement):
        path = _SQL_DIR / "shared" / f"{name}.sql"
        if path.is_file():
            definition = path.read_text(encoding="utf-8")
            ctes |= _resolve_shared_ctes(definition) | {name: definition}
    return ctes


def build_expected_sql(query: str) -> str:
    """Build the full reference SQL for a query, including its shared CTEs."""
    statement = (_SQL_DIR / f"{query}.sql").read_text(encoding="utf-8")
    ctes = [
        f"{name} AS (\n{definition})"
        for name, definition in _resolve_shared_ctes(statement).items()
    ]
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"
