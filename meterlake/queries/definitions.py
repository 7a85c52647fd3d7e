"""Reference implementations of the queries in DuckDB SQL, used to cross-check the Spark code."""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

# Views shared by the definitions, listed in dependency order.
_SHARED_VIEWS = (
    "usable_trips",
    "complete_trips",
    "silver_trips",
    "landed_trips",
    "dashboard_days",
)


def list_definition_names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )


def load_definition(name: str) -> str:
    """Load ``sql/<name>.sql`` as a single statement over the raw tables."""
    return with_shared_views((_SQL_DIR / f"{name}.sql").read_text())


def with_shared_views(sql: str) -> str:
    """Prepend the views from ``sql/shared`` that the statement depends on as CTEs."""
    ctes = []
    for name in reversed(_SHARED_VIEWS):
        if any(re.search(rf"\b{name}\b", text) for text in (sql, *ctes)):
            view_sql = (_SQL_DIR / "shared" / f"{name}.sql").read_text()
            ctes.insert(0, f"{name} AS (\n{view_sql})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql
