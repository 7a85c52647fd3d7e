"""DuckDB SQL reference queries, used to independently validate some of the Spark results."""

from importlib.resources import files


def load_sql_definition(name: str) -> str:
    """Load the query in ``sql/<name>.sql``, which references the corpus tables by name."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text()
