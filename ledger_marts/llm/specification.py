"""Independent reference implementations of selected queries in DuckDB SQL, used as test oracles."""

from importlib.resources import files


def get_query_sql(query_name: str) -> str:
    """Return a query function's reference SQL, which reads views named after the corpus tables."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
