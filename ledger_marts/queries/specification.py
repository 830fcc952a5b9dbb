"""Independent reference implementations of the queries in plain DuckDB SQL.

The SQL is deliberately unoptimized: it expands calendars and joins freely so that it is easy to
review. The tests compare each query's output with that of its reference SQL.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_DEFINITIONS_NAME = "definitions"


def load_sql_statements() -> dict[str, str]:
    """Return the reference SQL by query name. It expects views named after the extract's tables."""
    names = sorted(entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())
    return {
        name: with_definitions(_text(name))
        for name in names
        if name != _DEFINITIONS_NAME
    }


def with_definitions(query: str) -> str:
    """Prepend the shared SQL definitions so that the query can reference them."""
    return f"{_text(_DEFINITIONS_NAME)}SELECT * FROM (\n{query})"


def _text(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
