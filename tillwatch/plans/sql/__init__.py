"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

Each file is named after its query and reads the tables as views. `$name` is a placeholder for
another query, or for a shared subquery in `parts/`.
"""

import re
from importlib.resources import files

_FOLDER = files(__name__)
_PLACEHOLDER_PATTERN = re.compile(r"\$([a-z_]+)")


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    filenames = (entry.name for entry in _FOLDER.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def render_sql(name: str) -> str:
    """Return a query's SQL with its placeholders recursively expanded into subqueries."""
    sql_dir = _FOLDER if name in names() else _FOLDER / "parts"
    template = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: f"(\n{render_sql(match[1])})", template
    )
