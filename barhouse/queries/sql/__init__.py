"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than scale.

The tests compare each query with its reference SQL. Input tables are exposed as views of the same name,
and ``{{name}}`` inlines another statement from this directory as a subquery.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Load a SQL statement and recursively expand its ``{{name}}`` references into subqueries."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", template
    )
