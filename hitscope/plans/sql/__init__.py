"""DuckDB reference SQL for the built-in queries, with each file named after its query.

The statements read the tables of a data directory as views. They are written for clarity, not for scale, and the tests
compare the Spark queries against them. ``{{name}}`` is a placeholder for the result of the statement in ``name.sql``.
"""

import re
from importlib import resources


def names() -> list[str]:
    """Return the names of all statements, including those used only as subqueries."""
    entries = resources.files(__name__).iterdir()
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in entries
        if entry.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return a statement's SQL, with placeholders recursively expanded into subqueries."""
    template = resources.files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", template
    )
