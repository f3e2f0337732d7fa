"""Reference implementations of the jobs in plain DuckDB SQL over the same tables, one file per job.

Each statement defines a job's expected output, ignoring scalability, and the tests compare the two.
`{{name}}` inlines another statement or a shared fragment from `parts`; `{{name a b}}` also
substitutes `a` and `b` for its `$1` and `$2` placeholders.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the jobs that have a SQL statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def render_statement(name: str, *args: str) -> str:
    """Render a SQL template, substituting arguments and recursively inlining references."""
    path = _SQL_DIR / f"{name}.sql"
    template = (path if path.is_file() else _SQL_DIR / "parts" / path.name).read_text(
        encoding="utf-8"
    )
    for position, arg in enumerate(args, 1):
        template = template.replace(f"${position}", arg)
    return re.sub(
        r"\{\{(.+?)\}\}",
        lambda match: f"(\n{render_statement(*match[1].split())})",
        template,
    )
