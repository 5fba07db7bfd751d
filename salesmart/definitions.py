"""Reference SQL, in DuckDB's dialect, that defines each job's expected output.

Each ``.sql`` file is stored next to the job of the same name, and the tests compare their results.
A file can include another as a subquery by writing its name in double braces.
"""

from __future__ import annotations

import re
from pathlib import Path


def get_sql_definitions() -> dict[str, str]:
    """Return all SQL definitions by name, each expanded into a self-contained statement."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {name: expand(name) for name in templates}
