"""Reference implementations of the queries in plain DuckDB SQL.

The statements favour clarity over scale and share no logic with the Spark code, so that tests can
compare the two. Each is stored next to its query as ``<name>.sql`` and reads the source tables by
name. A ``-- uses: a, b`` line declares dependencies on other statements, which are included as CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def is_defined(name: str) -> bool:
    return name in _load_statements()


def sql_for(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_statements()[cte]})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name``."""
    match = re.search(r"^-- uses: (.+)$", _load_statements()[name], re.MULTILINE)
    direct_deps = match.group(1).split(", ") if match else []
    return list(
        dict.fromkeys(
            [*(cte for dep in direct_deps for cte in _resolve_dependencies(dep)), name]
        )
    )
