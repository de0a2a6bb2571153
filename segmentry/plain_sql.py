"""Assemble the jobs' reference ``.sql`` files into complete DuckDB statements.

Each file reads views named after the input tables. It can depend on other files in two ways:

``-- uses: a, b``
    prepends these files as common table expressions. A file with a ``-- streamed`` line is too large to
    materialize and is recomputed wherever it is referenced.
``{{name}}``
    inlines another file's full statement, which then reads the tables in scope at the placeholder.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

from segmentry.jobs import all_jobs

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_STREAMED_DIRECTIVE = re.compile(r"^-- streamed$", re.MULTILINE)
_INCLUDE_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def jobs_with_sql() -> list[str]:
    """Return the names of the jobs that have an exact reference query in a ``.sql`` file."""
    return [name for name in all_jobs() if name in _load_sql_files()]


def plain_sql(name: str) -> str:
    """Build a single SQL statement from the named ``.sql`` file and its dependencies."""
    sql_files = _load_sql_files()
    dependencies = {}
    pending = [name]
    while pending:
        cte_name = pending.pop()
        dependencies[cte_name] = [
            dep
            for line in _USES_DIRECTIVE.findall(sql_files[cte_name])
            for dep in line.split(", ")
        ]
        pending.extend(dep for dep in dependencies[cte_name] if dep not in dependencies)
    ctes = ",\n".join(
        f"{cte_name} AS {'NOT MATERIALIZED ' if _STREAMED_DIRECTIVE.search(sql_files[cte_name]) else ''}(\n{sql_files[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return _INCLUDE_PLACEHOLDER.sub(
        lambda match: plain_sql(match[1]), f"WITH {ctes}\nSELECT * FROM {name}"
    )
