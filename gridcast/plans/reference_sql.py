"""DuckDB reference SQL for the jobs whose result is fully determined.

Each job with a closed-form answer has a ``sql/<job>.sql`` file beside this
module, written against the landing tables registered as views under their
own names. A file may use another file's result by naming it, as if it were
a table; :func:`reference_sql` resolves those names into ``WITH`` clauses so
every statement runs on its own. The tests compare each Spark job with its
statement on the same tables.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def _sources() -> dict[str, str]:
    return {p.stem: p.read_text().strip().rstrip(";") for p in sorted(SQL_DIR.glob("*.sql"))}


def _uses(name: str) -> list[str]:
    text = re.sub(r"--[^\n]*", "", _sources()[name])
    return [other for other in _sources()
            if other != name and re.search(rf"\b{re.escape(other)}\b", text)]


def reference_sql(name: str) -> str:
    """A standalone DuckDB statement computing job ``name``."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(n):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    if not order:
        return _sources()[name]
    ctes = ",\n".join(f"{dep} AS (\n{_sources()[dep]}\n)" for dep in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{_sources()[name]}\n)"


def available() -> list[str]:
    """Names of the jobs that have reference SQL (helper CTE files excluded)."""
    return [n for n in _sources() if not n.startswith("clean_")]
