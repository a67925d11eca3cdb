"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``sql/<name>.sql`` file defines one relation over the raw source tables
(``listings``, ``calendar``, ``generated_reviews``, ``amenities_changelog``)
and the relations named in its ``-- requires:`` header.  ``statement(name)``
returns one self-contained statement with those relations as CTEs.  The
tests run these statements in DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
_REQUIRES = re.compile(r"^--\s*requires:\s*(.+)$", re.MULTILINE)


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def body(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip().rstrip(";")


def requirements(name: str) -> list[str]:
    found = _REQUIRES.search(body(name))
    return [r.strip() for r in found.group(1).split(",")] if found else []


def statement(name: str) -> str:
    """``name``'s SQL with every relation it requires, in dependency order."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in requirements(n):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    if not order:
        return body(name)
    ctes = ",\n".join(f"{dep} AS (\n{body(dep)}\n)" for dep in order)
    main = "\n".join(line for line in body(name).splitlines() if not line.lstrip().startswith("--"))
    if main.lstrip()[:5].upper() == "WITH ":
        # Merge the statement's own CTEs after the required relations.
        return f"WITH {ctes},\n{main.lstrip()[5:]}"
    return f"WITH {ctes}\n{main}"
