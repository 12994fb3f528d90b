"""Loads the DuckDB reference SQL stored next to the queries.

A file's ``-- uses:`` header lists the files it depends on, in dependency order. Its ``-- sets:`` header supplies
values for the ``{placeholders}`` in those files.
"""

from __future__ import annotations

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def _parse_header(sql: str, keyword: str) -> list[str]:
    match = re.search(rf"^-- {keyword}: (.+)$", sql, re.MULTILINE)
    return match[1].split(", ") if match else []


def has_statement(name: str) -> bool:
    """Return whether the named query has a reference SQL file."""
    return name in _FILES


def statement(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with the query's dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}
    params: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _FILES[cte_name].read_text()
        params.update(
            assignment.split("=") for assignment in _parse_header(sql, "sets")
        )
        for dependency in _parse_header(sql, "uses"):
            add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return ("WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}").format(
        **params
    )
