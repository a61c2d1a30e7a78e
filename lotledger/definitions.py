"""Reference SQL definitions of the Spark queries.

The ``.sql`` files next to the code define each result in DuckDB's dialect, favouring clarity over
performance. They serve as executable documentation: the tests compare every Spark query with its
reference SQL. No job depends on them, so they stay in the source tree and are not installed.

A file references another by using its file name as a table name. To define a variant of a query,
override the relevant tables or CTEs in a ``WITH`` clause and select from ``($query)``.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

from lotledger.sources.schemas import ADDITIONAL_TABLES, TABLES, SourceTable


def sql_definition(name: str, excluded_steps: Collection[str] = ()) -> str:
    """Build one SQL statement for the named query, with a CTE for each dependency not in ``excluded_steps``."""
    statements = {
        step: sql
        for step, sql in _load_statements().items()
        if step not in excluded_steps
    }
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        step = pending.pop()
        dependencies[step] = [
            dep
            for dep in re.findall(r"(?:FROM|JOIN) (\w+)", statements[step])
            if dep in statements
        ]
        pending.extend(dep for dep in dependencies[step] if dep not in dependencies)
    ctes = (
        f"{step} AS (\n{_expand_variants(statements[step])})"
        for step in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"


def has_sql_definition(name: str) -> bool:
    """Return whether a query has reference SQL. Estimates and models have no single correct result to define."""
    return name in _load_statements()


def _expand_variants(sql: str) -> str:
    local_ctes = re.findall(r"(\w+) AS \(", sql)
    return re.sub(r"\$(\w+)", lambda match: sql_definition(match[1], local_ctes), sql)


@cache
def _load_statements() -> dict[str, str]:
    """Load all SQL files and add a ``clean_<table>`` statement per source table to normalize its codes."""
    statements = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
    return statements | {
        f"clean_{table.name}": _normalize_codes_sql(table)
        for table in (*TABLES, *ADDITIONAL_TABLES)
    }


def _normalize_codes_sql(table: SourceTable) -> str:
    columns = (
        f"upper(rtrim({name}, ' ')) AS {name}" if name in table.codes else name
        for name in table.columns
    )
    return f"SELECT {', '.join(columns)} FROM {table.name}\n"
