"""Reference SQL definitions of the reports, used to test the Spark plans.

Each is written in DuckDB's dialect and stored in the ``sql`` folder next to its implementation.
They favour readability over scalability, and one may select from another by its file name.
"""

from __future__ import annotations

import re
from importlib.resources import files

_PACKAGES = ("plans", "jobs", "streaming")


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_sql_statements())


def build_definition_sql(name: str) -> str:
    """Build a single query over the input tables, with the definition's dependencies as CTEs."""
    statements = _load_sql_statements()
    ctes: dict[str, str] = {}

    def add_cte(current: str) -> None:
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[current]):
            if source in statements and source not in ctes:
                add_cte(source)
        ctes[current] = statements[current]

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _load_sql_statements() -> dict[str, str]:
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for package in _PACKAGES
        for path in (files("fundgauge") / package / "sql").iterdir()
    }
