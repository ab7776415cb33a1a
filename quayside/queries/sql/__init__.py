"""Reference implementations of the queries in DuckDB SQL, used by tests to verify results.

The statements favor clear correctness over scalability. In a SQL file, the placeholder ``$name``
refers to the result of ``name.sql`` or to one of the constants below.
"""

from importlib.resources import files
from string import Template

from quayside.functions.text import NULL_MARKERS, WHITE_SPACE
from quayside.layout import CELLS, headers

_CONSTANTS = {
    "space": "(" + " || ".join(f"chr({ord(char)})" for char in WHITE_SPACE) + ")",
    "markers": "(" + ", ".join(f"'{marker}'" for marker in NULL_MARKERS) + ")",
    "not_xml": r"'[^\t\n\r -\x{FFFD}\x{10000}-\x{10FFFF}]'",
    "cells": ", ".join(CELLS),
    "headers": str(headers(CELLS)),
}


def has_statement(name: str) -> bool:
    """Return whether a query has a reference SQL file.

    Queries that read workbooks, estimate, sample, train models or generate free text have none.
    """
    return (files(__name__) / f"{name}.sql").is_file()


def render_statement(name: str, sql: str | None = None) -> str:
    """Render ``sql``, or the named SQL file, as one statement with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str, sql: str | None = None) -> None:
        template = Template(
            sql or (files(__name__) / f"{cte_name}.sql").read_text(encoding="utf-8")
        )
        dependencies = [
            dep for dep in template.get_identifiers() if dep not in _CONSTANTS
        ]
        for dep in dependencies:
            if dep not in ctes:
                add_cte(dep)
        ctes[cte_name] = template.substitute(
            _CONSTANTS, **{dep: dep for dep in dependencies}
        )

    add_cte(name, sql)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
