"""Reference SQL for the named queries, written for DuckDB and independent of the Spark code.

Each statement is named after its query and stored in the `sql` directory next to it. A `-- uses: a, b` line declares
dependencies on other statements, which it references as tables.
"""

import re
from pathlib import Path

STATEMENT_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with its dependencies inlined as common table expressions."""
    sql_by_name = {
        statement_name: STATEMENT_FILES[statement_name].read_text()
        for statement_name in _resolve_dependencies(name)
    }
    body = sql_by_name.pop(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if sql_by_name else body


def _resolve_dependencies(name: str) -> list[str]:
    uses_lines = _USES_PATTERN.findall(STATEMENT_FILES[name].read_text())
    return [
        *(
            dep
            for line in uses_lines
            for direct_dep in line.split(", ")
            for dep in _resolve_dependencies(direct_dep)
        ),
        name,
    ]
