"""Reference SQL statements for validating job output with DuckDB.

Each ``NAME.sql`` file is stored next to the code it describes. A ``-- uses: a, b`` line declares
dependencies on other statements, which it reads as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def list_statement_files() -> dict[str, Path]:
    """Return a mapping of statement names to SQL file paths."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Load a statement as a self-contained query, inlining its dependencies as CTEs."""
    sql = list_statement_files()[name].read_text(encoding="utf-8")
    uses_match = _USES_PATTERN.search(sql)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{dep} AS (\n{load_statement(dep)})" for dep in uses_match.group(1).split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
