"""Reference SQL statements for validating query results with DuckDB in the UTC time zone.

Each statement is stored in ``<name>.sql`` next to the code that computes the same result. It reads
input tables by name and declares dependencies on other statements with ``-- uses: a, b``. An alias
such as ``a as silver_fixes`` makes subsequent statements read ``a`` instead of that table.
"""

import re
from pathlib import Path


def statement(name: str) -> str:
    """Load a statement as a self-contained query, with its dependencies inlined as CTEs."""
    sql = next(Path(__file__).parent.rglob(f"{name}.sql")).read_text(encoding="utf-8")
    ctes = []
    for line in re.findall(r"^-- uses: (.+)", sql, re.MULTILINE):
        for entry in line.split(", "):
            dependency, _, alias = entry.partition(" as ")
            ctes.append(f"{alias or dependency} AS (\n{statement(dependency)})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql
