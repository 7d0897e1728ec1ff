"""Loader for the `.sql` files that implement the queries in DuckDB, independently of Spark.

A file can query another file's result as a table by declaring it in a `-- uses:` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Return SQL statements keyed by file stem, with transitive dependencies included as CTEs."""
    folders = (Path(__file__).parent, *extra_folders)
    sql_by_name = {
        path.stem: path.read_text("utf-8")
        for folder in folders
        for path in folder.rglob("*.sql")
    }

    def resolve_deps(name: str) -> list[str]:
        deps = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(cte for dep in deps for cte in (*resolve_deps(dep), dep))
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f'"{cte}" AS (\n{sql_by_name[cte]})' for cte in (*resolve_deps(name), name)
        )
        return f'WITH {ctes}\nSELECT * FROM "{name}"'

    return {name: build_statement(name) for name in sql_by_name}
