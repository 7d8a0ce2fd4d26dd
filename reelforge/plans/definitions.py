"""Reference SQL queries for validating job results with DuckDB on small datasets.

Each query is defined in ``sql/JOB.sql``. It is written for clarity rather than scale, and
may read the input tables, another job's result, or a shared CTE from ``sql/shared``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def sql_definitions(sql_dir: Path = SQL_FOLDER) -> dict[str, str]:
    """Return each query in ``sql_dir``, keyed by job name, as one statement that depends only on the input tables."""
    sql_by_name = {
        path.stem: path.read_text("utf-8")
        for root in (SQL_FOLDER, sql_dir)
        for path in root.rglob("*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        dependencies = [
            table
            for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[name])
            if table in sql_by_name
        ]
        return [
            cte for table in dependencies for cte in resolve_dependencies(table)
        ] + [name]

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})"
            for cte in dict.fromkeys(resolve_dependencies(name))
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {
        path.stem: build_statement(path.stem) for path in sorted(sql_dir.glob("*.sql"))
    }
