"""Loader for the reference SQL in ``sql/``, which defines the expected result of each query for the tests.

Each file contains one DuckDB ``SELECT`` and may reference other files by name as if they were tables.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def sql_statements(*folders: Path) -> dict[str, str]:
    """Return a self-contained statement for each definition in ``sql/`` and ``folders``, keyed by name."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in (SQL_FOLDER, *folders)
        for path in folder.rglob("*.sql")
    }
    deps = {
        name: sorted(sql_by_name.keys() & re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql))
        for name, sql in sql_by_name.items()
    }

    def resolve_deps(name: str) -> dict[str, list[str]]:
        return {name: deps[name]} | {
            key: value for dep in deps[name] for key, value in resolve_deps(dep).items()
        }

    def build_statement(name: str) -> str:
        ctes = (
            f"{cte} AS (\n{sql_by_name[cte]})"
            for cte in TopologicalSorter(resolve_deps(name)).static_order()
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
