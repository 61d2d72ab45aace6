"""Reference DuckDB queries that define each job's expected output for the tests.

Each query is stored next to its job as ``<name>.sql``. A first line of ``-- uses: a, b`` makes the
queries ``a`` and ``b`` available as CTEs. ``table=other`` overrides an input table with the query
``other`` in all subsequent queries.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"-- uses: (.*)\n")


@cache
def spec_files() -> dict[str, Path]:
    """Return the path of each SQL spec, keyed by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def build_spec_sql(name: str) -> str:
    """Build a single query over the input tables from the named spec and its dependencies."""
    ctes: dict[str, str] = {}

    def add_cte(table: str, spec_name: str) -> None:
        sql = spec_files()[spec_name].read_text(encoding="utf-8")
        uses_match = _USES_PATTERN.match(sql)
        for dependency in uses_match[1].split(", ") if uses_match else []:
            dependency_table, _, replacement = dependency.partition("=")
            if dependency_table not in ctes:
                add_cte(dependency_table, replacement or dependency_table)
        ctes[table] = sql

    add_cte(name, name)
    definitions = ",\n".join(f"{table} AS (\n{sql})" for table, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"
