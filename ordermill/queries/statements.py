"""Reference SQL in the DuckDB dialect, which the tests use to verify query results.

The statements in `sql/` favor clarity over performance and read from views named after the extract files. A
`-- uses: a, b` line declares a statement's dependencies, and `a as t` substitutes `a` for table `t` from that point on.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_DEPENDENCY_PREFIX = "-- uses: "


def list_statement_names() -> list[str]:
    """Return all statement names, including those used only as dependencies."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with its transitive dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        source, _, alias = reference.partition(" as ")
        sql = (_SQL_DIR / f"{source}.sql").read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_DEPENDENCY_PREFIX):
                for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split(", "):
                    add_cte(dependency)
        ctes.setdefault(alias or source, sql)

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
