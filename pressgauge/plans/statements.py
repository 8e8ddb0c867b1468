"""Reference SQL queries for the jobs, run in DuckDB against views named after the input tables.

Each ``.sql`` file is located next to its job and defines the expected result under the default settings, favoring
clarity over performance. Tests compare job output with these queries. A first line of the form ``-- uses: a, b``
declares dependencies on other query files.
"""

from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parent.parent
USES_DIRECTIVE = "-- uses:"


def build_query(name: str) -> str:
    """Build the full query for ``<name>.sql``, including its dependencies as common table expressions."""
    sql_by_name: dict[str, str] = {}
    _collect_dependencies(name, sql_by_name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def list_query_names() -> set[str]:
    """Return the names of all reference queries."""
    return {path.stem for path in PACKAGE_DIR.rglob("*.sql")}


def _collect_dependencies(name: str, sql_by_name: dict[str, str]) -> None:
    (path,) = PACKAGE_DIR.rglob(f"{name}.sql")
    sql = path.read_text(encoding="utf-8")
    if sql.startswith(USES_DIRECTIVE):
        for dependency in map(
            str.strip, sql.splitlines()[0].removeprefix(USES_DIRECTIVE).split(",")
        ):
            if dependency not in sql_by_name:
                _collect_dependencies(dependency, sql_by_name)
    sql_by_name[name] = sql
