"""Reference SQL for each query, written for DuckDB over views named after the tables.

The statements are not optimized for scale; tests compare the Spark results against them. Each is
stored in the `sql` folder of its query's package. A `-- uses: a, b` line includes shared CTEs from
this package.
"""

import re
from importlib.resources import files

_PACKAGES = ("plans", "jobs", "streaming")


def defined_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    folders = [files(f"reeltally.{package}") / "sql" for package in _PACKAGES]
    return sorted(
        path.name.removesuffix(".sql")
        for folder in folders
        for path in folder.iterdir()
    )


def load_query_sql(query_name: str) -> str:
    """Load a query as a self-contained SQL statement, including its shared CTEs."""
    for package in _PACKAGES:
        path = files(f"reeltally.{package}") / "sql" / f"{query_name}.sql"
        if path.is_file():
            return _with_shared_ctes(path.read_text(encoding="utf-8"))
    raise KeyError(f"No SQL defines the query {query_name!r}")


def _with_shared_ctes(statement: str) -> str:
    uses_match = re.search(r"^-- uses: (.+)$", statement, re.MULTILINE)
    if uses_match is None:
        return statement
    ctes = []
    for name in uses_match[1].split(", "):
        cte_sql = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
        ctes.append(f"{name} AS (\n{_with_shared_ctes(cte_sql)})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})\n"
