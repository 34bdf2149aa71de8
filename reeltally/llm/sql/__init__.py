"""DuckDB reference SQL that tests use to validate the corpus queries expressible in SQL."""

from importlib.resources import files


def build_query_sql(query_name: str) -> str:
    """Load a self-contained SQL statement that reads from views named after the source tables."""
    return (files(__name__) / f"{query_name}.sql").read_text(encoding="utf-8")
