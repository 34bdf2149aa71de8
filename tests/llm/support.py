"""Assertion helpers shared by the corpus tests."""

from contextlib import contextmanager

import duckdb
from pyspark.sql import DataFrameWriter

from tests.support import assert_same_rows, get_physical_plan


def assert_matches_sql(result, sql, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


@contextmanager
def only_native_plans(monkeypatch):
    """Assert that the block's Parquet writes use no Python, cross joins or nested loop joins."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        yield
    banned_nodes = (
        "Python",
        "Pandas",
        "Arrow",
        "ExistingRDD",
        "Cartesian",
        "NestedLoop",
    )
    assert plans and not [
        node for node in banned_nodes for plan in plans if node in plan
    ]
