"""Test helpers for building small inputs, comparing results, and running SQL over a data directory."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reeltally.sources.tables import SCHEMAS

_SQL_TYPES = {"int": "INTEGER", "string": "VARCHAR", "array<bigint>": "BIGINT[]"}
_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
}


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(_build_arrow_table(schema, rows))


def write_data_dir(
    directory: Path, rows_by_table: Mapping[str, Iterable[Sequence]]
) -> str:
    """Write every table as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _build_arrow_table(schema, rows_by_table.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def write_lines(path: Path, lines: Iterable[str], ending: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())
    return str(path)


def get_physical_plan(rows: DataFrame) -> str:
    """Return the plan that `explain` prints. Capturing stdout would mix up plans from concurrent tests."""
    return rows._jdf.queryExecution().executedPlan().toString()


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def tuples(rows: DataFrame) -> list[tuple]:
    return [tuple(row) for row in rows.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows and their duplicate counts match, ignoring order and floating-point rounding."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_row_sort_key) for side in (rows, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of running the query in DuckDB."""
    with create_duckdb_connection(data_dir) as connection:
        expected = connection.sql(query)
        assert result_df.columns == expected.columns
        actual_types = [
            _SQL_TYPES.get(dtype, dtype.upper()) for _, dtype in result_df.dtypes
        ]
        assert actual_types == [str(sql_type) for sql_type in expected.types]
        assert_same_rows(result_df, expected.fetchall())


def list_part_files(directory: str | Path) -> list[Path]:
    return sorted(Path(directory).rglob("part-*"))


def read_output_text(directory: str | Path) -> str:
    """Return the contents of the directory's part files, concatenated in path order."""
    return "".join(
        path.read_text(encoding="utf-8") for path in list_part_files(directory)
    )


def _build_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    column_types = {
        name: _ARROW_TYPES[sql_type]
        for name, sql_type in map(str.split, schema.split(","))
    }
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(column_types))


def _row_sort_key(row: tuple) -> tuple:
    exact_key = [
        (0, 0) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    float_key = [
        float(f"{value:.9g}") if isinstance(value, float) else -math.inf
        for value in row
    ]
    return exact_key, float_key


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
