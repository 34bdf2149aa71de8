"""CSV-backed tables in a database of the session's catalog."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reeltally.sources.csv_records import (
    CSV_OPTIONS,
    EXPORTED_RATINGS_CSV,
    GZIPPED_CSV_OPTIONS,
    MOVIES_CSV,
    RATINGS_CSV,
    CsvLayout,
    parse_positional_records,
)
from reeltally.sources.filesystem import unique_name
from reeltally.sources.lines import read_lines_skipping_first


@dataclass(frozen=True)
class CsvTable:
    """A table's name, its schema, and the layout of its source CSV files."""

    name: str
    columns: Mapping[str, str]
    source: CsvLayout

    def records(self, lines_df: DataFrame) -> DataFrame:
        """Parse raw CSV lines into the table's columns."""
        return parse_positional_records(lines_df, self.source, *self.columns)


_MOVIE_COLUMN_TYPES = {"movie_id": "BIGINT", "title": "STRING"}
_REVIEW_COLUMN_TYPES = {
    "user_id": "BIGINT",
    "movie_id": "BIGINT",
    "rating": "DOUBLE",
    "rated_at": "BIGINT",
}

MOVIES_TABLE = CsvTable("movies", _MOVIE_COLUMN_TYPES, MOVIES_CSV)
REVIEWS_TABLE = CsvTable("reviews", _REVIEW_COLUMN_TYPES, RATINGS_CSV)
LARGE_MOVIES_TABLE = CsvTable("movies_large", _MOVIE_COLUMN_TYPES, MOVIES_CSV)
LARGE_REVIEWS_TABLE = CsvTable(
    "reviews_large", _REVIEW_COLUMN_TYPES, EXPORTED_RATINGS_CSV
)


class Warehouse:
    """A database whose tables can be queried in SQL as `<database>.<table>`."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_]+", database):
            raise ValueError(
                f"A database name has only letters, digits and '_': {database!r}"
            )
        self.spark = spark
        self.database = database

    def create(self, location: str | None = None) -> None:
        """Create the database unless it exists, by default in the session's warehouse folder."""
        location_clause = (
            f"LOCATION {_sql_string_literal(location)}" if location else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` {location_clause}"
        )

    def declare(self, table: CsvTable, folder: str) -> None:
        """Create an external CSV table over `folder`, or update its location if it exists."""
        name = self._qualified(table)
        location = _sql_string_literal(folder)
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            return
        columns = ", ".join(
            f"{column} {data_type}" for column, data_type in table.columns.items()
        )
        options = ", ".join(
            f"'{key}' {_sql_string_literal(value)}"
            for key, value in CSV_OPTIONS.items()
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}) USING csv OPTIONS ({options}) LOCATION {location}"
        )

    def load(self, table: CsvTable, path: str) -> None:
        """Replace the table's contents from raw files, skipping the first line of each.

        The rows are written to a new folder before the table location is switched. Readers never
        see a partial load, a failed load leaves the table unchanged, and files from earlier loads
        are retained. Because these accumulate, the files are gzipped.
        """
        database_location = self.spark.catalog.getDatabase(self.database).locationUri
        folder = f"{database_location}/{table.name}/{unique_name('load')}"
        df = table.records(read_lines_skipping_first(self.spark, path))
        df.write.options(**GZIPPED_CSV_OPTIONS).csv(folder)
        self.declare(table, folder)

    def read(self, table: CsvTable) -> DataFrame:
        """Read the table's latest load."""
        return self.spark.table(self._qualified(table))

    def _qualified(self, table: CsvTable) -> str:
        return f"`{self.database}`.`{table.name}`"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
