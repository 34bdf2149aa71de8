"""Layouts, parsers and a writer for the movie and rating CSV files.

Every record is one line, so files are splittable across tasks and a malformed line never affects
adjacent records. The three parsers differ in strictness:

- `parse_and_validate_records` validates every field and reports the error for each invalid line.
- `parse_required_fields` validates only the fields that a report uses.
- `parse_positional_records` converts invalid values to null, like an external table over text files.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.fields import (
    as_double,
    as_integer,
    as_score,
    as_text,
    split_record,
)
from reeltally.sources.lines import GZIP_OPTIONS, compute_once, read_lines


@dataclass(frozen=True)
class CsvLayout:
    """The schema of a CSV file: its header, and the column name and parser for each field."""

    header: tuple[str, ...]
    parsers: Mapping[str, Callable[[Column], Column]]

    @property
    def columns(self) -> list[str]:
        return list(self.parsers)

    @property
    def numbers(self) -> list[str]:
        return [name for name, parse in self.parsers.items() if parse is not as_text]

    def text(self, name: str) -> Column:
        """Return a field's raw text from the `fields` array, or null if the record is too short."""
        return F.get("fields", self.columns.index(name))


MOVIES_CSV = CsvLayout(
    header=("movieId", "title", "genres"),
    parsers={"movie_id": as_integer, "title": as_text, "genres": as_text},
)
RATINGS_CSV = CsvLayout(
    header=("userId", "movieId", "rating", "timestamp"),
    parsers={
        "user_id": as_integer,
        "movie_id": as_integer,
        "rating": as_score,
        "rated_at": as_integer,
    },
)
# Exported files may use scientific notation for very small and very large ratings.
EXPORTED_RATINGS_CSV = replace(
    RATINGS_CSV, parsers={**RATINGS_CSV.parsers, "rating": as_double}
)

# RFC 4180 options. By default, Spark escapes with a backslash and trims whitespace on write.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
GZIPPED_CSV_OPTIONS = {**CSV_OPTIONS, **GZIP_OPTIONS}


def is_data_line(layout: CsvLayout) -> Column:
    """Return a predicate that excludes empty lines and headers at any position in the file."""
    return (F.col("line") != "") & (
        F.substring_index("line", ",", 1) != layout.header[0]
    )


def scan_csv(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Read CSV data lines into typed columns, setting `problem` and `bad_line` for invalid records."""
    records = parse_and_validate_records(
        read_lines(spark, path).filter(is_data_line(layout)), layout
    )
    bad_line = F.when(F.isnotnull("problem"), F.col("line")).alias("bad_line")
    return records.select("file_name", *layout.columns, "problem", bad_line)


def parse_and_validate_records(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse and validate each line, adding the typed fields and a `problem` column.

    `problem` is the first failed check among 'quoting', 'field_count' and 'number'. All fields of
    an invalid line are null. An empty field is valid and parses to null.
    """
    numeric_errors = [
        F.isnull(name) & (layout.text(name) != "") for name in layout.numbers
    ]
    error_reason = (
        F.when(F.col("fields").isNull(), "quoting")
        .when(F.size("fields") != len(layout.columns), "field_count")
        .when(reduce(or_, numeric_errors), "number")
    )
    validated = _parse_fields(lines, layout, layout.columns).withColumn(
        "problem", error_reason
    )
    value_cols = [
        F.when(F.isnull("problem"), F.col(name)).alias(name) for name in layout.columns
    ]
    return validated.select(*lines.columns, *value_cols, "problem")


def parse_required_fields(
    lines: DataFrame, layout: CsvLayout, *field_names: str
) -> DataFrame:
    """Add the requested fields and a `problem` column, skipping empty lines and headers.

    `problem` is 'quoting', or the name of the first missing or malformed field. Text containing a
    tab counts as malformed, since reports cannot represent it. Other fields are not validated.
    """
    error_reason = F.when(F.col("fields").isNull(), "quoting")
    for name in field_names:
        error_reason = error_reason.when(F.col(name).isNull(), name)
        if name not in layout.numbers:
            error_reason = error_reason.when(F.col(name).contains("\t"), name)
    is_header = layout.text(layout.columns[0]).eqNullSafe(layout.header[0])
    records = _parse_fields(
        lines.filter(F.col("line") != ""), layout, list(field_names)
    ).filter(~is_header)
    return records.select(*lines.columns, *field_names, error_reason.alias("problem"))


def parse_positional_records(
    lines: DataFrame, layout: CsvLayout, *field_names: str
) -> DataFrame:
    """Parse the requested fields of non-empty, validly quoted lines; missing or malformed values are null."""
    records = _parse_fields(
        lines.filter(F.col("line") != ""), layout, list(field_names)
    )
    return records.filter(F.col("fields").isNotNull()).select(*field_names)


def write_csv(
    df: DataFrame, layout: CsvLayout, output_dir: str, gzipped: bool = False
) -> str:
    """Write UTF-8 CSV files, each with a header, to a new directory and return its path."""
    options = GZIPPED_CSV_OPTIONS if gzipped else CSV_OPTIONS
    df.select(*layout.columns).toDF(*layout.header).write.options(**options).csv(
        output_dir
    )
    return output_dir


def _parse_fields(
    lines: DataFrame, layout: CsvLayout, field_names: list[str]
) -> DataFrame:
    tokenized = compute_once(lines, {"fields": split_record(F.col("line"))})
    return compute_once(
        tokenized,
        {name: layout.parsers[name](layout.text(name)) for name in field_names},
    )
