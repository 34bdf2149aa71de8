"""Each step of the two reports as a standalone query on a data directory, for debugging results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions import fields
from reeltally.functions.ratings import TOP_RATED_THRESHOLDS
from reeltally.operators.catalog import (
    aggregate_by_title,
    join_ratings_to_catalog,
    with_sanitized_title,
    with_title,
)
from reeltally.operators.compare import bag_difference
from reeltally.operators.ordering import greatest_per_key
from reeltally.operators.totals import aggregate_by_movie
from reeltally.sources.csv_records import MOVIES_CSV, RATINGS_CSV, is_data_line
from reeltally.sources.lines import compute_once
from reeltally.sources.report_files import POPULARITY_REPORT, TOP_RATED_REPORT
from reeltally.sources.scratch import materialize
from reeltally.sources.tables import read_table, read_tables


def skip_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out empty lines and headers from the rating lines, at any position in the file."""
    return read_table(spark, data_dir, "rating_lines").filter(is_data_line(RATINGS_CSV))


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each rating line on its first three commas into strings; missing fields are null."""
    raw_cols = {name: _raw_rating_field(name) for name in RATINGS_CSV.columns}
    return (
        read_table(spark, data_dir, "rating_lines").withColumns(raw_cols).drop("line")
    )


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the split rating fields to numeric types; malformed values become null."""
    numeric_cols = {
        name: parse(F.col(name)) for name, parse in RATINGS_CSV.parsers.items()
    }
    return split_fields(spark, data_dir).withColumns(numeric_cols)


def split_quoted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each movie line on commas outside quotes and unquote; invalid quoting yields nulls."""
    lines = read_table(spark, data_dir, "movie_lines")
    text_cols = [
        fields.as_text(MOVIES_CSV.text(name)).alias(name) for name in MOVIES_CSV.columns
    ]
    tokenized = compute_once(lines, {"fields": fields.split_record(F.col("line"))})
    return tokenized.select(
        "file_name", "line_no", F.array_size("fields").alias("field_count"), *text_cols
    )


def strip_outer_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text after the id on each movie line, stripping one leading and one trailing quote."""
    label = fields.strip_outer_quotes(
        F.get(fields.split_plain(F.col("line"), limit=2), 1)
    )
    return (
        read_table(spark, data_dir, "movie_lines")
        .withColumn("label", label)
        .drop("line")
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the two ratings columns that the reports use."""
    return read_table(spark, data_dir, "ratings").select("movie_id", "rating")


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join each rating to every catalog row with the same movie id."""
    return join_ratings_to_catalog(*read_tables(spark, data_dir, "movies", "ratings"))


def count_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count for each rated movie id."""
    return _load_movie_totals(spark, data_dir).select("movie_id", "review_count")


def average_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating sum, mean and review count for each rated movie id."""
    return _load_movie_totals(spark, data_dir).select(
        "movie_id", "rating_sum", "avg_rating", "review_count"
    )


def count_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count for each title."""
    return _load_title_totals(spark, data_dir).select("title", "review_count")


def average_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and review count for each title, across all its ratings."""
    return _load_title_totals(spark, data_dir).select(*TOP_RATED_REPORT.columns)


def having_count_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter movies by the review count threshold only."""
    return average_by_movie(spark, data_dir).filter(
        TOP_RATED_THRESHOLDS.enough_reviews()
    )


def having_average_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter movies by the average rating threshold only."""
    return average_by_movie(spark, data_dir).filter(TOP_RATED_THRESHOLDS.high_average())


def join_keep_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each rated movie's totals to a single title, using '' if the catalog has none."""
    totals_with_title = with_title(
        _load_movie_totals(spark, data_dir), read_table(spark, data_dir, "movies")
    )
    return totals_with_title.select("movie_id", *TOP_RATED_REPORT.columns)


def collapse_equal_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on title and average, keeping the highest count as the legacy reports did."""
    totals = join_keep_orphans(spark, data_dir).drop("movie_id")
    return greatest_per_key(totals, ["title", "avg_rating"], ["review_count"])


def sort_by_count_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all rated movies in popularity report order."""
    totals = join_keep_orphans(spark, data_dir)
    return totals.orderBy(*POPULARITY_REPORT.order, "movie_id").select(
        *POPULARITY_REPORT.columns
    )


def sort_by_average_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all rated movies in top-rated report order."""
    totals = join_keep_orphans(spark, data_dir)
    return totals.orderBy(*TOP_RATED_REPORT.order, "movie_id").select(
        *TOP_RATED_REPORT.columns
    )


def format_result_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each rated movie as a line of the top-rated report."""
    totals_with_title = with_sanitized_title(
        _load_movie_totals(spark, data_dir), read_table(spark, data_dir, "movies")
    )
    return totals_with_title.select("movie_id", TOP_RATED_REPORT.line())


def reconcile_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that occur more often in one top-rated report than in the other."""
    movies = read_table(spark, data_dir, "movies")
    totals = materialize(_load_movie_totals(spark, data_dir))
    by_movie, by_title = (
        df.filter(TOP_RATED_THRESHOLDS.passed()).select(*TOP_RATED_REPORT.columns)
        for df in (with_title(totals, movies), aggregate_by_title(totals, movies))
    )
    return bag_difference(by_movie, by_title, sides=("by_movie", "by_title"))


def _raw_rating_field(name: str) -> Column:
    raw_fields = fields.split_plain(F.col("line"), limit=len(RATINGS_CSV.columns))
    return F.get(raw_fields, RATINGS_CSV.columns.index(name))


def _load_movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_by_movie(read_table(spark, data_dir, "ratings"))


def _load_title_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_by_title(
        _load_movie_totals(spark, data_dir), read_table(spark, data_dir, "movies")
    )
