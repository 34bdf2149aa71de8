"""Reproduce both legacy reports, including their quirks, for comparison with archived files.

Both sort titles by UTF-16 code unit, leave doubled quotes as they are, and deduplicate rows by
sort key. The top-rated report also includes the genres in the title.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.fields import (
    as_integer,
    as_score,
    split_plain,
    strip_outer_quotes,
)
from reeltally.functions.ratings import TOP_RATED_THRESHOLDS, has_movie_id
from reeltally.functions.titles import utf16_order
from reeltally.operators.compare import bag_difference
from reeltally.operators.ordering import greatest_per_key
from reeltally.operators.totals import aggregate_by_movie
from reeltally.sources.csv_records import RATINGS_CSV, is_data_line
from reeltally.sources.lines import compute_once
from reeltally.sources.report_files import (
    POPULARITY_REPORT,
    TOP_RATED_REPORT,
    ReportLayout,
    read_report,
    write_sorted_report,
)

# Captures the text between the first comma and the next unquoted comma.
_SECOND_FIELD_PATTERN = r'\A[^,]*+,((?:[^",]++|"[^"]*+")*+)'


def write_legacy_popularity(
    movie_lines: DataFrame,
    rating_lines: DataFrame,
    folder: str,
    single_file: bool = True,
) -> None:
    """Write each reviewed movie's review count and title to a new folder, as one file by default."""
    has_balanced_quotes = F.regexp_count("line", F.lit('"')) % 2 == 0
    title = F.when(
        has_balanced_quotes, F.regexp_extract("line", _SECOND_FIELD_PATTERN, 1)
    )
    totals = aggregate_by_movie(_parse_ratings(rating_lines))
    _write(
        totals,
        _parse_titles(movie_lines, title),
        POPULARITY_REPORT,
        folder,
        single_file,
    )


def write_legacy_top_rated(
    movie_lines: DataFrame, rating_lines: DataFrame, folder: str
) -> None:
    """Write the top-rated movies to one file, using all text after the movie id as the label."""
    label = F.get(split_plain(F.col("line"), limit=2), 1)
    totals = aggregate_by_movie(
        _parse_ratings(rating_lines).filter(F.isnotnull("rating"))
    )
    labels = _parse_titles(movie_lines, label)
    _write(
        totals.filter(TOP_RATED_THRESHOLDS.passed()),
        labels,
        TOP_RATED_REPORT,
        folder,
        single_file=True,
    )


def compare_reports(
    spark: SparkSession, layout: ReportLayout, archived_path: str, current_path: str
) -> DataFrame:
    """Return rows whose occurrence counts differ between two saved reports, ignoring row order."""
    archived, current = (
        read_report(spark, layout, path) for path in (archived_path, current_path)
    )
    return bag_difference(archived, current, sides=("archived", "current"))


def _parse_ratings(lines: DataFrame) -> DataFrame:
    fields = split_plain(F.col("line"))
    column_exprs = {
        "movie_id": as_integer(F.get(fields, 1)),
        "rating": as_score(F.get(fields, 2)),
    }
    return compute_once(lines.filter(is_data_line(RATINGS_CSV)), column_exprs)


def _parse_titles(lines: DataFrame, raw_title: Column) -> DataFrame:
    movie_id = as_integer(F.substring_index("line", ",", 1))
    title = F.col("title")
    return (
        compute_once(
            lines, {"movie_id": movie_id, "title": strip_outer_quotes(raw_title)}
        )
        .filter(has_movie_id() & (title != "") & ~title.contains("\t"))
        .groupBy("movie_id")
        .agg(F.max_by(title, utf16_order(title)).alias("title"))
    )


def _write(
    totals: DataFrame,
    titles: DataFrame,
    layout: ReportLayout,
    folder: str,
    single_file: bool,
) -> None:
    report = (
        totals.join(titles, "movie_id", "left")
        .fillna("", ["title"])
        .select(*layout.columns)
    )
    metric_column = layout.order[0]
    deduplicated = greatest_per_key(report, [metric_column, "title"], ["review_count"])
    sort_keys = [metric_column, utf16_order(F.col("title"))]
    write_sorted_report(
        deduplicated, layout, folder, single_file=single_file, order=sort_keys
    )
