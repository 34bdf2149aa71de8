"""The popularity and top-rated reports, each aggregated by movie id and by title.

Reports by id keep movies missing from the catalog, with the title '', and keep movies that share a
title separate. Reports by title drop the unmatched ratings and combine movies that share a title.
All four are returned in report order.
"""

from pyspark.sql import DataFrame

from reeltally.functions.ratings import TOP_RATED_THRESHOLDS, Thresholds
from reeltally.operators.catalog import aggregate_by_title, with_title
from reeltally.operators.ordering import with_row_number
from reeltally.operators.totals import aggregate_by_movie
from reeltally.sources.report_files import (
    POPULARITY_REPORT,
    TOP_RATED_REPORT,
    ReportLayout,
)


def popularity_by_movie(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the review count for each reviewed movie id, in ascending order of count."""
    return _build_movie_report(aggregate_by_movie(ratings), movies, POPULARITY_REPORT)


def popularity_by_title(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the review count for each reviewed title, in ascending order of count."""
    return _build_title_report(
        aggregate_by_title(aggregate_by_movie(ratings), movies), POPULARITY_REPORT
    )


def top_rated_by_movie(
    movies: DataFrame, ratings: DataFrame, thresholds: Thresholds = TOP_RATED_THRESHOLDS
) -> DataFrame:
    """Return the movie ids that pass both thresholds, in ascending order of average rating."""
    return _build_movie_report(
        aggregate_by_movie(ratings).filter(thresholds.passed()),
        movies,
        TOP_RATED_REPORT,
    )


def top_rated_by_title(
    movies: DataFrame, ratings: DataFrame, thresholds: Thresholds = TOP_RATED_THRESHOLDS
) -> DataFrame:
    """Return the titles whose combined ratings pass both thresholds, in ascending order of average."""
    totals = aggregate_by_title(aggregate_by_movie(ratings), movies)
    return _build_title_report(totals.filter(thresholds.passed()), TOP_RATED_REPORT)


def _build_movie_report(
    totals: DataFrame, movies: DataFrame, layout: ReportLayout
) -> DataFrame:
    report = with_title(totals, movies).select("movie_id", *layout.columns)
    return with_row_number(report, *layout.order, "movie_id").select(
        "movie_id", "place", *layout.columns
    )


def _build_title_report(totals: DataFrame, layout: ReportLayout) -> DataFrame:
    return with_row_number(totals.select(*layout.columns), *layout.order)
