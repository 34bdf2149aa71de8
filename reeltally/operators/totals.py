"""Additive rating totals that can be rolled up without averaging averages.

`review_count` counts rows, `score_count` counts non-null ratings, and `rating_sum` sums them.
Partial aggregation runs before the shuffle, so even a hot movie shuffles only one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.ratings import has_movie_id, mean_rating

TOTALS_COLUMNS = ("review_count", "score_count", "rating_sum")
TOTALS_SCHEMA = "review_count BIGINT, score_count BIGINT, rating_sum DOUBLE"


def rating_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute totals from rating rows."""
    return [
        F.count("*").alias("review_count"),
        F.count("rating").alias("score_count"),
        F.sum("rating").alias("rating_sum"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll totals up to a coarser grain."""
    return [F.sum(name).alias(name) for name in TOTALS_COLUMNS]


def pooled_mean() -> Column:
    """Return the aggregate expression that computes the overall `avg_rating` from totals."""
    return mean_rating(F.sum("rating_sum"), F.sum("score_count"))


def aggregate_by_movie(ratings: DataFrame, *periods: str | Column) -> DataFrame:
    """Compute totals and `avg_rating` per rated movie id, also grouping by any `periods`."""
    totals = (
        ratings.filter(has_movie_id())
        .groupBy("movie_id", *periods)
        .agg(*rating_aggregates())
    )
    return totals.select("*", mean_rating())
