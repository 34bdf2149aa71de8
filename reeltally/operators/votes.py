"""Deduplicate and aggregate ratings to one row per user and movie."""

from pyspark.sql import DataFrame

from reeltally.functions.ratings import has_both_ids, is_like, is_rating_in_range
from reeltally.operators.ordering import greatest_per_key
from reeltally.operators.skew import repartition_evenly
from reeltally.operators.totals import rating_aggregates
from reeltally.sources.tables import RATING_COLUMNS

USER_MOVIE_KEY = ["user_id", "movie_id"]


def repartition_by_user(ratings: DataFrame) -> DataFrame:
    """Drop ratings with a null id and repartition by user into partitions of bounded size.

    Aggregating by user or (user, movie) needs no further shuffle, unless a user has too many rows
    for one partition.
    """
    return repartition_evenly(ratings.filter(has_both_ids()), ["user_id"])


def distinct_links(ratings: DataFrame) -> DataFrame:
    """Return the distinct non-null (user, movie) pairs, regardless of rating."""
    return ratings.filter(has_both_ids()).select(*USER_MOVIE_KEY).distinct()


def distinct_likes(ratings: DataFrame) -> DataFrame:
    """Return the distinct (user, movie) pairs with any rating of four to five stars."""
    return distinct_links(ratings.filter(is_like()))


def latest_votes(ratings: DataFrame) -> DataFrame:
    """Return the latest in-range rating per user and movie, breaking ties by highest rating."""
    valid_ratings = ratings.filter(has_both_ids() & is_rating_in_range()).select(
        *RATING_COLUMNS
    )
    return greatest_per_key(valid_ratings, USER_MOVIE_KEY, ["rated_at", "rating"])


def aggregate_by_user_movie(ratings: DataFrame) -> DataFrame:
    """Aggregate in-range ratings into `score_count` and `rating_sum` per user and movie."""
    valid_ratings = ratings.filter(has_both_ids() & is_rating_in_range())
    return (
        valid_ratings.groupBy(*USER_MOVIE_KEY)
        .agg(*rating_aggregates())
        .drop("review_count")
    )
