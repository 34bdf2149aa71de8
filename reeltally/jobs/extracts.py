"""Tables derived from the large dataset for analysts and test runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.ratings import TOP_RATED_THRESHOLDS, Thresholds, has_user_id
from reeltally.operators.catalog import (
    distinct_movie_ids,
    filter_reviewed_movies,
    join_ratings_to_catalog,
    with_title,
)
from reeltally.operators.skew import balanced_join
from reeltally.operators.totals import aggregate_by_movie
from reeltally.operators.votes import latest_votes
from reeltally.sources.filesystem import fail_if_exists
from reeltally.sources.scratch import write_parquet
from reeltally.sources.versions import VersionedFolder

_HASH_RANGE = 1 << 32


def write_ratings_with_titles(
    movies: DataFrame, ratings: DataFrame, folder: str
) -> DataFrame:
    """Overwrite the table in `folder` with all ratings joined to their titles, and read it back."""
    with VersionedFolder(ratings.sparkSession, folder).commit() as version:
        return version.write("titled_ratings", join_ratings_to_catalog(movies, ratings))


def write_latest_votes(ratings: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table in `folder` with the latest vote per user and movie, and read it back."""
    with VersionedFolder(ratings.sparkSession, folder).commit() as version:
        return version.write("votes", latest_votes(ratings))


def top_rated_by_votes(
    movies: DataFrame,
    ratings: DataFrame,
    votes: DataFrame,
    thresholds: Thresholds = TOP_RATED_THRESHOLDS,
) -> DataFrame:
    """Return the top-rated movies based on `votes`, with the number of ratings dropped for each."""
    top_rated = aggregate_by_movie(votes).filter(thresholds.passed())
    top_rated = top_rated.select(
        "movie_id", "avg_rating", F.col("review_count").alias("vote_count")
    )
    review_counts = aggregate_by_movie(ratings).select("movie_id", "review_count")
    dropped_rows = (F.col("review_count") - F.col("vote_count")).alias("dropped_rows")
    enriched = with_title(top_rated.join(review_counts, "movie_id"), movies)
    return enriched.select(
        "movie_id", "title", "avg_rating", "vote_count", dropped_rows
    )


def write_sample(
    movies: DataFrame,
    ratings: DataFrame,
    folder: str,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Sample a fraction of users and write all their ratings and rated movies to a new data folder.

    Users are sampled by hashing the seed and user id, which needs no shuffle and is independent of
    row order and partitioning. Returns the sampled ratings with a `listed` flag indicating whether
    the movie is in the catalog.
    """
    fail_if_exists(ratings.sparkSession, folder)
    is_sampled = (
        F.pmod(F.xxhash64(F.lit(seed), "user_id"), _HASH_RANGE) < fraction * _HASH_RANGE
    )
    sampled = write_parquet(
        ratings.filter(has_user_id() & is_sampled), f"{folder}/ratings.parquet"
    )
    catalog = write_parquet(
        filter_reviewed_movies(movies, sampled), f"{folder}/movies.parquet"
    )
    catalog_ids = distinct_movie_ids(catalog).withColumn("listed", F.lit(True))
    flagged = balanced_join(sampled, catalog_ids, "movie_id", "left").fillna(
        False, ["listed"]
    )
    return flagged.select(*ratings.columns, "listed")
