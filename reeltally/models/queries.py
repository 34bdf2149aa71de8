"""Queries that train and apply each model with default settings on a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.models import cold_start, fake_raters, genre_inference
from reeltally.models.forecast import forecast_reviews
from reeltally.models.rating_prediction import predict_latest_votes
from reeltally.models.recommender import recommend_with_holdout
from reeltally.models.taste_segments import build_taste_segments
from reeltally.plans.reports import top_rated_by_movie
from reeltally.sources.tables import read_table, read_tables


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted rating for each active user's latest vote."""
    return predict_latest_votes(read_table(spark, data_dir, "ratings"))


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten movies per active user and flag whether the user rated each one next."""
    return recommend_with_holdout(read_table(spark, data_dir, "ratings"))


def rater_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active users into eight segments by the genres they rate."""
    return build_taste_segments(*read_tables(spark, data_dir, "movies", "ratings"))


def cold_start_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an average rating from genres for each movie with too few reviews."""
    return cold_start.cold_start_scores(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def infer_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict genres for unlabeled movies and for a labeled holdout set."""
    return genre_inference.infer_missing_genres(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def forecast_movie_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual 90-day review counts for each movie with enough reviews."""
    return forecast_reviews(read_table(spark, data_dir, "ratings"))


def fake_rater_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each account is to be fake, from rapid, extreme and coordinated voting."""
    return fake_raters.score_fake_raters(read_table(spark, data_dir, "ratings"))


def top_rated_without_fakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated list by movie id, excluding accounts that are very likely fake."""
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    return top_rated_by_movie(movies, fake_raters.drop_fake_raters(ratings))
