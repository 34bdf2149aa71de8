"""Inference of a movie's genre from the other movies its raters have rated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.catalog import movie_genres, distinct_movie_ids
from reeltally.operators.ordering import top_n_per_group
from reeltally.operators.skew import balanced_join
from reeltally.operators.votes import distinct_links
from reeltally.sources.scratch import Workspace, materialize

# Smoothing term added to each user's total genre count, so that one or two ratings do not
# produce a strong genre preference.
_DAMPING = 3

# Votes are scaled to integers so that their sum does not depend on row order.
_VOTE_SCALE = 1_000_000


def predict_genres(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a `predicted_genre` for each movie in the (user, movie) `pairs` but not in `labels`.

    Each user votes for genres in proportion to how often they rate them. Movies whose raters have
    no labeled ratings fall back to the most common genre.
    """
    with Workspace(pairs.sparkSession) as workspace:
        pairs, labels = workspace.save(pairs), workspace.save(labels)
        user_genre_counts = (
            balanced_join(pairs, labels, "movie_id").groupBy("user_id", "genre").count()
        )
        user_genre_counts = workspace.save(user_genre_counts)
        totals = user_genre_counts.groupBy("user_id").agg(F.sum("count").alias("total"))
        vote = F.floor(F.col("count") / (F.col("total") + _DAMPING) * _VOTE_SCALE)
        votes = user_genre_counts.join(totals, "user_id").select(
            "user_id", "genre", vote.alias("vote")
        )

        unlabeled = workspace.save(
            balanced_join(pairs, distinct_movie_ids(labels), "movie_id", "left_anti")
        )
        genre_scores = (
            balanced_join(unlabeled, votes, "user_id")
            .groupBy("movie_id", "genre")
            .agg(F.sum("vote").alias("votes"))
        )
        top_genres = top_n_per_group(
            genre_scores, "movie_id", [F.desc("votes"), "genre"], 1
        )
        most_common = (
            labels.groupBy("genre").count().orderBy(F.desc("count"), "genre").limit(1)
        )
        genre = F.coalesce("genre", most_common.select("genre").scalar())
        return materialize(
            unlabeled.groupBy("movie_id")
            .agg(F.count("*").alias("rater_count"))
            .join(top_genres, "movie_id", "left")
            .select("movie_id", "rater_count", genre.alias("predicted_genre"))
        )


def infer_missing_genres(
    movies: DataFrame, ratings: DataFrame, holdout_modulus: int = 3
) -> DataFrame:
    """Predict genres for unlabeled movies (`role` 'missing') and a labeled holdout set ('test').

    Genres are held out for movies whose id is a multiple of `holdout_modulus`, so that the model's
    accuracy can be evaluated on them.
    """
    genres = movie_genres(movies)
    is_holdout = F.col("movie_id") % holdout_modulus == 0
    holdout_movies = distinct_movie_ids(genres.filter(is_holdout)).withColumn(
        "role", F.lit("test")
    )
    return (
        predict_genres(distinct_links(ratings), genres.filter(~is_holdout))
        .join(holdout_movies, "movie_id", "left")
        .fillna("missing", ["role"])
        .select("movie_id", "role", "rater_count", "predicted_genre")
    )
