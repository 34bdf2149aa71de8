"""Rating prediction from the global mean plus movie and user biases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.ratings import clip_to_scale
from reeltally.models.holdout import split_leave_last_out
from reeltally.operators.biases import TOLERANCE, fit_biases
from reeltally.operators.graph import BipartiteGraph
from reeltally.operators.skew import balanced_join
from reeltally.operators.votes import USER_MOVIE_KEY, repartition_by_user, latest_votes
from reeltally.sources.scratch import materialize


def predict_scores(
    train_df: DataFrame,
    inference_df: DataFrame,
    tolerance: float = TOLERANCE,
    movie_damping: float = 2,
    user_damping: float = 4,
) -> DataFrame:
    """Fit on `train_df` and add `predicted` to the (`user_id`, `movie_id`) rows of `inference_df`.

    Unseen users and movies get a bias of zero, so every row has a prediction.
    """
    edges = train_df.select(
        *USER_MOVIE_KEY,
        F.lit(1).alias("score_count"),
        F.col("rating").alias("rating_sum")
    )
    with BipartiteGraph(edges) as graph:
        biases = fit_biases(graph, movie_damping, user_damping, tolerance=tolerance)
        with_biases = graph.save(
            balanced_join(inference_df, biases.movies, "movie_id", "left")
        )
        with_biases = balanced_join(with_biases, biases.users, "user_id", "left")
        score = (
            F.lit(biases.mean)
            + F.zeroifnull("movie_offset")
            + F.zeroifnull("user_offset")
        )
        return materialize(
            with_biases.select(
                *inference_df.columns, clip_to_scale(score).alias("predicted")
            )
        )


def predict_latest_votes(ratings: DataFrame) -> DataFrame:
    """Return each active user's latest vote with a prediction trained on the remaining votes."""
    train_df, holdout_df = split_leave_last_out(
        latest_votes(repartition_by_user(ratings)), judged_by=ratings
    )
    return predict_scores(train_df, holdout_df.select(*USER_MOVIE_KEY, "rating"))
