"""Sequence analysis of the order in which users rate movies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.ratings import has_both_ids, coalesce_zero
from reeltally.functions.times import has_valid_timestamp
from reeltally.operators.ordering import with_running_totals
from reeltally.operators.skew import balanced_join
from reeltally.operators.votes import USER_MOVIE_KEY
from reeltally.sources.scratch import Workspace, materialize

_TRANSITION_KEY = ["movie_id", "next_id"]


def rated_next_movies(ratings: DataFrame, min_users: int = 3) -> DataFrame:
    """Return the movie-to-next-movie transitions made by at least `min_users` users.

    Only a user's first rating of each movie is considered. `reverse_count` counts transitions in
    the opposite direction, which reveals the order of a series. `share` is the pair's fraction of
    all transitions from the movie, and `lift` divides that by the fraction of all transitions that
    lead to the next movie.
    """
    with Workspace(ratings.sparkSession) as workspace:
        transitions = materialize(_count_transitions(ratings, workspace))
    total_transitions = transitions.agg(F.sum("user_count")).first()[0]
    outgoing_counts = transitions.groupBy("movie_id").agg(
        F.sum("user_count").alias("leaving")
    )
    incoming_counts = transitions.groupBy("next_id").agg(
        F.sum("user_count").alias("arriving")
    )

    frequent = transitions.filter(F.col("user_count") >= min_users)
    frequent = balanced_join(
        balanced_join(frequent, outgoing_counts, "movie_id"), incoming_counts, "next_id"
    )
    frequent = frequent.join(
        transitions.toDF("next_id", "movie_id", "reverse_count"),
        _TRANSITION_KEY,
        "left",
    )
    share = F.col("user_count") / F.col("leaving")
    lift = share / (F.col("arriving") / F.lit(total_transitions))
    return frequent.select(
        *_TRANSITION_KEY,
        "user_count",
        coalesce_zero("reverse_count"),
        share.alias("share"),
        lift.alias("lift")
    )


def _count_transitions(ratings: DataFrame, workspace: Workspace) -> DataFrame:
    """Count the users who made each transition between consecutively rated movies.

    Rows are numbered across balanced range partitions and self-joined on row number, so no user's
    history has to fit in a single task.
    """
    first_ratings = (
        ratings.filter(has_both_ids() & has_valid_timestamp())
        .groupBy(*USER_MOVIE_KEY)
        .agg(F.min("rated_at"))
    )
    first_ratings = workspace.save(first_ratings.toDF(*USER_MOVIE_KEY, "rated_at"))
    order_by = ["rated_at", "movie_id"]
    row_counter = {"place": F.lit(1)}
    history = with_running_totals(
        first_ratings, ["user_id"], order_by, row_counter, workspace.save
    )
    history = workspace.save(history.drop("rated_at"))
    next_movies = history.select(*USER_MOVIE_KEY, F.col("place") - 1).toDF(
        "user_id", "next_id", "place"
    )
    transitions = history.join(next_movies, ["user_id", "place"])
    return transitions.groupBy(*_TRANSITION_KEY).agg(F.count("*").alias("user_count"))
