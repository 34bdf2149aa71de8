"""Leave-last-out split that holds out each active user's latest row."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.operators.skew import SALT, find_hot_keys, add_salt
from reeltally.operators.votes import USER_MOVIE_KEY
from reeltally.sources.scratch import materialize


def split_leave_last_out(
    pairs: DataFrame, min_movies: int = 5, judged_by: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split rows that are unique per user and movie into (training, holdout) sets.

    For each user with at least `min_movies`, hold out the last row by `rated_at`, then `movie_id`.
    Only the last row per user (or per salt bucket for hot keys) is a candidate, so all other rows
    skip the join. If `pairs` is expensive to compute, pass an upstream table as `judged_by` to
    detect hot keys from it instead.
    """
    source = pairs if judged_by is None else judged_by
    hot_keys = find_hot_keys(source.dropna(subset="user_id"), ["user_id"])
    salted, keys = (
        (pairs, ["user_id"])
        if hot_keys.isEmpty()
        else (add_salt(pairs, hot_keys), ["user_id", SALT])
    )
    window = Window.partitionBy(*keys).orderBy("rated_at", "movie_id")
    is_last = F.isnull(F.lead(F.lit(True)).over(window))
    partition_size = F.when(is_last, F.row_number().over(window)).alias("_length")
    flagged = materialize(salted.select(*pairs.columns, partition_size))
    earlier_rows = flagged.filter(F.isnull("_length"))
    candidates = flagged.filter(F.isnotnull("_length"))

    other_cols = [
        name for name in pairs.columns if name not in (*USER_MOVIE_KEY, "rated_at")
    ]
    latest = F.max(F.struct("rated_at", "movie_id", *other_cols)).alias("latest")
    user_stats = candidates.groupBy("user_id").agg(
        F.sum("_length").alias("movies"), latest
    )
    holdout_df = materialize(
        user_stats.filter(F.col("movies") >= min_movies).select("user_id", "latest.*")
    )
    return (
        candidates.join(holdout_df, USER_MOVIE_KEY, "left_anti")
        .unionByName(earlier_rows)
        .drop("_length"),
        holdout_df,
    )
