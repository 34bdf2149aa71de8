"""Top-N recommendations: score the neighbors of each user's seeds, excluding rated movies."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.list_totals import (
    Measure,
    explode_and_aggregate,
    aggregate_and_filter,
)
from reeltally.operators.ordering import top_n_per_group
from reeltally.operators.skew import balanced_join, find_hot_keys

# Sentinel score for already rated movies: any sum that includes it stays at -inf.
_EXCLUDED_SCORE = float("-inf")


def top_unrated_movies(
    seeds: DataFrame,
    neighbors: DataFrame,
    rated: DataFrame,
    limit: int,
    extras: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """Return each user's top `limit` movies by summed `score`, then lowest id, ranked in `place`.

    `seeds` has `user_id` and the key columns of `neighbors`. `neighbors` has one row per key, with
    arrays of `movie_id` and `score`, and an integer array for each of the `extras`. `rated` has
    the (`user_id`, `movie_id`) pairs to exclude.

    Each user's candidates are aggregated in one task, which emits only the top movies. The few hot
    users are scored with a regular aggregation instead, which spreads them over all tasks.
    """
    extras = extras or {}
    measures = {"score": Measure("sum", ["score"]), **extras}
    exclusions = rated.select(
        "user_id",
        F.array("movie_id").alias("movie_id"),
        F.lit([_EXCLUDED_SCORE]).alias("score"),
        *[F.lit([0]).alias(name) for name in extras],
    )
    hot_users = F.broadcast(find_hot_keys(rated, ["user_id"]))

    def build_candidates(how: str) -> DataFrame:
        keys = seeds.drop("user_id").columns
        lists = balanced_join(
            seeds.join(hot_users, "user_id", how), neighbors, keys
        ).drop(*keys)
        return lists.unionByName(exclusions.join(hot_users, "user_id", how))

    def select_top_per_user(totals: pa.Table) -> pa.Table:
        order = [
            ("user_id", "ascending"),
            ("score", "descending"),
            ("movie_id", "ascending"),
        ]
        ordered = totals.sort_by(order)
        users = ordered["user_id"].to_numpy()
        return ordered.filter(
            np.arange(len(users)) - np.searchsorted(users, users) < limit
        )

    agg_args = ["user_id"], "movie_id", measures
    scored = aggregate_and_filter(
        build_candidates("left_anti"), *agg_args, select_top_per_user
    )
    if not hot_users.isEmpty():
        scored = scored.unionByName(
            explode_and_aggregate(build_candidates("left_semi"), *agg_args)
        )
    unrated = scored.filter(F.col("score") > _EXCLUDED_SCORE)
    return top_n_per_group(unrated, "user_id", [F.desc("score"), "movie_id"], limit)
