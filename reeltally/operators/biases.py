"""Decompose ratings into a global mean, a movie bias and a user bias."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.blocks import Arrays, NodeAggregation
from reeltally.operators.graph import BipartiteGraph
from reeltally.operators.totals import pooled_mean

# Convergence threshold, in stars, on the standard deviation of an iteration's offset changes.
TOLERANCE = 0.001


@dataclass(frozen=True)
class Biases:
    """`movies` has `movie_offset` and `users` has `user_offset`. `mean` is None without scores."""

    mean: float | None
    movies: DataFrame
    users: DataFrame


def fit_biases(
    graph: BipartiteGraph,
    movie_damping: float,
    user_damping: float,
    iterations: int | None = None,
    tolerance: float = TOLERANCE,
) -> Biases:
    """Fit biases by alternating least squares, starting with movies.

    Links must have `score_count` and `rating_sum`. Damping acts as that many extra ratings with
    zero offset, which shrinks estimates based on few ratings toward zero. If `iterations` is None,
    fitting runs until the standard deviation of the movie offset changes is below `tolerance`.
    The results belong to the workspace of `graph`.
    """
    if tolerance <= 0 or (iterations is not None and iterations < 1):
        raise ValueError(
            "Fitting takes a positive tolerance and at least one iteration"
        )
    mean = graph.rows.agg(pooled_mean()).first()[0]

    def compute_residuals(block: Arrays, offset_col: str = "user_offset") -> np.ndarray:
        return block["rating_sum"] - block["score_count"] * (mean + block[offset_col])

    user_offset = NodeAggregation(
        "user_offset",
        lambda block: (compute_residuals(block, "movie_offset"), block["score_count"]),
        lambda sums: sums[0] / (sums[1] + user_damping),
    )
    movie_offset = F.col("residual") / (F.col("score_count") + movie_damping)
    blocks = graph.blocks("score_count")

    def compute_offsets(sums: DataFrame) -> DataFrame:
        return graph.save(sums.select("movie_id", movie_offset.alias("movie_offset")))

    def refit(movies: DataFrame) -> DataFrame:
        return compute_offsets(
            blocks.exchange(movies, user_offset, residual=compute_residuals)
        )

    initial_residual = F.sum(
        F.col("rating_sum") - F.col("score_count") * F.lit(mean)
    ).alias("residual")
    score_count = F.sum("score_count").alias("score_count")
    movies = compute_offsets(
        graph.rows.groupBy("movie_id").agg(initial_residual, score_count)
    )
    for _ in range(1, iterations or 1):
        movies = refit(movies)
    converged = iterations is not None
    while not converged:
        previous, movies = movies, refit(movies)
        converged = _offset_change(previous, movies) < tolerance
    return Biases(mean, movies, blocks.near_values(movies, user_offset))


def _offset_change(previous: DataFrame, current: DataFrame) -> float:
    """Return the standard deviation of the changes in movie offsets.

    This ignores a uniform shift of all movies, which the user offsets absorb.
    """
    joined = current.join(previous.toDF("movie_id", "earlier"), "movie_id")
    return (
        joined.agg(F.stddev_pop(F.col("movie_offset") - F.col("earlier"))).first()[0]
        or 0.0
    )
