"""Supporting analysis for the reports: per-movie statistics, distributions and threshold sensitivity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.ratings import (
    MIN_RATING,
    TOP_RATED_THRESHOLDS,
    Thresholds,
    has_movie_id,
    mean_rating,
    is_rating_in_range,
)
from reeltally.operators.catalog import with_title
from reeltally.operators.ordering import with_row_number, with_running_totals
from reeltally.operators.quantiles import value_at, cumulative_value_counts
from reeltally.operators.totals import (
    TOTALS_COLUMNS,
    aggregate_by_movie,
    pooled_mean,
    rating_aggregates,
)
from reeltally.sources.scratch import materialize

SWEEP_COUNT_THRESHOLDS = (0, 5, 10, 25, 50, 100, 1000)
SWEEP_AVERAGE_THRESHOLDS = (3.0, 3.5, 4.0, 4.25, 4.5)

_HALF_STARS = range(1, 11)


def movie_rating_stats(
    ratings: DataFrame, thresholds: Thresholds = TOP_RATED_THRESHOLDS
) -> DataFrame:
    """Return each rated movie's count, sum, mean and distinct rater count, with a flag per threshold."""
    rater_count = F.count_distinct("user_id").alias("rater_count")
    stats = (
        ratings.filter(has_movie_id())
        .groupBy("movie_id")
        .agg(*rating_aggregates(), rater_count)
    )
    return stats.select(
        "movie_id", *TOTALS_COLUMNS, mean_rating(), "rater_count"
    ).withColumns(
        {
            "enough_reviews": thresholds.enough_reviews(),
            "high_average": thresholds.high_average(),
        }
    )


def threshold_sweep(
    ratings: DataFrame,
    count_thresholds: Sequence[int] = SWEEP_COUNT_THRESHOLDS,
    average_thresholds: Sequence[float] = SWEEP_AVERAGE_THRESHOLDS,
) -> DataFrame:
    """Count top-rated movies and their reviews for every threshold combination in a single pass."""

    def explode_thresholds(df: DataFrame) -> DataFrame:
        exploded = df.withColumn(
            "count_above", F.explode(F.lit(sorted(set(count_thresholds))))
        )
        return exploded.withColumn(
            "average_above", F.explode(F.lit(sorted(set(average_thresholds))))
        )

    top_rated = explode_thresholds(aggregate_by_movie(ratings)).filter(
        "review_count > count_above AND avg_rating > average_above"
    )
    # Placeholder rows with a null movie_id preserve the combinations that no movie passes.
    threshold_grid = explode_thresholds(ratings.sparkSession.range(1))
    return (
        top_rated.unionByName(threshold_grid, allowMissingColumns=True)
        .groupBy("count_above", "average_above")
        .agg(
            F.count("movie_id").alias("movie_count"),
            F.zeroifnull(F.sum("review_count")).alias("review_count"),
        )
    )


def movie_score_spread(
    ratings: DataFrame, thresholds: Thresholds = TOP_RATED_THRESHOLDS
) -> DataFrame:
    """Compute exact quartiles, standard deviation and a half-star histogram per movie with enough reviews."""
    value_counts = cumulative_value_counts(
        ratings.filter(has_movie_id() & is_rating_in_range()), "movie_id", "rating"
    )
    rating = F.col("rating")
    frequency = F.col("copies")

    def quantile(probability: float) -> Column:
        position = (F.col("value_count") - 1) * probability + 1
        lower = value_at("rating", F.floor(position))
        upper = value_at("rating", F.ceil(position))
        return lower + (upper - lower) * (position % 1)

    # Center ratings before squaring so that a small variance is not lost to floating-point error.
    sum_of_squares = F.sum(frequency * (rating - F.col("value_mean")) ** 2)
    stddev = F.sqrt(F.try_divide(sum_of_squares, F.col("value_count") - 1))
    bin_counts = [
        F.sum(F.when(F.ceil(rating * 2) == k, frequency).otherwise(0))
        for k in _HALF_STARS
    ]
    stats = (
        value_counts.filter(thresholds.enough_reviews("value_count"))
        .groupBy("movie_id", "value_count")
        .agg(
            quantile(0.25).alias("lower_quartile"),
            quantile(0.5).alias("median_rating"),
            quantile(0.75).alias("upper_quartile"),
            F.when(F.count("*") > 1, stddev).otherwise(0.0).alias("stddev_rating"),
            F.array(*bin_counts).alias("histogram"),
        )
    )
    return stats.withColumnRenamed("value_count", "score_count")


def top_rated_margins(
    movies: DataFrame, ratings: DataFrame, thresholds: Thresholds = TOP_RATED_THRESHOLDS
) -> DataFrame:
    """Measure how close each top-rated movie is to failing the average threshold.

    `standard_error` is the standard error of its mean, null for a single rating. `pans_to_drop` is
    the minimum number of additional `MIN_RATING` ratings that would remove it from the list.
    """
    standard_error = (F.stddev("rating") / F.sqrt(F.count("rating"))).alias(
        "standard_error"
    )
    totals = (
        ratings.filter(has_movie_id())
        .groupBy("movie_id")
        .agg(*rating_aggregates(), standard_error)
    )
    top_rated = totals.select("*", mean_rating()).filter(thresholds.passed())
    margin = F.col("rating_sum") - F.col("score_count") * thresholds.average_above
    loss_per_min_rating = F.lit(thresholds.average_above - MIN_RATING)
    ratings_needed = F.when(
        loss_per_min_rating > 0, F.ceil(margin / loss_per_min_rating)
    ).alias("pans_to_drop")
    return with_title(top_rated, movies).select(
        "movie_id",
        "title",
        "avg_rating",
        "review_count",
        "standard_error",
        ratings_needed,
    )


def weighted_top_rated(
    movies: DataFrame,
    ratings: DataFrame,
    prior_votes: int = 10,
    thresholds: Thresholds = TOP_RATED_THRESHOLDS,
) -> DataFrame:
    """Return top-rated movies in ascending order of Bayesian average (`weighted_rating`).

    No count threshold is applied. Instead, each movie gets `prior_votes` extra votes at the global
    mean, which limits the effect of a few high ratings.
    """
    totals = materialize(aggregate_by_movie(ratings.filter(is_rating_in_range())))
    global_mean = totals.agg(pooled_mean()).scalar()
    weighted_rating = (F.col("rating_sum") + global_mean * prior_votes) / (
        F.col("score_count") + prior_votes
    )
    top_rated = totals.withColumn("weighted_rating", weighted_rating)
    top_rated = top_rated.filter(thresholds.high_average("weighted_rating"))
    output_cols = ["title", "weighted_rating", "avg_rating", "score_count"]
    report = with_title(top_rated, movies).select("movie_id", *output_cols)
    ranked = with_row_number(report, "weighted_rating", "title", "movie_id")
    return ranked.select("movie_id", "place", *output_cols)


def popularity_long_tail(ratings: DataFrame) -> DataFrame:
    """Count movies per review count, with cumulative movie and review shares at or above that count."""
    histogram = (
        aggregate_by_movie(ratings)
        .groupBy("review_count")
        .agg(F.count("*").alias("movie_count"))
    )
    metrics = {
        "movies_at_least": F.col("movie_count"),
        "reviews_at_least": F.col("movie_count") * F.col("review_count"),
    }
    histogram = materialize(histogram)
    total_movies, total_reviews = (
        histogram.agg(F.sum(metric)).scalar() for metric in metrics.values()
    )
    return with_running_totals(histogram, [], [F.desc("review_count")], metrics).select(
        "review_count",
        "movie_count",
        "movies_at_least",
        (F.col("movies_at_least") / total_movies).alias("movie_share"),
        (F.col("reviews_at_least") / total_reviews).alias("review_share"),
    )
