"""Top-rated list changes and late-arrival metrics for each delivery of the rating feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.ratings import TOP_RATED_THRESHOLDS, Thresholds, mean_rating
from reeltally.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    has_valid_timestamp,
)
from reeltally.operators.catalog import with_title
from reeltally.operators.quantiles import value_at, cumulative_value_counts
from reeltally.operators.totals import aggregate_by_movie


def top_rated_changes(
    movies: DataFrame,
    ratings: DataFrame,
    feed: DataFrame,
    thresholds: Thresholds = TOP_RATED_THRESHOLDS,
) -> DataFrame:
    """Return the movies that entered or left the top-rated list with each delivery.

    `ratings` is the baseline; withdrawals are ignored. The feed is pre-aggregated to one row per
    movie and delivery before the window is applied.
    """
    delivery_totals = aggregate_by_movie(
        feed.filter(~F.col("withdrawn")), "delivery_no"
    )
    increments = delivery_totals.unionByName(
        aggregate_by_movie(ratings), allowMissingColumns=True
    )
    cumulative_window = Window.partitionBy("movie_id").orderBy(
        F.asc_nulls_first("delivery_no")
    )
    running_totals = increments.select(
        "movie_id",
        "delivery_no",
        F.sum("review_count").over(cumulative_window).alias("review_count"),
        mean_rating(
            F.sum("rating_sum").over(cumulative_window),
            F.sum("score_count").over(cumulative_window),
        ),
    )
    is_top_rated = thresholds.passed()
    changes = (
        running_totals.withColumn(
            "was_listed", F.lag(is_top_rated, 1, False).over(cumulative_window)
        )
        .filter(F.isnotnull("delivery_no") & (is_top_rated != F.col("was_listed")))
        .withColumn("movement", F.when(is_top_rated, "entered").otherwise("left"))
    )
    return with_title(changes, movies).select(
        "movie_id", "delivery_no", "movement", "title", "review_count", "avg_rating"
    )


def feed_lateness(feed: DataFrame) -> DataFrame:
    """Compute early and late row counts and exact lag percentiles per delivery."""
    lag = F.col("lag")
    feed_with_lag = feed.withColumn(
        "lag", F.when(has_valid_timestamp(), F.col("received_at") - F.col("rated_at"))
    )
    counts = feed_with_lag.groupBy("delivery_no").agg(
        F.count("*").alias("row_count"),
        F.count_if(lag.isNull()).alias("undated_rows"),
        F.count_if(lag < 0).alias("early_rows"),
        F.count_if(lag > SECONDS_PER_HOUR).alias("over_hour_rows"),
        F.count_if(lag > SECONDS_PER_DAY).alias("over_day_rows"),
    )
    percentiles = [
        value_at("lag", F.ceil(F.col("value_count") * percent / 100)).alias(name)
        for name, percent in {"median_lag": 50, "p95_lag": 95, "max_lag": 100}.items()
    ]
    lag_stats = (
        cumulative_value_counts(feed_with_lag, "delivery_no", "lag")
        .groupBy("delivery_no")
        .agg(*percentiles)
    )
    return counts.join(lag_stats, "delivery_no", "left")
