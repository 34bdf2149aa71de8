"""Popularity and average rating trends over time. Ratings without a valid timestamp are excluded.

Per-movie windows over days, weeks or months stay small regardless of popularity, because rows are
pre-aggregated to those periods and valid timestamps span at most 127 years.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.ratings import (
    TOP_RATED_THRESHOLDS,
    Thresholds,
    has_movie_id,
    has_user_id,
    mean_rating,
)
from reeltally.functions.times import (
    has_valid_timestamp,
    rated_day,
    rated_month,
    rated_week,
)
from reeltally.operators.catalog import with_title
from reeltally.operators.ordering import top_n_per_group, with_running_totals
from reeltally.operators.skew import balanced_join, repartition_evenly
from reeltally.operators.totals import (
    TOTALS_COLUMNS,
    aggregate_by_movie,
    rating_aggregates,
)
from reeltally.sources.scratch import materialize


def movie_monthly_trend(ratings: DataFrame) -> DataFrame:
    """Return each movie's monthly and cumulative metrics, and its monthly rank by review count.

    Ranks are derived from a histogram of review counts, which avoids sorting all of a month's
    movies in one partition. A month with n ratings has at most sqrt(2n) distinct counts.
    """
    month = rated_month().alias("month_start")
    monthly_totals = materialize(
        aggregate_by_movie(ratings.filter(has_valid_timestamp()), month)
    )

    rank_window = Window.partitionBy("month_start").orderBy(F.desc("review_count"))
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    rank_key = ["month_start", "review_count"]
    ranks = (
        monthly_totals.groupBy(*rank_key)
        .count()
        .select(*rank_key, rank.alias("month_rank"))
    )

    running_window = Window.partitionBy("movie_id").orderBy("month_start")
    total_avg = mean_rating(
        F.sum("rating_sum").over(running_window),
        F.sum("score_count").over(running_window),
    )
    return balanced_join(monthly_totals, materialize(ranks), rank_key).select(
        "movie_id",
        "month_start",
        "review_count",
        "avg_rating",
        F.sum("review_count").over(running_window).alias("total_count"),
        total_avg.alias("total_avg"),
        "month_rank",
    )


def top_rated_spells(
    ratings: DataFrame, thresholds: Thresholds = TOP_RATED_THRESHOLDS
) -> DataFrame:
    """Return the contiguous intervals in which each movie was top rated; `left_at` is null if ongoing.

    Ratings with the same timestamp (to the second) are applied together.
    """
    movie_time_key = ["movie_id", "rated_at"]
    valid_ratings = ratings.filter(has_movie_id() & has_valid_timestamp()).select(
        *movie_time_key, "rating"
    )
    per_second = aggregate_by_movie(
        repartition_evenly(valid_ratings, movie_time_key), "rated_at"
    ).drop("avg_rating")
    metrics = {f"total_{name}": F.col(name) for name in TOTALS_COLUMNS}
    running_totals = with_running_totals(
        per_second, ["movie_id"], ["rated_at"], metrics
    )

    previous_totals = {
        name: F.col(f"total_{name}") - F.zeroifnull(name) for name in TOTALS_COLUMNS
    }
    states = running_totals.select(
        "movie_id",
        "rated_at",
        F.col("total_review_count").alias("review_count"),
        mean_rating("total_rating_sum", "total_score_count"),
        previous_totals["review_count"].alias("count_before"),
        mean_rating(
            previous_totals["rating_sum"], previous_totals["score_count"]
        ).alias("avg_before"),
    )
    is_top_rated = thresholds.passed()
    state_changes = materialize(
        states.filter(is_top_rated != thresholds.passed("count_before", "avg_before"))
    )

    # A movie near the threshold can change state on every rating, so a plain window risks skew.
    entry_counter = {"spell": is_top_rated.cast("int")}
    numbered_changes = with_running_totals(
        state_changes, ["movie_id"], ["rated_at"], entry_counter
    )
    intervals = numbered_changes.groupBy("movie_id", "spell").agg(
        F.min(F.when(is_top_rated, F.col("rated_at"))).alias("entered_at"),
        F.min(F.when(~is_top_rated, F.col("rated_at"))).alias("left_at"),
        F.min(F.when(is_top_rated, F.col("review_count"))).alias("entry_count"),
        F.min(F.when(is_top_rated, F.col("avg_rating"))).alias("entry_avg"),
    )
    return intervals.filter(F.col("spell") > 0).drop("spell")


def trending_movies(
    movies: DataFrame, ratings: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each week's top `limit` movies by week-over-week review increase. Weeks start on Monday."""
    weekly_totals = aggregate_by_movie(
        ratings.filter(has_valid_timestamp()), rated_week().alias("week_start")
    )
    week_window = Window.partitionBy("movie_id").orderBy(F.unix_date("week_start"))
    previous_count = F.zeroifnull(
        F.sum("review_count").over(week_window.rangeBetween(-7, -7))
    )
    increase = F.col("review_count") - F.col("previous_count")
    trending = weekly_totals.withColumn("previous_count", previous_count).filter(
        increase > 0
    )
    order_by = [increase.desc(), F.desc("review_count"), "movie_id"]
    return with_title(
        top_n_per_group(trending, "week_start", order_by, limit), movies
    ).select(
        "week_start", "place", "movie_id", "title", "review_count", "previous_count"
    )


def rating_bursts(
    ratings: DataFrame,
    lookback_days: int = 28,
    burst_factor: int = 5,
    count_threshold: int = 10,
) -> DataFrame:
    """Detect daily spikes in a movie's review count.

    A day is a burst if its count exceeds both `count_threshold` and `burst_factor` times the daily
    mean over the previous `lookback_days`. `newcomer_count` is the number of those reviews from
    users on their first day of rating any movie.
    """
    valid_ratings = ratings.filter(has_movie_id() & has_valid_timestamp()).withColumn(
        "rated_day", rated_day()
    )
    movie_day_key = ["movie_id", "rated_day"]
    lookback_window = Window.partitionBy("movie_id").orderBy(F.unix_date("rated_day"))
    lookback_window = lookback_window.rangeBetween(-lookback_days, -1)
    prior_avg = mean_rating(
        F.sum("rating_sum").over(lookback_window),
        F.sum("score_count").over(lookback_window),
    )
    daily_stats = valid_ratings.groupBy(*movie_day_key).agg(*rating_aggregates())
    daily_stats = daily_stats.select(
        *movie_day_key,
        "review_count",
        F.zeroifnull(F.sum("review_count").over(lookback_window)).alias("prior_count"),
        mean_rating(),
        prior_avg.alias("prior_avg"),
    )
    review_count = F.col("review_count")
    is_burst = (review_count > count_threshold) & (
        review_count * lookback_days > F.col("prior_count") * burst_factor
    )
    bursts = materialize(daily_stats.filter(is_burst))

    user_ratings = valid_ratings.filter(has_user_id())
    user_first_days = user_ratings.groupBy("user_id").agg(
        F.min("rated_day").alias("rated_day")
    )
    burst_activity = balanced_join(
        user_ratings.select("user_id", *movie_day_key),
        bursts,
        movie_day_key,
        "left_semi",
    )
    burst_activity = materialize(
        burst_activity.groupBy("user_id", *movie_day_key).count()
    )
    newcomer_counts = (
        balanced_join(burst_activity, user_first_days, ["user_id", "rated_day"])
        .groupBy(*movie_day_key)
        .agg(F.sum("count").alias("newcomer_count"))
    )
    return bursts.join(newcomer_counts, movie_day_key, "left").fillna(
        0, ["newcomer_count"]
    )
