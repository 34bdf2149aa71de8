"""Next-period review count forecasts for movies with enough reviews.

The baseline (`pace`) is a movie's review rate over the second half of its history. Interest decays
after release, so this overestimates future counts, especially for newer movies. A correction factor
per age bucket is learned by backtesting the same forecast at several earlier cutoffs.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.ratings import TOP_RATED_THRESHOLDS, Thresholds, has_movie_id
from reeltally.functions.times import SECONDS_PER_DAY, has_valid_timestamp
from reeltally.sources.scratch import materialize

DEFAULT_CUTOFF = datetime(2023, 10, 1, tzinfo=UTC)

# Minimum lookback for measuring the review rate.
_MIN_SPAN_DAYS = 7

# Movie ages, in days, at which a new age bucket starts.
_AGE_BUCKET_BOUNDS = (45, 90, 180, 360, 720)

# Pseudocount that shrinks each age bucket's correction factor toward 1.
_PRIOR_REVIEWS = 30


def forecast_reviews(
    ratings: DataFrame,
    cutoff: datetime = DEFAULT_CUTOFF,
    horizon_days: int = 90,
    backtests: int = 3,
    thresholds: Thresholds = TOP_RATED_THRESHOLDS,
) -> DataFrame:
    """Forecast each movie's review count for the `horizon_days` starting at `cutoff`.

    Also returns the actual counts for that period and the preceding one. The forecast uses only
    ratings before the cutoff, and is the predicted median, which minimizes absolute error.
    """
    if cutoff.tzinfo is None:
        raise ValueError("The cut needs a time zone")
    snapshots = _build_cutoff_snapshots(ratings, cutoff, horizon_days, backtests)
    snapshots = materialize(
        snapshots.filter(thresholds.enough_reviews("reviews_before"))
    )

    factor = (F.sum("actual_count") + _PRIOR_REVIEWS) / (F.sum("pace") + _PRIOR_REVIEWS)
    factors = (
        snapshots.filter(F.col("cut") < 0)
        .groupBy("age_group")
        .agg(factor.alias("factor"))
    )
    expected = F.col("pace") * F.coalesce("factor", F.lit(1.0))
    # The median of a Poisson distribution is approximately floor(mean + 1/3).
    forecast = F.floor(expected + 1 / 3).cast("double")
    # Safe to broadcast: there is only one row per age bucket.
    current = snapshots.filter(F.col("cut") == 0).join(
        F.broadcast(factors), "age_group", "left"
    )
    return current.select(
        "movie_id", "recent_count", "actual_count", forecast.alias("forecast")
    )


def _build_cutoff_snapshots(
    ratings: DataFrame, cutoff: datetime, horizon_days: int, backtests: int
) -> DataFrame:
    """Aggregate movies as of `cutoff` (day 0) and backtest cutoffs whose horizons end by then."""
    day = F.floor((F.col("rated_at") - cutoff.timestamp()) / SECONDS_PER_DAY).alias(
        "day"
    )
    daily_counts = (
        ratings.filter(has_movie_id() & has_valid_timestamp())
        .groupBy("movie_id", day)
        .count()
        .withColumn("first_day", F.min("day").over(Window.partitionBy("movie_id")))
        .withColumn(
            "cut", F.explode(F.lit([-horizon_days * i for i in range(backtests + 1)]))
        )
    )

    def reviews_between(start: Column | int, end: int) -> Column:
        in_range = (F.col("day") - F.col("cut")).between(start, end - 1)
        return F.when(in_range, F.col("count")).otherwise(0)

    age = F.col("cut") - F.col("first_day")
    lookback_days = F.greatest(F.ceil(age / 2), F.lit(_MIN_SPAN_DAYS))
    return daily_counts.groupBy("movie_id", "cut", "first_day").agg(
        F.sum(reviews_between(-age, 0)).alias("reviews_before"),
        F.sum(reviews_between(-horizon_days, 0)).alias("recent_count"),
        F.sum(reviews_between(0, horizon_days)).alias("actual_count"),
        (
            F.sum(reviews_between(-lookback_days, 0)) * horizon_days / lookback_days
        ).alias("pace"),
        sum((age >= bound).cast("int") for bound in _AGE_BUCKET_BOUNDS).alias(
            "age_group"
        ),
    )
