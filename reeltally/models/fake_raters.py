"""Fake account detection based on rating behavior.

Three fraud signals are counted over each account's votes:

- `lockstep`: an extreme vote in a burst of same-polarity votes on a movie, where mostly the same
  accounts also appear in another burst. Opening weeks are bursts too, but their audiences differ.
- `extreme`: a vote at either end of the rating scale.
- `rushed`: a vote cast in a minute with an implausibly high number of votes from the account.

Each count contributes a log-likelihood ratio comparing a fake account with the baseline rate
measured over all votes. Bursts are detected per movie and day, avoiding pairwise account joins.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.ratings import MAX_RATING
from reeltally.functions.times import has_valid_timestamp, rated_day
from reeltally.operators.cooccurrence import count_movie_pairs
from reeltally.operators.skew import balanced_join
from reeltally.operators.votes import latest_votes
from reeltally.sources.scratch import Workspace, materialize


@dataclass(frozen=True)
class _FraudSignal:
    """A signal's expected rate in a fake account's votes, and bounds on its score contribution.

    The bounds are in log odds. A user's votes are not independent, so without them a long history
    of five-star ratings would be enough to flag the account.
    """

    fake_rate: float
    least: float
    most: float


_FRAUD_SIGNALS = {
    "rushed": _FraudSignal(fake_rate=0.5, least=0, most=2.5),
    "extreme": _FraudSignal(fake_rate=0.9, least=-3, most=2.5),
    "lockstep": _FraudSignal(fake_rate=0.5, least=-3, most=10),
}
_PRIOR_LOG_ODDS = math.log(1 / 100)

_MAX_NEGATIVE_RATING = 1.0
_RAPID_VOTES_PER_MINUTE = 10

# A burst requires the same-polarity votes in a centered 3-day window to reach both _MIN_BURST_SIZE
# and _BURST_FACTOR times the movie's baseline. The baseline is the greater of its lifetime rate
# (over at least _MIN_LIFETIME_DAYS) and its rate over _NEARBY_DAYS, which excludes the burst week.
_MIN_BURST_SIZE = 8
_BURST_FACTOR = 5
_MIN_LIFETIME_DAYS = 90
_NEARBY_DAYS = (4, 21)

# Two bursts are coordinated if shared accounts make up at least this fraction of each. An account
# must appear in several coordinated bursts to trigger the lockstep signal.
_OVERLAP_THRESHOLD = 0.5
_MULTI_BURST_THRESHOLD = 3


def score_fake_raters(ratings: DataFrame) -> DataFrame:
    """Return each user's `fake_score` (0 to 1) and the fraction of their votes with each signal."""
    with Workspace(ratings.sparkSession) as workspace:
        rating = F.col("rating")
        polarity = F.when(rating <= _MAX_NEGATIVE_RATING, -1).when(
            rating >= MAX_RATING, 1
        )
        votes = latest_votes(ratings).withColumns(
            {"side": polarity, "day": F.unix_date(rated_day())}
        )
        counts = materialize(_count_signals(workspace.save(votes), workspace))

    totals = counts.agg(
        *[F.sum(name).alias(name) for name in ("vote_count", *_FRAUD_SIGNALS)]
    ).first()
    log_odds = F.lit(_PRIOR_LOG_ODDS)
    for name, signal in _FRAUD_SIGNALS.items():
        baseline_rate = ((totals[name] or 0) + 1) / ((totals["vote_count"] or 0) + 2)
        log_odds += _log_likelihood_ratio(
            F.col(name), F.col("vote_count"), baseline_rate, signal
        )
    return counts.select(
        "user_id",
        "vote_count",
        *[
            (F.col(name) / F.col("vote_count")).alias(f"{name}_share")
            for name in _FRAUD_SIGNALS
        ],
        (1 / (1 + F.exp(-log_odds))).alias("fake_score"),
    )


def drop_fake_raters(ratings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Drop ratings from accounts whose `fake_score` is at least `threshold`."""
    fake_users = (
        score_fake_raters(ratings)
        .filter(F.col("fake_score") >= threshold)
        .select("user_id")
    )
    return balanced_join(ratings, materialize(fake_users), "user_id", "left_anti")


def _count_signals(votes: DataFrame, workspace: Workspace) -> DataFrame:
    join_keys = ["movie_id", "side", "day"]
    extreme_votes = votes.select("user_id", *join_keys).dropna()
    burst_votes = balanced_join(
        extreme_votes, workspace.save(_detect_bursts(extreme_votes)), join_keys
    ).select("user_id", "wave")
    burst_votes = workspace.save(burst_votes)
    lockstep_counts = (
        balanced_join(
            burst_votes,
            workspace.save(_find_coordinated_bursts(burst_votes)),
            "wave",
            "left_semi",
        )
        .groupBy("user_id")
        .agg(F.count("*").alias("lockstep"))
        .filter(F.col("lockstep") >= _MULTI_BURST_THRESHOLD)
    )

    minute = F.when(has_valid_timestamp(), F.floor(F.col("rated_at") / 60)).alias(
        "minute"
    )
    is_rapid = F.isnotnull("minute") & (F.col("votes") >= _RAPID_VOTES_PER_MINUTE)
    return (
        votes.groupBy("user_id", minute)
        .agg(F.count("*").alias("votes"), F.count("side").alias("extreme"))
        .groupBy("user_id")
        .agg(
            F.sum("votes").alias("vote_count"),
            F.sum(F.when(is_rapid, F.col("votes")).otherwise(0)).alias("rushed"),
            F.sum("extreme").alias("extreme"),
        )
        .join(lockstep_counts, "user_id", "left")
        .fillna(0, ["lockstep"])
    )


def _detect_bursts(extreme_votes: DataFrame) -> DataFrame:
    """Return the burst days for each movie and polarity, with a burst id in the `wave` column."""
    lifetime_window = Window.partitionBy("movie_id", "side")
    day_window = lifetime_window.orderBy("day")

    def rolling_count(radius_days: int) -> Column:
        return F.sum("count").over(day_window.rangeBetween(-radius_days, radius_days))

    lifetime_days = F.greatest(
        F.max("day").over(lifetime_window) - F.min("day").over(lifetime_window),
        F.lit(_MIN_LIFETIME_DAYS),
    )
    min_offset, max_offset = _NEARBY_DAYS
    nearby_rate = (rolling_count(max_offset) - rolling_count(min_offset - 1)) / (
        2 * (max_offset - min_offset + 1)
    )
    baseline = 3 * F.greatest(
        F.sum("count").over(lifetime_window) / lifetime_days, nearby_rate
    )
    is_burst = rolling_count(1) >= F.greatest(
        F.lit(_MIN_BURST_SIZE), baseline * _BURST_FACTOR
    )
    daily_counts = extreme_votes.groupBy("movie_id", "side", "day").count()

    continues_burst = F.col("day") - F.lag("day").over(day_window) <= 2
    return (
        daily_counts.withColumn("is_wave", is_burst)
        .filter("is_wave")
        .withColumn("onset", F.when(~continues_burst.eqNullSafe(True), F.col("day")))
        .withColumn(
            "wave", F.xxhash64("movie_id", "side", F.max("onset").over(day_window))
        )
        .select("movie_id", "side", "day", "wave")
    )


def _find_coordinated_bursts(burst_votes: DataFrame) -> DataFrame:
    """Return the bursts whose account overlap with another burst meets `_OVERLAP_THRESHOLD`.

    An account has at most one vote per burst, so the movie co-occurrence operator can be reused.
    """
    edges = burst_votes.withColumnRenamed("wave", "movie_id")
    pairs = count_movie_pairs(
        edges, at_least=math.ceil(_MIN_BURST_SIZE * _OVERLAP_THRESHOLD)
    )
    # `other_id` is the larger burst of each pair, so only its overlap needs checking.
    coordinated = pairs.filter(
        F.col("shared_users") >= F.col("other_users") * _OVERLAP_THRESHOLD
    )
    return coordinated.select(
        F.explode(F.array("movie_id", "other_id")).alias("wave")
    ).distinct()


def _log_likelihood_ratio(
    signal_count: Column, vote_count: Column, baseline_rate: float, signal: _FraudSignal
) -> Column:
    """Return the clipped log-likelihood ratio, or 0 if the baseline is at least the fake rate."""
    baseline_rate = min(baseline_rate, signal.fake_rate)
    present_weight = math.log(signal.fake_rate / baseline_rate)
    absent_weight = math.log((1 - signal.fake_rate) / (1 - baseline_rate))
    log_ratio = (
        signal_count * present_weight + (vote_count - signal_count) * absent_weight
    )
    return F.least(F.greatest(log_ratio, F.lit(signal.least)), F.lit(signal.most))
