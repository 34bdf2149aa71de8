"""Sessionize each user's ratings by inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.operators.totals import (
    TOTALS_SCHEMA,
    rollup_aggregates,
    rating_aggregates,
)

SESSION_GAP_SECONDS = 1_800
SESSIONS_SCHEMA = f"user_id BIGINT, started_at BIGINT, ended_at BIGINT, {TOTALS_SCHEMA}"


def build_partial_sessions(
    ratings: DataFrame, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate ratings per user and `gap`-second bucket, each of which belongs to one session.

    This is a regular aggregation that reduces even the most active user to a few dozen rows a day.
    """
    time_bounds = [
        F.min("rated_at").alias("started_at"),
        F.max("rated_at").alias("ended_at"),
    ]
    buckets = ratings.groupBy("user_id", F.floor(F.col("rated_at") / gap).alias("slot"))
    return buckets.agg(*time_bounds, *rating_aggregates()).drop("slot")


def merge_sessions(sessions: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge each user's partial or full sessions that overlap or are within `gap` seconds."""
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    max_prior_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    return (
        sessions.withColumn("after_pause", F.col("started_at") - max_prior_end > gap)
        .withColumn("sitting", F.count_if("after_pause").over(user_window))
        .groupBy("user_id", "sitting")
        .agg(*time_bounds, *rollup_aggregates())
        .drop("sitting")
    )
