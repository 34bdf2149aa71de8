"""Alerts for movies whose running review count exceeds 10, 100, 1000 and so on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.ratings import mean_rating
from reeltally.operators.ordering import with_running_totals
from reeltally.operators.skew import balanced_join
from reeltally.operators.totals import (
    TOTALS_COLUMNS,
    TOTALS_SCHEMA,
    rollup_aggregates,
    rating_aggregates,
)
from reeltally.sources.keyed import KeyedTable
from reeltally.sources.scratch import Workspace
from reeltally.sources.versions import Version
from reeltally.streaming.base import FeedJob

MILESTONES = [10**exponent for exponent in range(1, 19)]

_MOVIE_TOTALS_SCHEMA = f"movie_id BIGINT, {TOTALS_SCHEMA}"
_ALERTS_SCHEMA = "movie_id BIGINT, milestone BIGINT, feed_id BIGINT, received_at BIGINT, avg_rating DOUBLE"


class ReviewMilestones(FeedJob):
    """Appends one alert per movie and milestone, identifying the review that exceeded it.

    Reviews are sorted only for movies that cross a milestone in the micro-batch.
    """

    batch_bytes = None

    def stream(self) -> DataFrame:
        return self.reviews().select("movie_id", "received_at", "feed_id", "rating")

    def store_batch(self, batch_df: DataFrame, version: Version) -> None:
        # Counts only increase, so the row with the highest count is the latest.
        totals = KeyedTable(
            self.store, "totals", _MOVIE_TOTALS_SCHEMA, ["movie_id"], ["review_count"]
        )
        with Workspace(self.spark) as workspace:
            delta_df = workspace.save(
                batch_df.groupBy("movie_id").agg(*rating_aggregates())
            )
            before_df = workspace.save(totals.read(keys=delta_df))
            after_df = (
                before_df.unionByName(delta_df)
                .groupBy("movie_id")
                .agg(*rollup_aggregates())
            )
            totals.upsert(version, after_df)
            reviews_df = balanced_join(
                batch_df,
                workspace.save(_totals_before_milestone(before_df, after_df)),
                "movie_id",
            )
            version.write("alerts", _build_alerts(reviews_df, workspace))

    def result(self) -> DataFrame:
        return self.store.accumulated("alerts", _ALERTS_SCHEMA)


def _totals_before_milestone(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the pre-batch totals of the movies that cross a milestone."""
    new_counts_df = after_df.select("movie_id", F.col("review_count").alias("reached"))
    bounds = F.col("review_count"), F.col("reached") - 1
    return (
        new_counts_df.join(before_df, "movie_id", "left")
        .fillna(0, list(TOTALS_COLUMNS))
        .filter(
            F.exists(F.lit(MILESTONES), lambda milestone: milestone.between(*bounds))
        )
        .drop("reached")
    )


def _build_alerts(reviews_df: DataFrame, workspace: Workspace) -> DataFrame:
    increments = {
        "new_reviews": F.lit(1),
        "new_scores": F.isnotnull("rating").cast("int"),
        "new_sum": F.col("rating"),
    }
    order_by = ["received_at", "feed_id"]
    running_df = with_running_totals(
        reviews_df, ["movie_id"], order_by, increments, workspace.save
    )
    return running_df.select(
        "movie_id",
        (F.col("review_count") + F.col("new_reviews") - 1).alias("milestone"),
        "feed_id",
        "received_at",
        mean_rating(
            F.col("rating_sum") + F.col("new_sum"),
            F.col("score_count") + F.col("new_scores"),
        ),
    ).filter(F.col("milestone").isin(MILESTONES))
