"""Streaming sessionization of each user's incoming ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.ratings import has_user_id, mean_rating
from reeltally.functions.times import is_within_arrival_tolerance
from reeltally.operators.sittings import (
    SESSION_GAP_SECONDS,
    SESSIONS_SCHEMA,
    merge_sessions,
    build_partial_sessions,
)
from reeltally.sources.scratch import Workspace
from reeltally.sources.versions import Version
from reeltally.streaming.base import WATERMARK_DELAY, FeedJob


class RatingSessions(FeedJob):
    """Maintains a sessions table in which a late rating can still extend a session or merge two.

    Spark's `session_window` either omits open sessions or never evicts closed ones from state.
    This job merges each batch with the open sessions only. Sessions that no row within the
    watermark can extend are appended to the closed table and never read by later batches.
    """

    def stream(self) -> DataFrame:
        ratings = self.feed().filter(
            ~F.col("withdrawn") & has_user_id() & is_within_arrival_tolerance()
        )
        return ratings.select("user_id", "rating", "rated_at", "received_at")

    def store_batch(self, batch: DataFrame, version: Version) -> None:
        partial_sessions = build_partial_sessions(batch).unionByName(
            self.store.current("open", SESSIONS_SCHEMA)
        )
        max_received_at = F.lit(batch.agg(F.max("received_at")).first()[0])
        is_behind_watermark = (
            F.col("ended_at") + SESSION_GAP_SECONDS + WATERMARK_DELAY < max_received_at
        )
        is_closed = is_behind_watermark.eqNullSafe(True)
        with Workspace(self.spark) as workspace:
            sessions = workspace.save(merge_sessions(partial_sessions))
            version.write("closed", sessions.filter(is_closed))
            version.write("open", sessions.filter(~is_closed))

    def result(self) -> DataFrame:
        """Return all sessions, including those still open."""
        closed_sessions = self.store.accumulated("closed", SESSIONS_SCHEMA)
        sessions = closed_sessions.unionByName(
            self.store.current("open", SESSIONS_SCHEMA)
        )
        return sessions.select(
            "user_id", "started_at", "ended_at", "review_count", mean_rating()
        )
