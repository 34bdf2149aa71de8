"""Buffering of ratings for movies that are not in the catalog yet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.ratings import has_movie_id
from reeltally.functions.times import SECONDS_PER_DAY
from reeltally.operators.ordering import with_running_totals
from reeltally.operators.skew import balanced_join
from reeltally.operators.waves import split_into_batches
from reeltally.session import run_concurrently
from reeltally.sources.keyed import KeyedTable
from reeltally.sources.scratch import Workspace
from reeltally.sources.tables import MOVIE_UPDATES_SCHEMA, RATING_FEED_SCHEMA
from reeltally.sources.versions import Version
from reeltally.streaming.base import StreamJob

MAX_WAIT_SECONDS = 7 * SECONDS_PER_DAY

_RESOLVED_SCHEMA = f"{RATING_FEED_SCHEMA}, released_at BIGINT, title STRING"


class UnlistedRatingBuffer(StreamJob):
    """Emits the feed rows of listed movies and buffers the rest until their movie is listed.

    The feed and the catalog updates are separate streams. Each must arrive in time order, and
    updates must arrive no later than feed rows with the same timestamp. Updates may run ahead.
    A row that is not released within `max_wait_seconds` expires to a side output.
    """

    batch_bytes = None

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        updates_inbox: str,
        movies: DataFrame,
        max_wait_seconds: int = MAX_WAIT_SECONDS,
    ) -> None:
        super().__init__(spark, inbox, folder)
        self.updates_inbox = updates_inbox
        self.movies = movies
        self.longest_wait = max_wait_seconds
        key_columns = ["movie_id", "changed_at"]
        self._updates = KeyedTable(
            self.store, "updates", MOVIE_UPDATES_SCHEMA, key_columns, ["update_id"]
        )

    def stream(self) -> DataFrame:
        feed = self.reader().schema(RATING_FEED_SCHEMA).parquet(self.inbox)
        updates = self.reader().schema(MOVIE_UPDATES_SCHEMA).parquet(self.updates_inbox)
        return _union_events(feed, updates)

    def store_batch(self, batch: DataFrame, version: Version) -> None:
        feed, updates = _split_events(batch)
        self._updates.upsert(version, self._updates.resolve(updates))
        pending = feed.filter(has_movie_id()).unionByName(
            self.store.current("waiting", RATING_FEED_SCHEMA)
        )
        max_event_time = F.lit(batch.agg(F.max("time")).first()[0])
        is_expired = (
            F.col("received_at") + self.longest_wait < max_event_time
        ).eqNullSafe(True)
        should_emit = F.col("listed") | F.isnotnull("released_at")
        with Workspace(self.spark) as workspace:
            resolved = workspace.save(self._decide(pending, version, workspace))
            run_concurrently(
                self.spark,
                lambda: version.write("ratings", resolved.filter(should_emit)),
                lambda: version.write(
                    "expired", resolved.filter(~should_emit & is_expired)
                ),
                lambda: version.write(
                    "waiting", resolved.filter(~should_emit & ~is_expired)
                ),
            )

    def ratings(self) -> DataFrame:
        """Return the emitted rows. Buffered ones have `released_at` and the `title` at release."""
        return self.store.accumulated("ratings", _RESOLVED_SCHEMA)

    def expired(self) -> DataFrame:
        """Return the side output of rows that exceeded the maximum wait."""
        return self.store.accumulated("expired", _RESOLVED_SCHEMA)

    def result(self) -> DataFrame:
        """Return every row that was ever buffered, whether released, expired or still waiting."""
        released = self.ratings().filter(F.isnotnull("released_at"))
        buffered = released.union(self.expired()).union(
            self.store.current("waiting", _RESOLVED_SCHEMA)
        )
        return buffered.select(
            "feed_id", "movie_id", "received_at", "released_at", "title"
        )

    def replay(
        self, feed: DataFrame, updates: DataFrame, num_batches: int = 3
    ) -> DataFrame:
        """Replay both stored tables in time-ordered batches, restarting the stream between them."""
        for batch in split_into_batches(
            _union_events(feed, updates),
            F.floor(F.col("time") / SECONDS_PER_DAY),
            num_batches,
        ):
            for df, inbox in zip(
                _split_events(batch), (self.inbox, self.updates_inbox), strict=True
            ):
                df.write.mode("append").parquet(inbox)
            self.catch_up()
        return self.result()

    def _decide(
        self, pending: DataFrame, version: Version, workspace: Workspace
    ) -> DataFrame:
        """Flag rows whose movie was `listed` on receipt, and add any release details to the rest.

        This is an as-of join. Feed rows and movie states are unioned into one timeline, where
        running counts give each row join keys for its latest state and its next listing. This
        avoids join fan-out, however often a movie changes.
        """
        initial_states = self.movies.select("movie_id", F.lit(False).alias("removed"))
        states = self._updates.read(as_of=version).unionByName(
            initial_states, allowMissingColumns=True
        )
        states = states.select("movie_id", "changed_at", "removed", "title").distinct()
        states = states.join(
            pending.select("movie_id").distinct(), "movie_id", "left_semi"
        )

        counters = {
            "state": F.isnotnull("removed").cast("int"),
            "listing": (~F.col("removed")).cast("int"),
        }
        # States have a null feed_id, so they sort before feed rows received in the same second.
        order_by = [F.coalesce("changed_at", "received_at"), "feed_id"]
        events = pending.unionByName(states, allowMissingColumns=True)
        timeline = workspace.save(
            with_running_totals(
                events, ["movie_id"], order_by, counters, workspace.save
            )
        )

        listings = timeline.filter(~F.col("removed"))
        listed_states = listings.select(
            "movie_id", "state", F.lit(True).alias("listed")
        )
        listing_struct = F.struct("changed_at", "title").alias("next")
        next_listings = listings.select(
            "movie_id", (F.col("listing") - 1).alias("listing"), listing_struct
        )
        enriched = timeline.filter(F.isnull("removed")).select(
            *pending.columns, *counters
        )
        enriched = balanced_join(enriched, listed_states, ["movie_id", "state"], "left")
        enriched = balanced_join(
            enriched, next_listings, ["movie_id", "listing"], "left"
        )

        is_listed = F.isnotnull("listed")
        is_within_max_wait = (
            F.col("next.changed_at") <= F.col("received_at") + self.longest_wait
        )
        release = F.when(~is_listed & is_within_max_wait, F.col("next"))
        return enriched.select(
            *pending.columns,
            is_listed.alias("listed"),
            release["changed_at"].alias("released_at"),
            release["title"].alias("title"),
        )


def _union_events(feed: DataFrame, updates: DataFrame) -> DataFrame:
    """Union both tables into events with a `time` and either a `message` or an `update` struct."""
    message_events = feed.select(
        F.col("received_at").alias("time"), F.struct("*").alias("message")
    )
    update_events = updates.select(
        F.col("changed_at").alias("time"), F.struct("*").alias("update")
    )
    return message_events.unionByName(update_events, allowMissingColumns=True)


def _split_events(events: DataFrame) -> list[DataFrame]:
    return [
        events.filter(F.isnotnull(kind)).select(f"{kind}.*")
        for kind in ("message", "update")
    ]
