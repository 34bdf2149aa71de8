"""Current ratings and movie catalog tables, maintained by upserts.

Both keep withdrawn or removed records as tombstones, so a late-arriving older change cannot
restore them. Merges are therefore idempotent, and the result is independent of how they are
ordered or batched.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.ratings import has_both_ids, has_movie_id, is_rating_in_range
from reeltally.functions.times import has_valid_timestamp
from reeltally.operators.votes import USER_MOVIE_KEY
from reeltally.sources.keyed import KeyedTable
from reeltally.sources.tables import (
    MOVIE_UPDATES_SCHEMA,
    RATING_COLUMNS,
    RATINGS_SCHEMA,
)
from reeltally.sources.versions import VersionedFolder

VOTE_CHANGE_COLUMNS = (*RATING_COLUMNS, "withdrawn", "feed_id")


def is_valid_change() -> Column:
    """Check for user and movie ids, a valid timestamp and, unless withdrawn, an in-range rating. Never null."""
    has_valid_rating = F.isnotnull("rating") & is_rating_in_range()
    return (
        has_both_ids() & has_valid_timestamp() & (F.col("withdrawn") | has_valid_rating)
    )


def latest_votes_table(store: VersionedFolder) -> KeyedTable:
    """Return the table holding the latest change per user and movie.

    On a timestamp tie, feed rows take precedence over history rows, which have no `feed_id`.
    """
    schema = f"{RATINGS_SCHEMA}, withdrawn BOOLEAN, feed_id BIGINT"
    return KeyedTable(
        store,
        "votes",
        schema,
        USER_MOVIE_KEY,
        precedence=["rated_at", "feed_id", "rating"],
    )


def latest_catalog_table(store: VersionedFolder) -> KeyedTable:
    """Return the table holding the latest update per movie.

    A movie with no updates keeps its initial catalog record with the greatest (title, genres).
    """
    precedence = ["changed_at", "update_id", "title", "genres"]
    return KeyedTable(store, "catalog", MOVIE_UPDATES_SCHEMA, ["movie_id"], precedence)


def as_vote_changes(ratings: DataFrame) -> DataFrame:
    """Convert historical ratings to feed-style change records."""
    return ratings.withColumns(
        {"withdrawn": F.lit(False), "feed_id": F.lit(None).cast("bigint")}
    )


def as_catalog_updates(movies: DataFrame) -> DataFrame:
    """Convert a catalog to update records with lower precedence than any real update."""
    null_bigint = F.lit(None).cast("bigint")
    update_defaults = {
        "update_id": null_bigint,
        "changed_at": null_bigint,
        "removed": F.lit(False),
    }
    return movies.filter(has_movie_id()).withColumns(update_defaults)


class CurrentRatings:
    """A table holding the current rating per user and movie."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._store = VersionedFolder(spark, folder)
        self._votes = latest_votes_table(self._store)

    def exists(self) -> bool:
        return self._store.newest() is not None

    def load(self, ratings: DataFrame) -> None:
        """Load the rating history."""
        self.merge(as_vote_changes(ratings))

    def merge(self, feed: DataFrame, compact: bool = False) -> None:
        """Upsert new, updated and withdrawn ratings, and quarantine invalid rows.

        If `compact` is set, rewrite the whole table to speed up reads.
        """
        changes = feed.select(*VOTE_CHANGE_COLUMNS)
        with self._store.commit() as version:
            version.write("unusable", changes.filter(~is_valid_change()))
            self._votes.offer(version, changes.filter(is_valid_change()), compact)

    def read(self) -> DataFrame:
        """Return the active ratings, each with its `origin`: 'ratings' or 'feed'."""
        origin = (
            F.when(F.isnull("feed_id"), "ratings").otherwise("feed").alias("origin")
        )
        return (
            self._votes.read()
            .filter(~F.col("withdrawn"))
            .select(*RATING_COLUMNS, origin)
        )

    def unusable(self) -> DataFrame:
        """Return the invalid rows quarantined across all merges."""
        return self._store.accumulated("unusable", self._votes.schema)


class CurrentCatalog:
    """A table holding the current catalog record per movie."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._store = VersionedFolder(spark, folder)
        self._entries = latest_catalog_table(self._store)

    def exists(self) -> bool:
        return self._store.newest() is not None

    def load(self, movies: DataFrame) -> None:
        """Load a catalog that any update overrides. Duplicate ids keep the greatest (title, genres)."""
        self.merge(as_catalog_updates(movies))

    def merge(self, updates: DataFrame, compact: bool = False) -> None:
        """Apply inserts, updates and deletes, keeping the latest change per movie."""
        with self._store.commit() as version:
            self._entries.upsert(version, self._entries.resolve(updates), compact)

    def read(self) -> DataFrame:
        """Return a snapshot of the current catalog, unaffected by later merges."""
        return (
            self._entries.read()
            .filter(~F.col("removed"))
            .select("movie_id", "title", "genres")
        )


def classify_catalog_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return `after` with each record's `outcome` relative to `before`: 'added', 'changed' or 'kept'."""
    attributes = F.struct("title", "genres")
    outcome = (
        F.when(F.isnull("former"), "added")
        .when(F.col("former") == attributes, "kept")
        .otherwise("changed")
    )
    joined = after.join(
        before.select("movie_id", attributes.alias("former")), "movie_id", "left"
    )
    return joined.select(*after.columns, outcome.alias("outcome"))
