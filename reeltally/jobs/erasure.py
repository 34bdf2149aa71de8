"""Delete all stored rows for users who submit a right-to-be-forgotten request."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.ratings import (
    TOP_RATED_THRESHOLDS,
    Thresholds,
    has_user_id,
    mean_rating,
    coalesce_zero,
)
from reeltally.operators.compare import VerificationError, compute_fingerprint
from reeltally.operators.ordering import greatest_per_key
from reeltally.operators.skew import balanced_join
from reeltally.operators.totals import TOTALS_SCHEMA, aggregate_by_movie
from reeltally.session import run_concurrently
from reeltally.sources import filesystem
from reeltally.sources.scratch import Workspace
from reeltally.sources.tables import RATING_COLUMNS, RATING_FEED_SCHEMA, RATINGS_SCHEMA
from reeltally.sources.versions import Version, VersionedFolder

_PERSONAL_TABLES = {"ratings": RATINGS_SCHEMA, "rating_feed": RATING_FEED_SCHEMA}
_MOVIE_TOTALS_SCHEMA = f"movie_id BIGINT, {TOTALS_SCHEMA}"


class UserDataStore:
    """Versioned store for the rating history, the feed and the per-movie totals both reports use.

    An erasure commits a new version without the users' rows before deleting older copies.
    The library only deletes data written by the running application. `stale_copies` lists copies
    from earlier runs, and the erasure is not complete until their owner has deleted them.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._store = VersionedFolder(spark, folder)

    def exists(self) -> bool:
        return self._store.newest() is not None

    def start(self, ratings: DataFrame, feed: DataFrame) -> None:
        """Initialize the store with both tables and their totals if it does not exist."""
        if not self.exists():
            with self._store.commit() as version:
                self._write(version, ratings, feed)

    def table(self, name: str) -> DataFrame:
        """Return the current 'ratings' or 'rating_feed' table."""
        return self._store.current(name, _PERSONAL_TABLES[name])

    def totals(self) -> DataFrame:
        """Return the current totals, which have no user ids and stay readable after erasures."""
        return self._store.current("totals", _MOVIE_TOTALS_SCHEMA).select(
            "*", mean_rating()
        )

    def erase(self, requests: DataFrame) -> None:
        """Delete all rows for each `user_id` in `requests`. This operation is idempotent."""
        with Workspace(self.spark) as workspace:
            users = workspace.save(
                requests.filter(has_user_id()).select("user_id").distinct()
            )
            before = [self.table(name) for name in _PERSONAL_TABLES]
            if not all(_filter_by_users(users, df).isEmpty() for df in before):
                with self._store.commit() as version:
                    retained_dfs = [
                        balanced_join(df, users, "user_id", "left_anti")
                        for df in before
                    ]
                    pairs = zip(
                        before, self._write(version, *retained_dfs), strict=True
                    )
                    run_concurrently(
                        self.spark,
                        *[partial(_verify_erasure, users, *pair) for pair in pairs],
                    )
        if latest_version := self._store.newest():
            filesystem.remove_owned_folders(
                self.spark, self._store.path, keep=latest_version.folder
            )

    def stale_copies(self) -> list[str]:
        """List directories from older versions and aborted commits that still contain user data."""
        latest_version = self._store.newest()
        current_dir = (
            latest_version.folder.rpartition("/")[2] if latest_version else None
        )
        paths = filesystem.glob_paths(self.spark, f"{self._store.path}/*/*/rating*")
        return [path for path in paths if path.split("/")[-2] != current_dir]

    def _write(self, version: Version, *tables: DataFrame) -> list[DataFrame]:
        def write_table(name: str, rows: DataFrame) -> DataFrame:
            filesystem.register_owned_folder(self.spark, version.path(name))
            return version.write(name, rows.select(*self.table(name).columns))

        named_tables = zip(_PERSONAL_TABLES, tables, strict=True)
        ratings, feed = run_concurrently(
            self.spark, *[partial(write_table, *table) for table in named_tables]
        )
        # Recompute the totals: subtracting erased ratings would leave their rounding error behind.
        reviews_df = ratings.unionByName(
            feed.filter(~F.col("withdrawn")).select(*RATING_COLUMNS)
        )
        version.write("totals", aggregate_by_movie(reviews_df).drop("avg_rating"))
        return [ratings, feed]


def find_withdrawn_users(feed: DataFrame) -> DataFrame:
    """Return the users whose latest feed message is a withdrawal."""
    messages_df = feed.filter(has_user_id()).select(
        "user_id", "received_at", "feed_id", "withdrawn"
    )
    latest_df = greatest_per_key(messages_df, ["user_id"], ["received_at", "feed_id"])
    return latest_df.filter("withdrawn").select("user_id")


def compute_erasure_impact(
    before: DataFrame, after: DataFrame, thresholds: Thresholds = TOP_RATED_THRESHOLDS
) -> DataFrame:
    """Compare pre- and post-erasure totals to get each movie's erased count and updated stats."""
    baseline_df = before.select(
        "movie_id",
        F.col("review_count").alias("had"),
        thresholds.passed().alias("was_top_rated"),
    )
    joined_df = baseline_df.join(after, "movie_id", "left")
    return joined_df.withColumn("review_count", coalesce_zero("review_count")).select(
        "movie_id",
        (F.col("had") - F.col("review_count")).alias("erased_reviews"),
        "review_count",
        "avg_rating",
        "was_top_rated",
        thresholds.passed().alias("top_rated"),
    )


def _filter_by_users(users: DataFrame, rows: DataFrame) -> DataFrame:
    return balanced_join(rows, users, "user_id", "left_semi").select(*rows.columns)


def _verify_erasure(users: DataFrame, before: DataFrame, after: DataFrame) -> None:
    if not _filter_by_users(users, after).isEmpty():
        raise VerificationError("Rows of erased users are left")
    if compute_fingerprint(
        after.unionByName(_filter_by_users(users, before))
    ) != compute_fingerprint(before):
        raise VerificationError("The erasure changed rows of other users")
