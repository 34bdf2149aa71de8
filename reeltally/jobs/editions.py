"""Versioned popularity and top-rated reports by title, updated from vote and catalog changes."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.ratings import TOP_RATED_THRESHOLDS, Thresholds, mean_rating
from reeltally.jobs.merges import (
    as_catalog_updates,
    as_vote_changes,
    latest_catalog_table,
)
from reeltally.jobs.vote_scores import VoteScores
from reeltally.session import run_concurrently
from reeltally.sources.scratch import Workspace
from reeltally.sources.versions import Version, VersionedFolder

_REPORT_SCHEMA = "title STRING, vote_count BIGINT, avg_rating DOUBLE"


class VersionedReports:
    """Stores vote and catalog state along with report snapshots (editions), numbered from 1.

    Each edition is committed together with the changes it applies, so both reports are published
    atomically, an interrupted run is safe to retry, and earlier editions are immutable.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: Thresholds = TOP_RATED_THRESHOLDS,
    ) -> None:
        self.spark = spark
        self.thresholds = thresholds
        self._store = VersionedFolder(spark, folder)
        self._scores = VoteScores(self._store)
        self._catalog = latest_catalog_table(self._store)

    def exists(self) -> bool:
        return self._store.version(0) is not None

    def start(self, movies_df: DataFrame, ratings_df: DataFrame) -> None:
        """Commit the initial state if none exists. Neither input table is read again."""
        if not self.exists():
            with self._store.commit(0) as version:
                self._take_in(
                    version, as_vote_changes(ratings_df), as_catalog_updates(movies_df)
                )

    def publish(self, edition: int, feed_df: DataFrame, updates_df: DataFrame) -> None:
        """Apply the changes and publish the next edition. No-op if it is already published."""
        if edition < 1:
            raise ValueError("Editions are numbered from 1")
        if self._store.version(edition) is not None:
            return
        with self._store.commit(edition) as version, Workspace(self.spark) as workspace:
            self._take_in(version, feed_df, updates_df)
            stats_df = workspace.save(self._title_figures(version))
            top_rated_df = stats_df.filter(self.thresholds.passed("vote_count"))
            run_concurrently(
                self.spark,
                lambda: version.write(
                    "popularity", stats_df.orderBy("vote_count", "title")
                ),
                lambda: version.write(
                    "top_rated", top_rated_df.orderBy("avg_rating", "title")
                ),
            )

    def report_path(self, edition: int, report: str) -> str:
        """Return the path to an edition's 'popularity' or 'top_rated' report (sorted Parquet)."""
        version = self._store.version(edition) if edition else None
        if version is None:
            raise FileNotFoundError(
                f"There is no edition {edition} in {self._store.path}"
            )
        return version.path(report)

    def read(self, *editions: int) -> DataFrame:
        """Return all titles in the given editions, with their `edition` and a `top_rated` flag."""
        return reduce(DataFrame.unionByName, map(self._edition, editions))

    def _edition(self, edition: int) -> DataFrame:
        popularity_df, top_rated_df = (
            self._store.read([self.report_path(edition, report)], _REPORT_SCHEMA)
            for report in ("popularity", "top_rated")
        )
        flags_df = top_rated_df.select(
            F.col("title").alias("listed"), F.lit(True).alias("top_rated")
        )
        joined_df = popularity_df.join(
            flags_df, F.col("title").eqNullSafe(F.col("listed")), "left"
        )
        return (
            joined_df.drop("listed")
            .fillna(False)
            .select(F.lit(edition).alias("edition"), "*")
        )

    def _take_in(
        self, version: Version, feed_df: DataFrame, updates_df: DataFrame
    ) -> None:
        run_concurrently(
            self.spark,
            lambda: self._scores.apply(version, feed_df),
            lambda: self._catalog.upsert(version, self._catalog.resolve(updates_df)),
        )

    def _title_figures(self, version: Version) -> DataFrame:
        active_movies_df = self._catalog.read(as_of=version).filter(~F.col("removed"))
        scores_df = self._scores.read(as_of=version).filter(F.col("vote_count") > 0)
        vote_count = F.sum("vote_count")
        agg_exprs = vote_count.alias("vote_count"), mean_rating(
            F.sum("vote_sum").cast("double"), vote_count
        )
        return (
            scores_df.join(active_movies_df, "movie_id")
            .groupBy("title")
            .agg(*agg_exprs)
        )
