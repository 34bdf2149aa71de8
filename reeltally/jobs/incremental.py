"""Per-movie aggregates for both reports, updated incrementally without rescanning the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.ratings import (
    TOP_RATED_THRESHOLDS,
    Thresholds,
    has_movie_id,
    mean_rating,
)
from reeltally.operators.totals import (
    TOTALS_SCHEMA,
    aggregate_by_movie,
    rollup_aggregates,
    rating_aggregates,
)
from reeltally.sources.scratch import Workspace
from reeltally.sources.versions import VersionedFolder

_MOVIE_TOTALS_SCHEMA = f"movie_id BIGINT, {TOTALS_SCHEMA}, last_delivery_no INT"
_DELIVERIES_SCHEMA = "delivery_no INT"


class MovieStats:
    """Per-movie totals, committed atomically with the log of applied deliveries.

    As in the reports, every row counts as a review. Withdrawals are ignored rather than subtracted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._store = VersionedFolder(spark, folder)

    def exists(self) -> bool:
        return self._store.newest() is not None

    def start(self, ratings: DataFrame) -> None:
        """Initialize the totals from the rating history, unless they already exist."""
        if not self.exists():
            self._commit(aggregate_by_movie(ratings), self.applied_deliveries())

    def add(self, feed: DataFrame) -> None:
        """Add complete deliveries to the totals, skipping any that were already applied."""
        # Group withdrawals under a null movie id instead of dropping them, so their delivery is still logged.
        movie_id = F.when(~F.col("withdrawn"), F.col("movie_id")).alias("movie_id")
        incoming = feed.groupBy("delivery_no", movie_id).agg(*rating_aggregates())
        applied = self.applied_deliveries()
        with Workspace(self._store.spark) as workspace:
            pending = workspace.save(incoming.join(applied, "delivery_no", "left_anti"))
            if not pending.isEmpty():
                totals = pending.filter(has_movie_id()).withColumnRenamed(
                    "delivery_no", "last_delivery_no"
                )
                self._commit(
                    totals,
                    applied.unionByName(pending.select("delivery_no").distinct()),
                )

    def applied_deliveries(self) -> DataFrame:
        """Return the `delivery_no` of every delivery included in the stored totals."""
        return self._store.current("deliveries", _DELIVERIES_SCHEMA)

    def read(self, thresholds: Thresholds = TOP_RATED_THRESHOLDS) -> DataFrame:
        """Return each movie's current metrics with a `top_rated` flag."""
        columns = ["movie_id", "review_count", "score_count", "avg_rating"]
        totals = self._store.current("totals", _MOVIE_TOTALS_SCHEMA).select(
            "*", mean_rating()
        )
        return totals.select(
            *columns, thresholds.passed().alias("top_rated"), "last_delivery_no"
        )

    def _commit(self, new_totals: DataFrame, deliveries: DataFrame) -> None:
        totals = (
            self._store.current("totals", _MOVIE_TOTALS_SCHEMA)
            .unionByName(new_totals, allowMissingColumns=True)
            .groupBy("movie_id")
            .agg(
                *rollup_aggregates(),
                F.max("last_delivery_no").alias("last_delivery_no"),
            )
        )
        with self._store.commit() as version:
            version.write("totals", totals)
            version.write("deliveries", deliveries)
