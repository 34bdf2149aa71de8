"""Rating history storage, partitioned by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.times import rated_day
from reeltally.operators.skew import SALT, find_hot_keys, add_salt
from reeltally.sources import filesystem
from reeltally.sources.scratch import Workspace
from reeltally.sources.tables import RATING_COLUMNS, RATINGS_SCHEMA

UNKNOWN_MONTH = "unknown"

_HISTORY_SCHEMA = f"{RATINGS_SCHEMA}, from_feed BOOLEAN, rated_month STRING"
_CREATED_MARKER = "_CREATED"


class MonthlyHistory:
    """Append-only ratings table partitioned by `rated_month`, the UTC month as YYYY-MM."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def exists(self) -> bool:
        """Return whether `create` completed. Partial output from an interrupted run does not count."""
        return filesystem.exists(self.spark, f"{self.folder}/{_CREATED_MARKER}")

    def create(self, ratings: DataFrame) -> None:
        """Write all ratings, including duplicates. The folder must not already exist."""
        self._write(_with_month(ratings), from_feed=False, mode="errorifexists")
        filesystem.create_marker(self.spark, f"{self.folder}/{_CREATED_MARKER}")

    def backfill(self, feed: DataFrame) -> None:
        """Deduplicate the feed's ratings and append those missing from the history.

        Reads only the partitions for months present in the feed. Rows appended by an earlier or
        interrupted run are skipped, so the backfill is idempotent.
        """
        if not self.exists():
            raise FileNotFoundError(f"No complete history is stored in {self.folder}")
        incoming = feed.filter(~F.col("withdrawn")).select(*RATING_COLUMNS).distinct()
        with Workspace(self.spark) as workspace:
            incoming = workspace.save(_with_month(incoming))
            # Safe to collect: valid timestamps span only about 1,500 months.
            months = incoming.agg(F.collect_set("rated_month")).first()[0]
            existing = self.read().filter(F.col("rated_month").isin(months))
            self._write(
                workspace.save(_find_new_rows(incoming, existing)),
                from_feed=True,
                mode="append",
            )

    def read(self) -> DataFrame:
        """Return all stored ratings. Filtering on `rated_month` enables partition pruning."""
        return self.spark.read.schema(_HISTORY_SCHEMA).parquet(self.folder)

    def month_figures(self) -> DataFrame:
        """Return the initial, backfilled and total row counts and distinct movie count per month."""
        by_month = self.read().groupBy("rated_month")
        return by_month.agg(
            F.count_if(~F.col("from_feed")).alias("rows_before"),
            F.count_if("from_feed").alias("rows_added"),
            F.count("*").alias("rows_after"),
            F.count_distinct("movie_id").alias("movie_count"),
        )

    def _write(self, df: DataFrame, from_feed: bool, mode: str) -> None:
        # Salt large months to spread their writes across tasks; small months get a single file.
        salted = add_salt(df, find_hot_keys(df, ["rated_month"])).hint(
            "rebalance", "rated_month", SALT
        )
        output = salted.drop(SALT).withColumn("from_feed", F.lit(from_feed))
        output.write.mode(mode).partitionBy("rated_month").parquet(self.folder)


def _find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming rows not yet stored. Grouping is null-safe and combines duplicates map-side."""
    combined = incoming.unionByName(existing, allowMissingColumns=True)
    match_counts = combined.groupBy(*incoming.columns).agg(
        F.count("from_feed").alias("stored_copies")
    )
    return match_counts.filter(F.col("stored_copies") == 0).select(*incoming.columns)


def _with_month(ratings: DataFrame) -> DataFrame:
    month = F.coalesce(
        F.substring(rated_day().cast("string"), 1, 7), F.lit(UNKNOWN_MONTH)
    )
    return ratings.select(*RATING_COLUMNS, month.alias("rated_month"))
