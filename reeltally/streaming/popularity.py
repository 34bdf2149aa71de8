"""Streaming review counts: cumulative over rating files, and in seven-day windows over the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reeltally.functions.ratings import mean_rating
from reeltally.functions.times import (
    MAX_CLOCK_SKEW_SECONDS,
    is_within_arrival_tolerance,
    utc_day,
)
from reeltally.operators.totals import TOTALS_COLUMNS, TOTALS_SCHEMA, rating_aggregates
from reeltally.operators.waves import split_into_batches
from reeltally.sources.csv_records import RATINGS_CSV, parse_required_fields
from reeltally.sources.keyed import KeyedTable
from reeltally.sources.lines import restore_files
from reeltally.sources.tables import RATING_FEED_SCHEMA
from reeltally.sources.versions import Version
from reeltally.streaming.base import WATERMARK_DELAY, FeedJob, StreamJob


class CsvPopularity(StreamJob):
    """Counts reviews per movie as raw rating CSV files land in the inbox.

    The state store holds the running counts, and each micro-batch upserts only those that changed.
    """

    output_mode = "update"

    def stream(self) -> DataFrame:
        lines_df = self.reader().text(self.inbox, recursiveFileLookup=True).toDF("line")
        reviews_df = parse_required_fields(lines_df, RATINGS_CSV, "movie_id").filter(
            F.isnull("problem")
        )
        return reviews_df.groupBy("movie_id").agg(F.count("*").alias("review_count"))

    def store_batch(self, batch_df: DataFrame, version: Version) -> None:
        self._counts().upsert(version, batch_df)

    def result(self) -> DataFrame:
        return self._counts().read()

    def replay(self, archive_df: DataFrame, num_batches: int = 3) -> DataFrame:
        """Replay the files of a line archive in batches, restarting the job for each."""
        for batch_df in split_into_batches(
            archive_df, F.hash("file_name"), num_batches
        ):
            restore_files(batch_df, self.inbox)
            self.catch_up()
        return self.result()

    def _counts(self) -> KeyedTable:
        # Counts only increase, so the row with the highest count is the latest.
        schema = "movie_id BIGINT, review_count BIGINT"
        return KeyedTable(
            self.store, "counts", schema, ["movie_id"], precedence=["review_count"]
        )


class SlidingPopularity(FeedJob):
    """Computes each movie's review count and average rating over seven-day sliding windows.

    A window starts at every UTC midnight. Rows whose event time is too far from their arrival time
    go to a side output. The watermark delay is long enough that no other row is dropped; it only
    evicts the state of windows that can no longer change.
    """

    output_mode = "update"

    def stream(self) -> DataFrame:
        return (
            self.reviews()
            .filter(is_within_arrival_tolerance())
            .withColumn("rated", F.timestamp_seconds("rated_at"))
            .withWatermark(
                "rated", f"{WATERMARK_DELAY + MAX_CLOCK_SKEW_SECONDS} seconds"
            )
            .groupBy(F.window("rated", "7 days", "1 day"), "movie_id")
            .agg(*rating_aggregates())
            .withColumn("window_start", utc_day(F.unix_seconds("window.start")))
            .select("window_start", "movie_id", *TOTALS_COLUMNS)
        )

    def writers(self) -> list[DataStreamWriter]:
        side_output = (
            self.reviews()
            .filter(~is_within_arrival_tolerance())
            .writeStream.format("parquet")
        )
        side_output = side_output.options(
            path=f"{self.folder}/untimely",
            checkpointLocation=f"{self.folder}/untimely_progress",
        )
        return [*super().writers(), side_output]

    def store_batch(self, batch_df: DataFrame, version: Version) -> None:
        self._windows().upsert(version, batch_df)

    def result(self) -> DataFrame:
        """Return all windows, including those that are still open."""
        windows_df = self._windows().read()
        return windows_df.select(
            "window_start", "movie_id", "review_count", mean_rating()
        )

    def untimely(self) -> DataFrame:
        """Read the side output of reviews that fell outside the arrival tolerance."""
        return self.spark.read.schema(RATING_FEED_SCHEMA).parquet(
            f"{self.folder}/untimely"
        )

    def _windows(self) -> KeyedTable:
        schema = f"window_start DATE, movie_id BIGINT, {TOTALS_SCHEMA}"
        key_columns = ["window_start", "movie_id"]
        return KeyedTable(
            self.store, "windows", schema, key_columns, precedence=["review_count"]
        )
