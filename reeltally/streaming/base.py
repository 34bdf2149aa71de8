"""Base classes for streaming jobs: file source, checkpointing, and one commit per micro-batch."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from reeltally.functions.ratings import has_movie_id
from reeltally.functions.times import SECONDS_PER_DAY, MAX_LATENESS_SECONDS
from reeltally.operators.waves import split_feed_into_batches
from reeltally.session import default_settings
from reeltally.sources.tables import RATING_FEED_SCHEMA
from reeltally.sources.versions import Version, VersionedFolder

# How far the event time of a future on-time row can lag the latest arrival time, in seconds. The
# extra day allows for the files of one daily delivery being read in different micro-batches.
WATERMARK_DELAY = MAX_LATENESS_SECONDS + SECONDS_PER_DAY

# Defaults that the caller's session can override. State grows with the number of movies or
# messages, so it is kept off-heap, and each micro-batch checkpoints only its changes.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class StreamJob(ABC):
    """Reads the files that land in `inbox`, and stores its tables and checkpoints under `folder`.

    Each micro-batch is committed as one version, numbered by its batch ID. If the job stops between
    that commit and Spark's own, the batch is replayed and detected as already committed. The job
    can therefore be stopped and restarted at any point without losing or duplicating rows.
    """

    output_mode = "append"

    # Micro-batch size limit for processing a backlog. Use None if a job needs whole deliveries.
    batch_bytes: int | None = 64 << 30

    def __init__(self, spark: SparkSession, inbox: str, folder: str) -> None:
        self.spark = spark
        self.inbox = inbox
        self.folder = folder
        self.store = VersionedFolder(spark, f"{folder}/tables")

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `store_batch`."""

    @abstractmethod
    def store_batch(self, batch_df: DataFrame, version: Version) -> None:
        """Write a micro-batch's changes. Reads from `store` still return the previous version."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last committed micro-batch."""

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Start and return the streaming queries, which poll the inbox until stopped."""
        return self._start(processingTime=interval)

    def watch(self, interval: str = "1 minute") -> None:
        """Start the streaming queries and block until one fails or is stopped."""
        queries = self.start(interval)
        try:
            while not any(query.awaitTermination(timeout=1) for query in queries):
                continue
        finally:
            _stop_queries(queries)

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all available files, and stop."""
        queries = self._start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            _stop_queries(queries)

    def reader(self) -> DataStreamReader:
        """Return a stream reader limited to `batch_bytes` per trigger, if set."""
        options = {"maxBytesPerTrigger": self.batch_bytes} if self.batch_bytes else {}
        return self.spark.readStream.options(**options)

    def writers(self) -> list[DataStreamWriter]:
        """Build the job's stream writers without starting them."""
        writer = self.stream().writeStream.outputMode(self.output_mode)
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        return [writer.foreachBatch(self._commit_batch)]

    def _start(self, **trigger: str | bool) -> list[StreamingQuery]:
        writers = [writer.trigger(**trigger) for writer in self.writers()]
        # A query captures the session settings when it starts.
        with default_settings(self.spark, STREAM_SETTINGS):
            return [writer.start() for writer in writers]

    def _commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        latest = self.store.newest()
        if latest is not None and batch_id < latest.number:
            raise RuntimeError(
                f"The progress saved in {self.folder} is older than its tables"
            )
        if latest is not None and batch_id == latest.number:
            # Already committed, but Spark's state store only advances if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.store.commit(batch_id) as version:
            self.store_batch(batch_df, version)


class FeedJob(StreamJob):
    """A job over the rating feed, whose deliveries land complete and in order as Parquet files."""

    def feed(self) -> DataFrame:
        """Read the feed deliveries as a stream."""
        return self.reader().schema(RATING_FEED_SCHEMA).parquet(self.inbox)

    def reviews(self) -> DataFrame:
        """Return the feed rows that have a movie ID and are not withdrawals."""
        return self.feed().filter(~F.col("withdrawn") & has_movie_id())

    def replay(self, feed_df: DataFrame, num_batches: int = 3) -> DataFrame:
        """Replay a stored feed in batches of whole deliveries, restarting the job for each."""
        for batch_df in split_feed_into_batches(feed_df, num_batches):
            batch_df.write.mode("append").parquet(self.inbox)
            self.catch_up()
        return self.result()


def _stop_queries(queries: list[StreamingQuery]) -> None:
    for query in queries:
        query.stop()
