"""A deduplicated, append-only log of feed messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.sources.scratch import Workspace
from reeltally.sources.tables import RATING_COLUMNS, RATINGS_SCHEMA
from reeltally.sources.versions import Version
from reeltally.streaming.base import FeedJob

_MESSAGE_KEY = (*RATING_COLUMNS, "withdrawn")
_LOG_SCHEMA = f"{RATINGS_SCHEMA}, withdrawn BOOLEAN, first_received_at BIGINT"


class MessageLog(FeedJob):
    """Appends new messages and drops duplicates, no matter how late they arrive.

    `dropDuplicates` would keep an arbitrary duplicate within a micro-batch, but the log needs the
    earliest. Messages are aggregated instead, and a message is new if its first delivery is after
    the last logged delivery. The state store retains every message, so the log itself is read only
    when the files of one delivery span multiple micro-batches.
    """

    output_mode = "update"
    batch_bytes = None

    def stream(self) -> DataFrame:
        return (
            self.feed()
            .groupBy(*_MESSAGE_KEY)
            .agg(
                F.min("received_at").alias("first_received_at"),
                F.min("delivery_no").alias("first_delivery"),
                F.max("delivery_no").alias("last_delivery"),
            )
        )

    def store_batch(self, batch_df: DataFrame, version: Version) -> None:
        progress_df = self.store.current("progress", "last_delivery INT")
        last_logged = F.lit(progress_df.agg(F.max("last_delivery")).first()[0])
        with Workspace(self.spark) as workspace:
            staged_df = workspace.save(batch_df)
            if staged_df.filter(F.col("last_delivery") <= last_logged).isEmpty():
                new_df = staged_df.filter(
                    last_logged.isNull() | (F.col("first_delivery") > last_logged)
                )
            else:
                logged_df = self.result().select(F.struct(*_MESSAGE_KEY).alias("known"))
                new_df = staged_df.join(
                    logged_df, F.struct(*_MESSAGE_KEY) == F.col("known"), "left_anti"
                )
            version.write("log", new_df.select(*_MESSAGE_KEY, "first_received_at"))
            deliveries_df = progress_df.union(staged_df.select("last_delivery"))
            version.write(
                "progress",
                deliveries_df.agg(F.max("last_delivery").alias("last_delivery")),
            )

    def result(self) -> DataFrame:
        return self.store.accumulated("log", _LOG_SCHEMA)
