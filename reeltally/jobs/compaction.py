"""A ratings table with daily appends and compaction into evenly sized files sorted by movie."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.compare import VerificationError, compute_fingerprint
from reeltally.operators.ordering import with_row_number
from reeltally.session import run_concurrently
from reeltally.sources import filesystem
from reeltally.sources.tables import RATING_COLUMNS, RATINGS_SCHEMA
from reeltally.sources.versions import Version, VersionedFolder

MIN_FILES = 16
ROWS_PER_FILE = 1_000_000

_SORT_COLUMNS = ("movie_id", "rated_at", "user_id", "rating")
_INDEX_SCHEMA = "file_no INT, first_movie BIGINT, last_movie BIGINT"


class CompactedRatings:
    """A ratings table made up of the latest compacted files plus any later appends.

    A compaction supersedes the older files only after it has been verified and committed. Readers
    continue to see the older files while it is running or if it fails.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._store = VersionedFolder(spark, folder)

    def exists(self) -> bool:
        return self._store.newest() is not None

    def start(self, ratings_df: DataFrame) -> None:
        """Initialize the table from the rating history if it does not exist."""
        if not self.exists():
            self._append(ratings_df.withColumn("delivery_no", F.lit(None).cast("int")))

    def add(self, feed_df: DataFrame) -> None:
        """Append ratings partitioned by `delivery_no`, skipping batches already ingested."""
        self._append(feed_df.filter(~F.col("withdrawn")))

    def compact(
        self, min_files: int = MIN_FILES, rows_per_file: int = ROWS_PER_FILE
    ) -> None:
        """Rewrite the table as sorted files whose row counts differ by at most one."""
        if min_files < 1 or rows_per_file < 1:
            raise ValueError("min_files and rows_per_file must be positive")
        df = self.read()
        expected = compute_fingerprint(df)
        num_files = max(
            min(expected.rows, min_files), -(-expected.rows // rows_per_file), 1
        )
        # Break ties by source partition so heavily duplicated rows can span range partitions.
        numbered_df = with_row_number(
            df.withColumn("origin", F.spark_partition_id()), *_SORT_COLUMNS, "origin"
        )
        file_index = F.expr(
            f"((place - 1BD) * {num_files}) div {max(expected.rows, 1)}"
        ).cast("int")
        partitioned_df = numbered_df.withColumn(
            "file_no", file_index + 1
        ).repartitionById(num_files, "file_no")
        sorted_df = partitioned_df.sortWithinPartitions("file_no", "place").drop(
            "place", "origin"
        )

        with self._store.commit() as version:
            writer = sorted_df.write.option("maxRecordsPerFile", 0).partitionBy(
                "file_no"
            )
            writer.parquet(version.path("ordered"))
            written_df = self._ordered(version)
            bounds = F.min("movie_id").alias("first_movie"), F.max("movie_id").alias(
                "last_movie"
            )
            actual, *_ = run_concurrently(
                self.spark,
                lambda: compute_fingerprint(written_df.select(*RATING_COLUMNS)),
                lambda: version.write(
                    "index", written_df.groupBy("file_no").agg(*bounds)
                ),
                lambda: version.write("deliveries", self._deliveries()),
            )
            if actual != expected:
                raise VerificationError(
                    f"The compacted files in {version.folder} hold other rows"
                )

    def read(self) -> DataFrame:
        """Return all rows, both compacted and appended."""
        compaction, appended_df = self._parts()
        return (
            self._ordered(compaction).select(*RATING_COLUMNS).unionByName(appended_df)
        )

    def compacted(self) -> DataFrame:
        """Return the rows of the latest compaction with their `file_no`."""
        return self._ordered(self._parts()[0]).select("file_no", *RATING_COLUMNS)

    def lookup(self, movie_id: int) -> DataFrame:
        """Return a movie's rows, using the min/max index to prune compacted files."""
        compaction, df = self._parts()
        if compaction:
            index_df = self._store.read([compaction.path("index")], _INDEX_SCHEMA)
            matching_files_df = index_df.filter(
                F.lit(movie_id).between(index_df.first_movie, index_df.last_movie)
            )
            paths = [
                compaction.path(f"ordered/file_no={row.file_no}")
                for row in matching_files_df.collect()
            ]
            df = df.unionByName(self._store.read(paths, RATINGS_SCHEMA))
        return df.filter(F.col("movie_id") == movie_id)

    def _append(self, df: DataFrame) -> None:
        # The table of ingested batches has one row per day, so it is small enough to broadcast.
        new_df = df.join(F.broadcast(self._deliveries()), "delivery_no", "left_anti")
        with self._store.commit() as version:
            writer = new_df.select("delivery_no", *RATING_COLUMNS).write.partitionBy(
                "delivery_no"
            )
            writer.parquet(version.path("added"))
            batch_ids_df = self._deliveries().unionByName(new_df.select("delivery_no"))
            version.write("deliveries", batch_ids_df.dropna().distinct())

    def _deliveries(self) -> DataFrame:
        return self._store.current("deliveries", "delivery_no INT")

    def _ordered(self, compaction: Version | None) -> DataFrame:
        paths = [compaction.path("ordered")] if compaction else []
        return self._store.read(paths, f"{RATINGS_SCHEMA}, file_no INT")

    def _parts(self) -> tuple[Version | None, DataFrame]:
        """Return the latest compacted version, if any, and the rows appended since."""
        compaction, paths = None, []
        for version in self._store.newest_first():
            if filesystem.exists(self.spark, version.path("ordered")):
                compaction = version
                break
            paths.append(version.path("added"))
        if not paths:
            return compaction, self._store.read([], RATINGS_SCHEMA)
        reader = self.spark.read.schema(RATINGS_SCHEMA)
        return compaction, reader.parquet(*paths, recursiveFileLookup=True)
