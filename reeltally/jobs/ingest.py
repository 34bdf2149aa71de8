"""Ingest rating CSV files into typed Parquet, with row-level or file-level validation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltally.functions.ratings import coalesce_zero
from reeltally.operators.skew import balanced_join
from reeltally.sources.csv_records import (
    RATINGS_CSV,
    parse_and_validate_records,
    is_data_line,
    scan_csv,
)
from reeltally.sources.lines import SPLIT_COLUMNS, read_lines, with_position
from reeltally.sources.scratch import materialize
from reeltally.sources.tables import RATING_COLUMNS, RATINGS_SCHEMA
from reeltally.sources.versions import VersionedFolder

_VALIDATION_SCHEMA = (
    "file_name STRING, skipped_lines BIGINT, good_lines BIGINT, bad_lines BIGINT, "
    "first_bad_line BIGINT, accepted BOOLEAN, file_path STRING"
)


def ingest_ratings(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Write valid lines as typed rows, quarantine malformed lines, and read both back.

    A single pass writes two partitions to the new folder: `table=ratings`, and `table=quarantine`
    with the `file_name`, `problem` and `bad_line` of each malformed line.
    """
    records = scan_csv(spark, path, RATINGS_CSV)
    target_table = F.when(F.isnull("problem"), "ratings").otherwise("quarantine")
    records.withColumn("table", target_table).write.partitionBy("table").parquet(folder)
    return spark.read.schema(records.schema).parquet(folder).select(*records.columns)


def validate_files(lines: DataFrame) -> DataFrame:
    """Return each file's skipped, good and bad line counts, first bad line number and `accepted` flag.

    `lines` must have `position` and `file_path` columns. Lines are first aggregated per input split,
    so line numbers can be computed without sorting a file's lines.
    """
    is_data = is_data_line(RATINGS_CSV)
    is_malformed = is_data & F.isnotnull("problem")
    split_stats = (
        parse_and_validate_records(lines, RATINGS_CSV)
        .groupBy("file_path", *SPLIT_COLUMNS)
        .agg(
            F.count("*").alias("lines"),
            F.count_if(is_data).alias("data_lines"),
            F.count_if(is_malformed).alias("bad_lines"),
            (F.min(F.when(is_malformed, F.col("position"))) - F.min("position")).alias(
                "bad_index"
            ),
        )
    )
    file_window = Window.partitionBy("file_path").orderBy(*SPLIT_COLUMNS)
    line_offset = F.sum("lines").over(file_window) - F.col("lines")
    return (
        split_stats.withColumn("bad_line_no", line_offset + F.col("bad_index") + 1)
        .groupBy("file_path", "file_name")
        .agg(
            (F.sum("lines") - F.sum("data_lines")).alias("skipped_lines"),
            (F.sum("data_lines") - F.sum("bad_lines")).alias("good_lines"),
            F.sum("bad_lines").alias("bad_lines"),
            F.min("bad_line_no").alias("first_bad_line"),
        )
        .withColumn("accepted", F.col("bad_lines") == 0)
        .select(*StructType.fromDDL(_VALIDATION_SCHEMA).names)
    )


class StrictRatingsTable:
    """A typed ratings table that loads each file atomically and at most once.

    Files are identified by full path, so files with the same name in different folders are all loaded.
    Their rows are committed atomically with the log of loaded files.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._store = VersionedFolder(spark, folder)

    def load(self, path: str) -> DataFrame:
        """Load the files that have no malformed lines and are not already loaded.

        Returns validation results for all files loaded so far and those rejected in this run.
        Rejected files are revalidated on the next run, so they can be fixed in place.
        """
        loaded_files = self._store.accumulated("files", _VALIDATION_SCHEMA)
        lines = read_lines(self._store.spark, path, with_path=True)
        pending_lines = balanced_join(
            with_position(lines), loaded_files, "file_path", "left_anti"
        )
        validation_results = materialize(validate_files(pending_lines))
        accepted_files = validation_results.filter("accepted")
        if not accepted_files.isEmpty():
            lines = balanced_join(lines, accepted_files, "file_path", "left_semi")
            records = parse_and_validate_records(
                lines.filter(is_data_line(RATINGS_CSV)), RATINGS_CSV
            )
            with self._store.commit() as version:
                version.write(
                    "ratings", records.select("file_name", *RATING_COLUMNS, "file_path")
                )
                version.write("files", accepted_files)
        return loaded_files.unionByName(validation_results)

    def read(self) -> DataFrame:
        """Return all loaded rows with their source `file_name` and `file_path`."""
        return self._store.accumulated(
            "ratings", f"file_name STRING, {RATINGS_SCHEMA}, file_path STRING"
        )

    def with_loaded_rows(self, validation_results: DataFrame) -> DataFrame:
        """Add `loaded_rows`, the number of rows stored from each file, to the validation results."""
        row_counts = (
            self.read().groupBy("file_path").agg(F.count("*").alias("loaded_rows"))
        )
        joined = validation_results.join(row_counts, "file_path", "left")
        return joined.select(*validation_results.columns, coalesce_zero("loaded_rows"))
