"""Schemas and readers for the six Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

MOVIES_SCHEMA = "movie_id BIGINT, title STRING, genres STRING"
RATINGS_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at BIGINT"
LINE_ARCHIVE_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"
RATING_FEED_SCHEMA = f"feed_id BIGINT, delivery_no INT, received_at BIGINT, {RATINGS_SCHEMA}, withdrawn BOOLEAN"
MOVIE_UPDATES_SCHEMA = (
    f"update_id BIGINT, {MOVIES_SCHEMA}, removed BOOLEAN, changed_at BIGINT"
)

SCHEMAS = {
    "movies": MOVIES_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "movie_lines": LINE_ARCHIVE_SCHEMA,
    "rating_lines": LINE_ARCHIVE_SCHEMA,
    "rating_feed": RATING_FEED_SCHEMA,
    "movie_updates": MOVIE_UPDATES_SCHEMA,
}

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or folder of files, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
