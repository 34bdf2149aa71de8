"""Queries that replay each streaming job over a data folder's feed or files in scratch space."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.sources.scratch import scratch_folder
from reeltally.sources.tables import read_table, read_tables
from reeltally.streaming.message_log import MessageLog
from reeltally.streaming.milestones import ReviewMilestones
from reeltally.streaming.popularity import CsvPopularity, SlidingPopularity
from reeltally.streaming.scores import LiveMovieScores, LiveTopRated
from reeltally.streaming.sessions import RatingSessions
from reeltally.streaming.unlisted import UnlistedRatingBuffer


def stream_csv_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's review count after all raw rating files have been ingested."""
    rating_lines = read_table(spark, data_dir, "rating_lines")
    return CsvPopularity(spark, *_create_stream_folders(spark)).replay(rating_lines)


def stream_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live top-rated list after the last delivery."""
    job = LiveTopRated(
        spark,
        *_create_stream_folders(spark),
        movies=read_table(spark, data_dir, "movies")
    )
    return job.replay(_read_feed(spark, data_dir))


def stream_sliding_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review counts and averages per movie over a seven-day window that slides daily."""
    return SlidingPopularity(spark, *_create_stream_folders(spark)).replay(
        _read_feed(spark, data_dir)
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's message log with redelivered messages deduplicated."""
    return MessageLog(spark, *_create_stream_folders(spark)).replay(
        _read_feed(spark, data_dir)
    )


def stream_live_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's count and average of active votes after the last delivery."""
    return LiveMovieScores(spark, *_create_stream_folders(spark)).replay(
        _read_feed(spark, data_dir)
    )


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's incoming ratings into sessions."""
    return RatingSessions(spark, *_create_stream_folders(spark)).replay(
        _read_feed(spark, data_dir)
    )


def stream_review_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised as movies' review counts passed each power of ten."""
    return ReviewMilestones(spark, *_create_stream_folders(spark)).replay(
        _read_feed(spark, data_dir)
    )


def stream_hold_unlisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that were buffered for an unlisted movie, with their release times."""
    movies, updates = read_tables(spark, data_dir, "movies", "movie_updates")
    job = UnlistedRatingBuffer(
        spark, *_create_stream_folders(spark), scratch_folder(spark, "updates"), movies
    )
    return job.replay(_read_feed(spark, data_dir), updates)


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_feed")


def _create_stream_folders(spark: SparkSession) -> tuple[str, str]:
    return scratch_folder(spark, "inbox"), scratch_folder(spark, "stream")
