"""Streaming averages: the top-rated list over all reviews, and movie scores over active votes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.ratings import TOP_RATED_THRESHOLDS, Thresholds, mean_rating
from reeltally.jobs.vote_scores import VoteScores
from reeltally.operators.catalog import movie_titles, join_titles
from reeltally.operators.totals import aggregate_by_movie
from reeltally.sources.scratch import materialize
from reeltally.sources.versions import Version
from reeltally.streaming.base import FeedJob

_TOP_RATED_SCHEMA = (
    "movie_id BIGINT, title STRING, avg_rating DOUBLE, review_count BIGINT"
)


class LiveTopRated(FeedJob):
    """Publishes the full top-rated list after each batch, so movies can also drop off the list."""

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        movies: DataFrame,
        thresholds: Thresholds = TOP_RATED_THRESHOLDS,
    ) -> None:
        super().__init__(spark, inbox, folder)
        self.titles = materialize(movie_titles(movies))
        self.thresholds = thresholds

    def stream(self) -> DataFrame:
        return aggregate_by_movie(self.reviews()).filter(self.thresholds.passed())

    def store_batch(self, batch: DataFrame, version: Version) -> None:
        top_rated = join_titles(batch, self.titles)
        version.write(
            "top_rated",
            top_rated.select("movie_id", "title", "avg_rating", "review_count"),
        )

    def result(self) -> DataFrame:
        return self.store.current("top_rated", _TOP_RATED_SCHEMA)


class LiveMovieScores(FeedJob):
    """Maintains each movie's count and average of active votes as users change and withdraw them.

    Each batch reads only the buckets of the affected votes and movies, and writes only the
    changed rows. Changes may arrive out of order.
    """

    def stream(self) -> DataFrame:
        return self.feed()

    def store_batch(self, batch: DataFrame, version: Version) -> None:
        VoteScores(self.store).apply(version, batch)

    def result(self) -> DataFrame:
        avg_rating = mean_rating(F.col("vote_sum").cast("double"), "vote_count")
        scores = VoteScores(self.store).read()
        return scores.select("movie_id", "vote_count", avg_rating, "withdrawn_count")
