"""Approximate analyses using sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.ratings import (
    TOP_RATED_THRESHOLDS,
    Thresholds,
    has_both_ids,
    has_movie_id,
    has_user_id,
)
from reeltally.functions.times import rated_day
from reeltally.operators.catalog import movie_genres
from reeltally.operators.ordering import with_row_number
from reeltally.operators.totals import aggregate_by_movie

PERCENTILES = (10, 25, 50, 75, 90, 99)

# HyperLogLog with 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def yearly_rater_summaries(ratings: DataFrame) -> DataFrame:
    """Build an HLL sketch of raters per movie and UTC `year` (null for undated ratings)."""
    return (
        ratings.filter(has_both_ids())
        .groupBy("movie_id", F.year(rated_day()).alias("year"))
        .agg(F.count("*").alias("review_count"), _rater_sketch())
    )


def distinct_raters(summaries: DataFrame) -> DataFrame:
    """Estimate distinct raters per movie by merging the given `yearly_rater_summaries` rows."""
    return summaries.groupBy("movie_id").agg(
        F.count("*").alias("period_count"),
        F.sum("review_count").alias("review_count"),
        F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("approx_raters"),
    )


def most_reviewed(ratings: DataFrame, support_denominator: int = 200) -> DataFrame:
    """Find the heavy hitters: movies with at least 1 / `support_denominator` of all reviews.

    The first pass finds candidates in fixed memory (Misra-Gries), with no false negatives. The
    second pass counts only those candidates, so the returned counts are exact.
    """
    reviews = ratings.filter(has_movie_id()).select("movie_id")
    candidates = reviews.stat.freqItems(
        ["movie_id"], support=0.5 / support_denominator
    ).first()[0]
    candidate_id = F.when(F.col("movie_id").isin(candidates), F.col("movie_id"))
    counts = reviews.groupBy(candidate_id.alias("movie_id")).agg(
        F.count("*").alias("approx_count")
    )
    summary = counts.agg(
        F.collect_list(F.struct(*counts.columns)).alias("counts"),
        F.sum("approx_count").alias("total_reviews"),
    )
    is_frequent = F.col("approx_count") * support_denominator >= F.col("total_reviews")
    return summary.select(F.inline("counts"), "total_reviews").filter(
        has_movie_id() & is_frequent
    )


def popularity_quantiles(
    ratings: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    thresholds: Thresholds = TOP_RATED_THRESHOLDS,
) -> DataFrame:
    """Estimate percentiles of reviews per movie, reviews per user and average movie rating.

    Averages include only movies that pass the review count threshold.
    """
    probabilities = [percentile / 100 for percentile in percentiles]

    def build_summary_struct(measure: str, value: Column) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(value).alias("value_count"),
            F.percentile_approx(
                value.cast("double"), probabilities, _PERCENTILE_ACCURACY
            ).alias("values"),
        )

    def summarize(df: DataFrame, **measures: Column) -> DataFrame:
        summaries = F.array(
            *[build_summary_struct(name, value) for name, value in measures.items()]
        )
        return df.agg(summaries.alias("summaries")).select(F.inline("summaries"))

    movie_summaries = summarize(
        aggregate_by_movie(ratings),
        movie_reviews=F.col("review_count"),
        movie_average=F.when(thresholds.enough_reviews(), F.col("avg_rating")),
    )
    reviews_per_user = ratings.filter(has_user_id()).groupBy("user_id").count()
    return (
        movie_summaries.unionByName(
            summarize(reviews_per_user, user_reviews=F.col("count"))
        )
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("index", "percentile")
        )
        .withColumn("approx_value", F.get("values", F.col("index")))
        .select("measure", "percentile", "value_count", "approx_value")
    )


def genre_audience_overlap(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the rater sets for each pair of genres.

    Ratings are pre-aggregated to one sketch per movie before the catalog join, and to one per genre
    before the self-join.
    """
    by_movie = ratings.filter(has_both_ids()).groupBy("movie_id").agg(_rater_sketch())
    by_genre = movie_genres(movies).join(by_movie, "movie_id").groupBy("genre")
    genre_sketches = with_row_number(
        by_genre.agg(F.hll_union_agg("raters").alias("raters")), "genre"
    )

    preceding_ranks = F.explode(F.sequence(F.lit(1), F.col("place") - 1))
    right = genre_sketches.filter(F.col("place") > 1).withColumn(
        "place", preceding_ranks
    )
    left = genre_sketches.toDF("place", "genre_a", "a")
    pairs = left.join(right.toDF("place", "genre_b", "b"), "place")
    union_size = F.hll_sketch_estimate(F.hll_union("a", "b"))
    intersection_size = (
        F.hll_sketch_estimate("a") + F.hll_sketch_estimate("b") - union_size
    )
    return pairs.select(
        "genre_a",
        "genre_b",
        union_size.alias("approx_either"),
        F.least(F.greatest(intersection_size, F.lit(0)), union_size).alias(
            "approx_both"
        ),
    )


def _rater_sketch() -> Column:
    return F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("raters")
