"""User-level analytics: rater profiles, cohort retention and similar-account detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.ratings import has_both_ids, has_user_id, is_rating_in_range
from reeltally.functions.times import has_valid_timestamp, rated_month
from reeltally.operators.catalog import genre_lists
from reeltally.operators.components import connected_components, relabel
from reeltally.operators.set_similarity import find_similar_sets, find_similar_users
from reeltally.operators.skew import balanced_join
from reeltally.operators.totals import pooled_mean, rating_aggregates
from reeltally.operators.votes import USER_MOVIE_KEY, distinct_links
from reeltally.sources.scratch import materialize


def rater_profiles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each user's activity, mean rating versus all users' on the same movies, and top genre."""
    valid_ts = F.when(has_valid_timestamp(), F.col("rated_at"))
    user_movie_totals = materialize(
        ratings.filter(has_both_ids() & is_rating_in_range())
        .groupBy(*USER_MOVIE_KEY)
        .agg(
            *rating_aggregates(),
            F.min(valid_ts).alias("first_at"),
            F.max(valid_ts).alias("last_at"),
        )
        .drop("review_count")
    )
    movie_averages = user_movie_totals.groupBy("movie_id").agg(
        pooled_mean().alias("movie_avg")
    )
    movie_attributes = materialize(
        movie_averages.join(genre_lists(movies), "movie_id", "left")
    )

    # Count a movie's ratings only on its first exploded genre row, so that one aggregation yields
    # both user totals and genre counts without double counting.
    is_first_genre = F.zeroifnull("index") == 0
    metrics = {
        "score_count": F.col("score_count"),
        "movie_count": F.lit(1),
        "rating_sum": F.col("rating_sum"),
        "crowd_sum": F.col("movie_avg") * F.col("score_count"),
    }
    time_range_aggs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
    user_genre_totals = (
        balanced_join(user_movie_totals, movie_attributes, "movie_id")
        .select("*", F.posexplode_outer("genres").alias("index", "genre"))
        .groupBy("user_id", "genre")
        .agg(
            *[
                F.sum(F.when(is_first_genre, metric)).alias(name)
                for name, metric in metrics.items()
            ],
            *time_range_aggs,
            F.count("genre").alias("genre_movies"),
        )
    )
    top_genre = F.min(F.struct(-F.col("genre_movies"), "genre"))["genre"]
    return user_genre_totals.groupBy("user_id").agg(
        F.sum("score_count").alias("score_count"),
        F.sum("movie_count").alias("movie_count"),
        pooled_mean(),
        (F.sum("crowd_sum") / F.sum("score_count")).alias("crowd_avg"),
        *time_range_aggs,
        top_genre.alias("top_genre"),
    )


def rater_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Compute monthly retention for user cohorts, defined by the month of each user's first rating."""
    month = F.col("month")
    cohort = F.col("cohort_month")
    activity = ratings.filter(has_user_id() & has_valid_timestamp()).select(
        "user_id", rated_month().alias("month")
    )
    first_month = F.min(month).over(Window.partitionBy("user_id"))
    months_later = (
        (F.year(month) - F.year(cohort)) * 12 + F.month(month) - F.month(cohort)
    )
    return (
        activity.distinct()
        .withColumn("cohort_month", first_month)
        .groupBy(cohort, months_later.alias("months_later"))
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy(cohort))
        )
        .withColumn("active_share", F.col("active_users") / F.col("cohort_size"))
    )


def lookalike_raters(
    ratings: DataFrame, min_movies: int = 6, min_similarity: float = 0.8
) -> DataFrame:
    """Find user pairs that rated nearly the same movies and may be duplicate or coordinated accounts."""
    return find_similar_users(distinct_links(ratings), min_movies, min_similarity)


def lookalike_rings(
    ratings: DataFrame, min_movies: int = 6, min_similarity: float = 0.8
) -> DataFrame:
    """Group similar users into rings, the connected components of the user similarity graph.

    `ring_id` is the smallest user id in the ring. Users with no match are excluded. Unlike the
    pairwise output, this has one row per user regardless of ring size.
    """
    set_members, similar_sets = find_similar_sets(
        distinct_links(ratings), min_movies, min_similarity
    )
    components = connected_components(
        similar_sets.select("set_id", "other_id").toDF("a", "b")
    )
    ring_members = materialize(
        relabel(set_members, "set_id", components).withColumnRenamed(
            "set_id", "ring_id"
        )
    )
    ring_sizes = ring_members.groupBy("ring_id").agg(F.count("*").alias("ring_size"))
    members_with_size = balanced_join(
        ring_members, ring_sizes.filter(F.col("ring_size") > 1), "ring_id"
    )
    return members_with_size.select("user_id", "ring_id", "ring_size")
