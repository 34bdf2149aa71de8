"""Input data quality checks, and reconciliation of the reports by movie id and by title."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.ratings import (
    TOP_RATED_THRESHOLDS,
    Thresholds,
    has_both_ids,
    has_movie_id,
    is_half_star,
    coalesce_zero,
)
from reeltally.functions.times import has_valid_timestamp
from reeltally.functions.titles import match_key
from reeltally.operators.catalog import (
    distinct_movie_ids,
    movie_titles,
    aggregate_by_title,
    with_title,
)
from reeltally.operators.compare import bag_difference
from reeltally.operators.skew import balanced_join
from reeltally.operators.totals import aggregate_by_movie
from reeltally.operators.votes import USER_MOVIE_KEY
from reeltally.sources.scratch import materialize
from reeltally.sources.tables import RATING_COLUMNS


def reconcile_popularity(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the multiset difference of the popularity reports' (`review_count`, `title`) rows."""
    totals = materialize(aggregate_by_movie(ratings))
    by_movie = with_title(totals, movies).select("review_count", "title")
    by_title = aggregate_by_title(totals, movies).select("review_count", "title")
    return bag_difference(by_movie, by_title, sides=("by_movie", "by_title"))


def reconcile_top_rated(
    movies: DataFrame, ratings: DataFrame, thresholds: Thresholds = TOP_RATED_THRESHOLDS
) -> DataFrame:
    """Return titles that appear in only one top-rated report, or in both with different counts."""
    totals = materialize(aggregate_by_movie(ratings))
    by_movie = with_title(totals.filter(thresholds.passed()), movies)
    by_title = aggregate_by_title(totals, movies).filter(thresholds.passed())
    entries = by_movie.select(
        "title", F.col("review_count").alias("movie_reviews")
    ).unionByName(
        by_title.select("title", F.col("review_count").alias("title_reviews")),
        allowMissingColumns=True,
    )
    title_totals = entries.groupBy("title").agg(
        F.count("movie_reviews").alias("movie_count"),
        F.sum("movie_reviews").alias("movie_reviews"),
        F.sum("title_reviews").alias("title_reviews"),
    )
    is_mismatch = (F.col("movie_count") > 1) | (
        F.col("movie_reviews") != F.col("title_reviews")
    )
    status = (
        F.when(F.isnull("title_reviews"), "only_by_movie")
        .when(F.isnull("movie_reviews"), "only_by_title")
        .when(is_mismatch, "differs")
    )
    count_cols = [
        "movie_count",
        coalesce_zero("movie_reviews"),
        coalesce_zero("title_reviews"),
    ]
    return title_totals.select("title", status.alias("status"), *count_cols).filter(
        F.isnotnull("status")
    )


def shared_titles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return movie ids that share a title, with review counts per id and per title."""
    entries = movies.select("title", "movie_id").dropna().distinct()
    movie_stats = balanced_join(
        entries, aggregate_by_movie(ratings), "movie_id", "left"
    )
    movie_stats = materialize(
        movie_stats.select(
            "title", "movie_id", coalesce_zero("review_count"), "avg_rating"
        )
    )
    title_totals = movie_stats.groupBy("title").agg(
        F.count("*").alias("id_count"), F.sum("review_count").alias("title_reviews")
    )
    return balanced_join(
        movie_stats, title_totals.filter(F.col("id_count") > 1), "title"
    ).select(
        "title", "movie_id", "id_count", "review_count", "avg_rating", "title_reviews"
    )


def repeated_movie_ids(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return duplicate catalog ids and the review overcount they cause in reports by title."""
    catalog_stats = (
        movies.filter(has_movie_id())
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("catalog_rows"),
            F.count_distinct("title").alias("title_count"),
            F.coalesce(F.max("title"), F.lit("")).alias("kept_title"),
        )
    )
    duplicates = catalog_stats.filter(F.col("catalog_rows") > 1)
    return (
        duplicates.join(aggregate_by_movie(ratings), "movie_id", "left")
        .select(*duplicates.columns, coalesce_zero("review_count"))
        .withColumn(
            "surplus_reviews", F.col("review_count") * (F.col("catalog_rows") - 1)
        )
    )


def title_variants(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Group titles differing only in case, accents, spacing or punctuation, with total reviews."""
    entries = movies.select("title", "movie_id").dropna().distinct()
    normalized = materialize(entries.withColumn("match_key", match_key(F.col("title"))))
    normalized = normalized.filter(F.col("match_key") != "")
    spellings = normalized.groupBy("match_key").agg(
        F.sort_array(F.collect_set("title")).alias("titles")
    )
    movie_keys = normalized.select("match_key", "movie_id").distinct()
    totals = (
        balanced_join(movie_keys, aggregate_by_movie(ratings), "movie_id", "left")
        .groupBy("match_key")
        .agg(
            F.count("*").alias("movie_count"),
            F.sum("review_count").alias("review_count"),
        )
    )
    variants = spellings.filter(F.size("titles") > 1).join(totals, "match_key")
    return variants.select(
        "match_key", "titles", "movie_count", coalesce_zero("review_count")
    )


def catalog_gaps(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return catalog movies with no ratings, and rated movie ids missing from the catalog."""
    catalog = movie_titles(movies).withColumn("listed", F.lit(True))
    gap_type = F.when(F.isnull("review_count"), "unrated").when(
        F.isnull("listed"), "unlisted"
    )
    return (
        catalog.join(aggregate_by_movie(ratings), "movie_id", "full")
        .select(
            "movie_id",
            gap_type.alias("gap"),
            "title",
            coalesce_zero("review_count"),
            "avg_rating",
        )
        .filter(F.isnotnull("gap"))
    )


def ratings_quality_profile(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the count and fraction of ratings that fail each data quality check.

    All checks share one scan, aggregating by distinct row, then by (user, movie), then by movie.
    """
    row_checks = {
        "all_rows": F.lit(True),
        "null_user": F.isnull("user_id"),
        "null_movie": F.isnull("movie_id"),
        "null_rating": F.isnull("rating"),
        "null_time": F.isnull("rated_at"),
        "off_scale": ~is_half_star(),
        "bad_time": F.isnotnull("rated_at") & ~has_valid_timestamp(),
    }
    distinct_rows = ratings.groupBy(*RATING_COLUMNS).agg(F.count("*").alias("copies"))
    pair_counts = distinct_rows.groupBy(*USER_MOVIE_KEY).agg(
        *[
            _sum_if(condition, "copies").alias(name)
            for name, condition in row_checks.items()
        ],
        (F.sum("copies") - F.count("*")).alias("repeated_row"),
        F.when(has_both_ids(), F.sum("copies") - 1).alias("repeated_pair"),
    )
    sums = [
        F.sum(name).alias(name)
        for name in (*row_checks, "repeated_row", "repeated_pair")
    ]
    catalog_ids = distinct_movie_ids(movies).withColumn("listed", F.lit(True))
    unlisted_count = _sum_if(has_movie_id() & F.isnull("listed"), "all_rows").alias(
        "unlisted_movie"
    )
    counts = (
        pair_counts.groupBy("movie_id").agg(*sums).join(catalog_ids, "movie_id", "left")
    )
    counts = counts.agg(*sums, unlisted_count).fillna(0)
    return (
        counts.withColumn("total", F.col("all_rows"))
        .unpivot("total", counts.columns, "check_name", "row_count")
        .select(
            "check_name", "row_count", F.try_divide("row_count", "total").alias("share")
        )
    )


def compare_data_sets(
    small: tuple[DataFrame, DataFrame],
    large: tuple[DataFrame, DataFrame],
    thresholds: Thresholds = TOP_RATED_THRESHOLDS,
) -> DataFrame:
    """Compare counts and averages of the titles top rated in either (movies, ratings) data set."""

    def compute_title_stats(
        prefix: str, movies: DataFrame, ratings: DataFrame
    ) -> DataFrame:
        totals = aggregate_by_title(
            aggregate_by_movie(ratings), movies.filter(F.col("title") != "")
        )
        return totals.select(
            "title",
            F.col("review_count").alias(f"{prefix}_count"),
            F.col("avg_rating").alias(f"{prefix}_avg"),
        )

    title_stats = compute_title_stats("small", *small).join(
        compute_title_stats("large", *large), "title", "full"
    )
    title_stats = title_stats.fillna(0, ["small_count", "large_count"])
    in_small = thresholds.passed("small_count", "small_avg")
    in_large = thresholds.passed("large_count", "large_avg")
    top_in = (
        F.when(in_small & in_large, "both").when(in_small, "small").otherwise("large")
    )
    return title_stats.filter(in_small | in_large).select(
        "title",
        top_in.alias("top_in"),
        "small_count",
        "small_avg",
        "large_count",
        "large_avg",
    )


def _sum_if(condition: Column, value_col: str) -> Column:
    return F.sum(F.when(condition, F.col(value_col)))
