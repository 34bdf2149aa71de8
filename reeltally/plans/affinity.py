"""Movie similarity and co-occurrence analyses. Results are exact, with no sampling of users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.ratings import has_both_ids
from reeltally.operators.cooccurrence import (
    symmetrize_pairs,
    jaccard,
    count_movie_pairs,
)
from reeltally.operators.list_totals import Measure, collect_lists
from reeltally.operators.ordering import top_n_per_group, with_row_number
from reeltally.operators.skew import balanced_join
from reeltally.operators.suggestions import top_unrated_movies
from reeltally.operators.votes import repartition_by_user, latest_votes, distinct_likes
from reeltally.sources.scratch import materialize

MIN_SHARED_FANS = 3

_X, _Y = "rating", "partner_rating"
_PEARSON_MEASURES = {
    "sum_x": Measure("sum", [_X]),
    "sum_y": Measure("sum", [_Y]),
    "sum_xx": Measure("sum", [_X, _X]),
    "sum_yy": Measure("sum", [_Y, _Y]),
    "sum_xy": Measure("sum", [_X, _Y]),
    # Detect zero variance with min/max: sums of non-half-star ratings have rounding error.
    "min_x": Measure("min", [_X]),
    "max_x": Measure("max", [_X]),
    "min_y": Measure("min", [_Y]),
    "max_y": Measure("max", [_Y]),
}
_CORRELATION_EPSILON = 1e-9


def similar_movies(
    ratings: DataFrame, limit: int = 10, min_shared_fans: int = MIN_SHARED_FANS
) -> DataFrame:
    """Return each movie's top `limit` neighbors by Jaccard similarity of their fan sets."""
    pairs = count_movie_pairs(distinct_likes(ratings), min_shared_fans)
    similarity_cols = [
        F.col("shared_users").alias("shared_fans"),
        jaccard().alias("similarity"),
    ]
    neighbors = symmetrize_pairs(pairs, *similarity_cols).withColumnRenamed(
        "other_id", "similar_id"
    )
    sort_order = [F.desc("similarity"), F.desc("shared_fans"), "similar_id"]
    return top_n_per_group(neighbors, "movie_id", sort_order, limit).select(
        "movie_id", "place", "similar_id", "shared_fans", "similarity"
    )


def movie_score_correlation(ratings: DataFrame, raters_above: int = 10) -> DataFrame:
    """Compute the Pearson correlation of users' latest ratings for each movie pair.

    Only pairs with more than `raters_above` common raters are included. The correlation is null if
    their ratings of either movie have zero variance.
    """
    pairs = count_movie_pairs(
        latest_votes(repartition_by_user(ratings)), raters_above + 1, _PEARSON_MEASURES
    )
    n = F.col("shared_users")
    sum_x = F.col("sum_x")
    sum_y = F.col("sum_y")
    scaled_var_x = n * F.col("sum_xx") - sum_x * sum_x
    scaled_var_y = n * F.col("sum_yy") - sum_y * sum_y
    pearson = F.try_divide(
        n * F.col("sum_xy") - sum_x * sum_y, F.sqrt(scaled_var_x * scaled_var_y)
    )
    is_constant = (F.col("min_x") == F.col("max_x")) | (
        F.col("min_y") == F.col("max_y")
    )
    is_negligible = F.abs(pearson) <= _CORRELATION_EPSILON
    return pairs.select(
        F.least("movie_id", "other_id").alias("movie_a"),
        F.greatest("movie_id", "other_id").alias("movie_b"),
        n.alias("common_raters"),
        F.when(is_constant, None)
        .when(is_negligible, 0.0)
        .otherwise(pearson)
        .alias("correlation"),
    )


def also_liked_recommendations(
    ratings: DataFrame,
    limit: int = 5,
    neighbors_per_movie: int = 20,
    min_shared_fans: int = MIN_SHARED_FANS,
) -> DataFrame:
    """Recommend up to `limit` unrated movies per user with item-based collaborative filtering.

    A candidate's score is the sum of its shared fan counts with each liked movie that has it as a
    nearest neighbor. `because_id` is the liked movie that contributes most to the score.
    """
    likes = materialize(distinct_likes(ratings))
    pair_counts = symmetrize_pairs(
        count_movie_pairs(likes, min_shared_fans), "shared_users"
    )
    sort_order = [F.desc("shared_users"), "other_id"]
    neighbors = top_n_per_group(
        pair_counts, "movie_id", sort_order, neighbors_per_movie
    )
    # Rank by descending weight, then ascending id, so a single min finds the top contributor.
    ranked_pairs = with_row_number(
        neighbors.drop("place"), F.desc("shared_users"), "movie_id"
    )
    ranked_pairs = materialize(
        ranked_pairs.toDF("reason", "because_id", "movie_id", "score")
    )
    recommendations = top_unrated_movies(
        likes.toDF("user_id", "because_id"),
        materialize(collect_lists(ranked_pairs, "because_id")),
        ratings.filter(has_both_ids()),
        limit,
        extras={"reason": Measure("min", ["reason"])},
    )
    with_reasons = balanced_join(
        materialize(recommendations),
        ranked_pairs.select("reason", "because_id"),
        "reason",
    )
    score = F.col("score").cast("bigint")
    return with_reasons.select("user_id", "place", "movie_id", score, "because_id")


def liked_together_sets(
    ratings: DataFrame, fans_above: int = 10, support_denominator: int = 5_000
) -> DataFrame:
    """Find frequent itemsets of two or three liked movies.

    An itemset must be liked by more than `fans_above` users and by at least
    1 / `support_denominator` of all users with a like. `lift` is the ratio of observed support to
    the support expected if likes were independent.
    """
    likes = materialize(distinct_likes(ratings))
    total_fans = likes.select("user_id").distinct().count()
    min_support_count = max(fans_above + 1, -(-total_fans // support_denominator))

    pairs = count_movie_pairs(likes, min_support_count)
    pair_itemsets = pairs.select(
        F.array("movie_id", "other_id").alias("movie_ids"),
        F.col("shared_users").alias("fan_count"),
        (F.col("movie_users") / total_fans * F.col("other_users") / total_fans).alias(
            "chance"
        ),
    )
    triple_itemsets = _count_frequent_triples(likes, pairs, min_support_count).select(
        F.array("a", "b", "c").alias("movie_ids"),
        "fan_count",
        (
            F.col("a_fans")
            / total_fans
            * F.col("b_fans")
            / total_fans
            * F.col("c_fans")
            / total_fans
        ).alias("chance"),
    )
    support = F.col("fan_count") / total_fans
    return pair_itemsets.unionByName(triple_itemsets).select(
        F.sort_array("movie_ids").alias("movie_ids"),
        "fan_count",
        support.alias("support"),
        (support / F.col("chance")).alias("lift"),
    )


def _count_frequent_triples(
    likes: DataFrame, pairs: DataFrame, min_support_count: int
) -> DataFrame:
    """Count the fans of frequent triples. Apriori pruning requires all three pairs to be frequent.

    Movies `a`, `b` and `c` are in ascending order of popularity, so the search starts from the
    smallest fan set and narrows it with semi joins.
    """
    edges = pairs.select("movie_id", "other_id", "movie_users", "other_users")

    def rename_edges(rare_col: str, popular_col: str) -> DataFrame:
        return edges.toDF(
            rare_col, popular_col, f"{rare_col}_fans", f"{popular_col}_fans"
        )

    def rename_likes(movie_col: str) -> DataFrame:
        return likes.withColumnRenamed("movie_id", movie_col)

    paths = balanced_join(
        rename_edges("a", "b"), rename_edges("b", "c").drop("b_fans"), "b"
    )
    candidates = materialize(
        paths.join(rename_edges("a", "c"), ["a", "c"], "left_semi")
    )
    prefixes = candidates.select("a", "b").distinct()
    pair_fans = materialize(
        balanced_join(rename_likes("a"), prefixes, "a").join(
            rename_likes("b"), ["user_id", "b"], "left_semi"
        )
    )
    return (
        balanced_join(pair_fans, candidates, ["a", "b"])
        .join(rename_likes("c"), ["user_id", "c"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("fan_count"))
        .filter(F.col("fan_count") >= min_support_count)
    )
