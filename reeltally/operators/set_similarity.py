"""Find users with near-duplicate movie sets, without an all-pairs comparison.

This is a prefix-filter similarity join (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). With each set sorted by ascending movie popularity, two similar sets must share a
movie in their prefixes, so universally rated movies do not generate candidate pairs.
Every filter below only discards pairs that cannot reach the threshold, so no pair is missed.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.ordering import with_running_totals
from reeltally.operators.skew import balanced_join
from reeltally.sources.scratch import Workspace, materialize


def find_similar_users(links: DataFrame, min_size: int, threshold: float) -> DataFrame:
    """Return pairs `user_a` < `user_b` with Jaccard >= `threshold` and set sizes >= `min_size`."""
    members, matches = find_similar_sets(links, min_size, threshold)
    user_matches = materialize(balanced_join(members, matches, "set_id"))
    pairs = balanced_join(
        user_matches, members.toDF("other_id", "other_user"), "other_id"
    )
    is_canonical = (F.col("set_id") != F.col("other_id")) | (
        F.col("user_id") < F.col("other_user")
    )
    return pairs.filter(is_canonical).select(
        F.least("user_id", "other_user").alias("user_a"),
        F.greatest("user_id", "other_user").alias("user_b"),
        "shared_movies",
        "similarity",
    )


def find_similar_sets(
    links: DataFrame, min_size: int, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the users of each distinct movie set, and the pairs of sets that meet `threshold`.

    Identical sets are deduplicated and identified by their minimum user id, so duplicates add no
    search cost. The first DataFrame has `set_id` and `user_id`. The second has `set_id`,
    `other_id`, `shared_movies` and `similarity`, and also pairs each set with itself.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"The threshold must be above 0 and at most 1: {threshold}")
    ratio = Fraction(threshold).limit_denominator(10_000)
    with Workspace(links.sparkSession) as workspace:
        links = workspace.save(links)
        users = workspace.save(
            _build_set_signatures(links).filter(F.col("size") >= min_size)
        )
        signature_cols = ["size", "bitmap", "digest_1", "digest_2"]
        sets = workspace.save(
            users.groupBy(*signature_cols).agg(F.min("user_id").alias("set_id"))
        )
        members = balanced_join(users, sets, signature_cols).select("set_id", "user_id")

        set_metadata = sets.select("set_id", "size", "bitmap")
        items = balanced_join(
            links.withColumnRenamed("user_id", "set_id"), set_metadata, "set_id"
        )
        items = workspace.save(items)
        matches = _verify_candidates(
            workspace.save(_candidates(items, ratio, workspace)), items, ratio
        )
        self_matches = sets.select("set_id", "set_id", "size", F.lit(1.0)).toDF(
            *matches.columns
        )
        return materialize(members), materialize(matches.unionByName(self_matches))


def _build_set_signatures(links: DataFrame) -> DataFrame:
    """Summarize each user's movie set as its size, a 128-bit digest and an XOR bitmap."""
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash("movie_id"), 64)
    )
    return links.groupBy("user_id").agg(
        F.count("*").alias("size"),
        F.bit_xor(bit).alias("bitmap"),
        *[
            F.bit_xor(F.xxhash64(F.lit(n), "movie_id")).alias(f"digest_{n}")
            for n in (1, 2)
        ],
    )


def _candidates(items: DataFrame, ratio: Fraction, workspace: Workspace) -> DataFrame:
    """Generate candidate pairs with overlapping prefixes, where `other_size` <= `size`."""
    popularity = items.groupBy("movie_id").agg(F.count("*").alias("popularity"))
    ranked = with_running_totals(
        balanced_join(items, popularity, "movie_id"),
        ["set_id"],
        ["popularity", "movie_id"],
        {"position": F.lit(1)},
        workspace.save,
    )
    size = F.col("size")
    other_size = F.col("other_size")
    remaining = F.col("rest")
    ranked = ranked.select(
        "movie_id",
        "set_id",
        "size",
        "bitmap",
        (size - F.col("position") + 1).alias("rest"),
    )
    # Prefix filter: enough movies must remain from the first shared one to reach the overlap.
    probes = workspace.save(ranked.filter(_meets_ratio(remaining, ratio, size)))
    index = probes.filter(_meets_jaccard_threshold(remaining, size, size, ratio))
    index = index.toDF(
        "movie_id", "other_id", "other_size", "other_bitmap", "other_rest"
    )

    # The bitmaps' Hamming distance is a lower bound on the size of the symmetric difference.
    hamming = F.bit_count(F.col("bitmap").bitwiseXOR(F.col("other_bitmap")))
    max_shared = F.least(
        remaining, F.col("other_rest"), F.floor((size + other_size - hamming) / 2)
    )
    smaller = (other_size < size) | (
        (other_size == size) & (F.col("other_id") < F.col("set_id"))
    )
    return (
        balanced_join(probes, index, "movie_id")
        .filter(smaller & _meets_jaccard_threshold(max_shared, size, other_size, ratio))
        .select("set_id", "other_id", "size", "other_size")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, ratio: Fraction
) -> DataFrame:
    set_movies = items.select("set_id", "movie_id")
    shared = F.col("shared_movies")
    size = F.col("size")
    other_size = F.col("other_size")
    similarity = shared / (size + other_size - shared)
    return (
        balanced_join(set_movies.toDF("other_id", "movie_id"), candidates, "other_id")
        .join(set_movies, ["set_id", "movie_id"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared_movies"))
        .filter(_meets_jaccard_threshold(shared, size, other_size, ratio))
        .select("set_id", "other_id", shared, similarity.alias("similarity"))
    )


def _meets_jaccard_threshold(
    shared: Column, size: Column, other_size: Column, ratio: Fraction
) -> Column:
    return _meets_ratio(shared, ratio, size + other_size - shared)


def _meets_ratio(numerator: Column, ratio: Fraction, denominator: Column) -> Column:
    """Check `numerator / denominator >= ratio` in integers, so rounding never drops a tie."""
    return numerator * ratio.denominator >= denominator * ratio.numerator
