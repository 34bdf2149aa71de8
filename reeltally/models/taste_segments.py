"""K-means segmentation of regular users by the genres they rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltally.functions.ratings import has_both_ids
from reeltally.operators.catalog import movie_genres
from reeltally.operators.ordering import with_row_number
from reeltally.operators.skew import balanced_join, repartition_evenly
from reeltally.operators.votes import USER_MOVIE_KEY, distinct_links
from reeltally.session import task_count
from reeltally.sources.scratch import Workspace, materialize


def build_taste_segments(
    movies: DataFrame,
    ratings: DataFrame,
    num_segments: int = 8,
    movie_threshold: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Return each regular user's `segment` and `distance` from its centroid.

    A regular user has rated more than `movie_threshold` movies that have a genre. Their profile
    counts those movies by genre, normalized to sum to 1.
    """
    with Workspace(ratings.sparkSession) as workspace:
        pairs = distinct_links(
            repartition_evenly(
                ratings.filter(has_both_ids()).select(*USER_MOVIE_KEY), ["user_id"]
            )
        )
        profiles = _build_genre_profiles(
            *workspace.save_all(pairs, _index_genres(movies, workspace))
        )
        # K-means initialization depends on row order, which must not vary with the task count.
        regular_users = profiles.filter(F.col("movie_count") > movie_threshold).hint(
            "rebalance", "user_id"
        )
        regular_users = workspace.save(regular_users.sortWithinPartitions("user_id"))
        assignments = materialize(
            _assign_segments(regular_users, num_segments, seed, workspace)
        )
    distance = _euclidean_distance(F.col("profile"), F.col("center")).alias("distance")
    with_centroids = balanced_join(
        assignments, materialize(_compute_centroids(assignments)), "segment"
    )
    return with_centroids.select("user_id", "movie_count", "segment", distance)


def _index_genres(movies: DataFrame, workspace: Workspace) -> DataFrame:
    """Encode each movie's `genres` as zero-based indices, one feature dimension per genre."""
    pairs = workspace.save(movie_genres(movies))
    genre_index = workspace.save(
        with_row_number(pairs.select("genre").distinct(), "genre")
    )
    genres = F.collect_list((F.col("place") - 1).cast("int")).alias("genres")
    return balanced_join(pairs, genre_index, "genre").groupBy("movie_id").agg(genres)


def _build_genre_profiles(pairs: DataFrame, genres: DataFrame) -> DataFrame:
    """Build each user's `profile`, a map from genre to share."""
    counts = F.map_from_entries(F.collect_list(F.struct("genre", "count")))
    with_genres = balanced_join(pairs, genres, "movie_id", tasks=task_count(pairs))
    return (
        repartition_evenly(with_genres, ["user_id"], judged_by=pairs)
        .select("user_id", F.posexplode("genres").alias("index", "genre"))
        .groupBy("user_id", "genre")
        .agg(
            F.count("*").alias("count"), F.count_if(F.col("index") == 0).alias("movies")
        )
        .groupBy("user_id")
        .agg(
            F.sum("movies").alias("movie_count"),
            F.sum("count").alias("total"),
            counts.alias("n"),
        )
        .withColumn(
            "profile", F.transform_values("n", lambda _, count: count / F.col("total"))
        )
        .select("user_id", "movie_count", "profile")
    )


def _assign_segments(
    users: DataFrame, num_segments: int, seed: int, workspace: Workspace
) -> DataFrame:
    max_genre_index = users.agg(F.max(F.array_max(F.map_keys("profile")))).first()[0]
    if max_genre_index is None:
        return users.withColumn("segment", F.lit(0))
    # No built-in function creates a sparse vector, so write its struct and read it as a VectorUDT.
    entries = F.sort_array(F.map_entries("profile"))
    sparse = F.struct(
        F.lit(0), F.lit(max_genre_index + 1), entries["key"], entries["value"]
    )
    serialized = users.withColumn(
        "features", sparse.cast(VectorUDT.sqlType().simpleString())
    )
    points = workspace.save(
        serialized, StructType(list(users.schema)).add("features", VectorUDT())
    )
    # Spark's block solver fails if there are fewer distinct points than segments.
    kmeans = KMeans(predictionCol="segment", k=num_segments, seed=seed, solver="row")
    return kmeans.fit(points).transform(points).select(*users.columns, "segment")


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    """Compute each segment's mean profile. Profiles sum to 1, so its total share is its size."""
    sums = F.map_from_entries(F.collect_list(F.struct("genre", "share")))
    return (
        assignments.select("segment", F.explode("profile").alias("genre", "share"))
        .groupBy("segment", "genre")
        .agg(F.sum("share").alias("share"))
        .groupBy("segment")
        .agg(sums.alias("sums"), F.round(F.sum("share")).alias("size"))
        .withColumn(
            "center", F.transform_values("sums", lambda _, total: total / F.col("size"))
        )
        .select("segment", "center")
    )


def _euclidean_distance(left: Column, right: Column) -> Column:
    diffs = F.map_zip_with(
        left, right, lambda _, a, b: F.zeroifnull(a) - F.zeroifnull(b)
    )
    return F.sqrt(
        F.aggregate(
            F.map_values(diffs), F.lit(0.0), lambda acc, diff: acc + diff * diff
        )
    )
