"""Joins against a movie catalog whose ids may be duplicated, be missing or share a title.

Movies can be keyed in two ways. By id, each rated id keeps one row and gets one title. By title,
each rating is joined to every catalog row with its id, and rows that share a title are aggregated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.ratings import has_movie_id, mean_rating
from reeltally.functions.titles import NO_GENRES
from reeltally.operators.skew import balanced_join
from reeltally.operators.totals import rollup_aggregates


def distinct_movie_ids(df: DataFrame) -> DataFrame:
    """Return the distinct movie ids in `df`."""
    return df.filter(has_movie_id()).select("movie_id").distinct()


def movie_titles(movies: DataFrame) -> DataFrame:
    """Deduplicate to one title per id, taking the max so the result is independent of row order."""
    return (
        movies.filter(has_movie_id())
        .groupBy("movie_id")
        .agg(F.max("title").alias("title"))
    )


def with_title(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add `title` to rows already aggregated by movie, defaulting to '' if the catalog has none."""
    return join_titles(df, movie_titles(movies))


def join_titles(df: DataFrame, titles: DataFrame) -> DataFrame:
    """Like `with_title`, but for titles already deduplicated by `movie_titles`."""
    joined = df.join(titles, "movie_id", "left")
    return joined.withColumn("title", F.coalesce("title", F.lit("")))


def with_sanitized_title(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Like `with_title`, but replace tabs with spaces so the title is safe for TSV output."""
    return with_title(df, movies).withColumn(
        "title", F.replace("title", F.lit("\t"), F.lit(" "))
    )


def aggregate_by_title(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Roll up per-movie totals by title and add `avg_rating`.

    This is equivalent to joining every rating to the catalog, but joins only one row per movie.
    """
    joined = balanced_join(movies.select("movie_id", "title"), totals, "movie_id")
    return joined.groupBy("title").agg(*rollup_aggregates()).select("*", mean_rating())


def join_ratings_to_catalog(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per rating and matching catalog row, with that catalog row's title."""
    joined = balanced_join(ratings, movies.select("movie_id", "title"), "movie_id")
    return joined.select("user_id", "movie_id", "title", "rating", "rated_at")


def filter_reviewed_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the catalog rows, including duplicates, of movies with at least one rating."""
    return balanced_join(
        movies.filter(has_movie_id()),
        distinct_movie_ids(ratings),
        "movie_id",
        "left_semi",
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """Return the distinct (`movie_id`, `genre`) pairs, excluding empty genres and `NO_GENRES`."""
    genre = F.explode(F.split("genres", r"\|")).alias("genre")
    exploded = movies.filter(has_movie_id()).select("movie_id", genre)
    return exploded.filter(~F.col("genre").isin("", NO_GENRES)).distinct()


def genre_lists(movies: DataFrame) -> DataFrame:
    """Return an array of distinct `genres` for each movie id that has at least one."""
    return (
        movie_genres(movies)
        .groupBy("movie_id")
        .agg(F.collect_list("genre").alias("genres"))
    )
