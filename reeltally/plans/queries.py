"""Entry points that run each analysis with default settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.catalog import filter_reviewed_movies
from reeltally.plans import (
    affinity,
    audits,
    catalog_history,
    estimates,
    feed,
    networks,
    raters,
    reports,
    scores,
    sequences,
    trends,
)
from reeltally.sources.scratch import scratch_folder, write_parquet
from reeltally.sources.tables import read_table, read_tables
from reeltally.sources.warehouse import MOVIES_TABLE, REVIEWS_TABLE


def popularity_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and title of each reviewed movie id, least reviewed first."""
    return reports.popularity_by_movie(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def popularity_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review counts aggregated by title, least reviewed first."""
    return reports.popularity_by_title(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def top_rated_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie ids with more than 10 reviews and an average above 4.0, ascending by average."""
    return reports.top_rated_by_movie(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def top_rated_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles whose combined ratings pass the top-rated thresholds, ascending by average."""
    return reports.top_rated_by_title(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def reviewed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog rows of movies that have at least one review."""
    return filter_reviewed_movies(*read_tables(spark, data_dir, "movies", "ratings"))


def reconcile_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that differ between the popularity reports by movie id and by title."""
    return audits.reconcile_popularity(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def reconcile_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles that differ between the top-rated reports by movie id and by title."""
    return audits.reconcile_top_rated(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def shared_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles shared by multiple movie ids, with each id's review statistics."""
    return audits.shared_titles(*read_tables(spark, data_dir, "movies", "ratings"))


def repeated_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate catalog ids and the review overcount they cause in reports by title."""
    return audits.repeated_movie_ids(*read_tables(spark, data_dir, "movies", "ratings"))


def title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spelling variants that the reports by title treat as separate titles."""
    return audits.title_variants(*read_tables(spark, data_dir, "movies", "ratings"))


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog movies with no ratings, and rated movie ids missing from the catalog."""
    return audits.catalog_gaps(*read_tables(spark, data_dir, "movies", "ratings"))


def ratings_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, invalid, orphaned and duplicate ratings."""
    return audits.ratings_quality_profile(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def compare_small_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top-rated titles of the small and large data sets."""
    is_data_row = F.col("line_no") > 1
    small = (
        MOVIES_TABLE.records(
            read_table(spark, data_dir, "movie_lines").filter(is_data_row)
        ),
        REVIEWS_TABLE.records(
            read_table(spark, data_dir, "rating_lines").filter(is_data_row)
        ),
    )
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    return audits.compare_data_sets(small, (movies, ratings))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, sum, mean and rater count per rated movie, without thresholds."""
    return scores.movie_rating_stats(read_table(spark, data_dir, "ratings"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count top-rated movies under alternative thresholds."""
    return scores.threshold_sweep(read_table(spark, data_dir, "ratings"))


def movie_score_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating quartiles, standard deviation and histogram per movie with enough reviews."""
    return scores.movie_score_spread(read_table(spark, data_dir, "ratings"))


def top_rated_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of low ratings that drops each movie from the top-rated list."""
    return scores.top_rated_margins(*read_tables(spark, data_dir, "movies", "ratings"))


def weighted_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank top-rated movies, shrinking averages with few reviews toward the global mean."""
    return scores.weighted_top_rated(*read_tables(spark, data_dir, "movies", "ratings"))


def popularity_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of review counts, with cumulative shares of movies and reviews."""
    return scores.popularity_long_tail(read_table(spark, data_dir, "ratings"))


def movie_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's monthly and cumulative metrics, and its rank within the month."""
    return trends.movie_monthly_trend(read_table(spark, data_dir, "ratings"))


def top_rated_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each movie was on the top-rated list."""
    return trends.top_rated_spells(read_table(spark, data_dir, "ratings"))


def trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten trending movies per week."""
    return trends.trending_movies(*read_tables(spark, data_dir, "movies", "ratings"))


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each movie's daily review count."""
    return trends.rating_bursts(read_table(spark, data_dir, "ratings"))


def top_rated_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that entered or left the top-rated list with each delivery."""
    return feed.top_rated_changes(
        *read_tables(spark, data_dir, "movies", "ratings", "rating_feed")
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival lag statistics per feed delivery."""
    return feed.feed_lateness(read_table(spark, data_dir, "rating_feed"))


def catalog_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each movie's title and genres, with its validity interval."""
    movies, updates = read_tables(spark, data_dir, "movies", "movie_updates")
    return catalog_history.catalog_versions(movies, updates)


def feed_titles_as_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each feed row's movie title as of the time the row was received."""
    tables = read_tables(spark, data_dir, "movies", "movie_updates", "rating_feed")
    return catalog_history.feed_titles_as_received(*tables)


def rater_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each rater's activity, average rating relative to all raters, and favorite genre."""
    return raters.rater_profiles(*read_tables(spark, data_dir, "movies", "ratings"))


def rater_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new raters."""
    return raters.rater_cohort_retention(read_table(spark, data_dir, "ratings"))


def approx_lookalike_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts with near-duplicate sets of rated movies."""
    return raters.lookalike_raters(read_table(spark, data_dir, "ratings"))


def lookalike_rater_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts with near-duplicate sets of rated movies for investigation as a group."""
    return raters.lookalike_rings(read_table(spark, data_dir, "ratings"))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top ten neighbors by Jaccard similarity of their fan sets."""
    return affinity.similar_movies(read_table(spark, data_dir, "ratings"))


def rated_next_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count forward and reverse transitions between consecutively rated movies."""
    return sequences.rated_next_movies(read_table(spark, data_dir, "ratings"))


def movie_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of ratings for movie pairs over their common raters."""
    return affinity.movie_score_correlation(read_table(spark, data_dir, "ratings"))


def also_liked_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five movies per user with item-based collaborative filtering."""
    return affinity.also_liked_recommendations(read_table(spark, data_dir, "ratings"))


def liked_together_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or three liked movies."""
    return affinity.liked_together_sets(read_table(spark, data_dir, "ratings"))


def bias_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie averages adjusted for user bias."""
    return networks.bias_adjusted_scores(read_table(spark, data_dir, "ratings"))


def reputation_weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted movie averages that downweight users who deviate from the consensus."""
    return networks.reputation_weighted_scores(read_table(spark, data_dir, "ratings"))


def movie_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's PageRank in the user-movie graph."""
    return networks.movie_influence_rank(read_table(spark, data_dir, "ratings"))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's connected component in the user-movie graph."""
    return networks.rating_graph_components(read_table(spark, data_dir, "ratings"))


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core of the user-movie graph in which every node has degree above ten."""
    return networks.dense_rating_core(read_table(spark, data_dir, "ratings"))


def movie_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of movies with shared fans."""
    return networks.movie_communities(read_table(spark, data_dir, "ratings"))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct raters per movie from stored yearly HLL sketches."""
    summaries = estimates.yearly_rater_summaries(read_table(spark, data_dir, "ratings"))
    stored_summaries = write_parquet(
        summaries, f"{scratch_folder(spark, 'sketches')}/yearly_raters"
    )
    return estimates.distinct_raters(stored_summaries)


def approx_most_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies with at least 0.5% of all reviews, using fixed memory."""
    return estimates.most_reviewed(read_table(spark, data_dir, "ratings"))


def approx_popularity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of review counts and averages to help choose thresholds."""
    return estimates.popularity_quantiles(read_table(spark, data_dir, "ratings"))


def approx_genre_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of raters shared by each pair of genres."""
    return estimates.genre_audience_overlap(
        *read_tables(spark, data_dir, "movies", "ratings")
    )
