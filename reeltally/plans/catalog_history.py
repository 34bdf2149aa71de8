"""Build catalog history (SCD Type 2) from an initial snapshot and its updates.

A merged catalog keeps only each movie's latest title. Historical reports and ratings need the
title that was valid at the time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.ratings import has_movie_id
from reeltally.operators.ordering import greatest_per_key, with_running_totals
from reeltally.operators.skew import balanced_join
from reeltally.sources.scratch import materialize

_VERSION_KEY = ["movie_id", "version"]


def catalog_versions(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """Return every version of each movie with its validity interval [`valid_from`, `valid_to`).

    A null `valid_from` marks the initial snapshot, and a null `valid_to` the current version. A
    delete closes the previous version and consumes a `version` number, but produces no row.
    """
    versions = _build_versioned_entries(movies, updates)
    end_times = versions.select("movie_id", F.col("version") - 1, "changed_at").toDF(
        *_VERSION_KEY, "valid_to"
    )
    entries = versions.filter(~F.col("removed")).withColumnRenamed(
        "changed_at", "valid_from"
    )
    return entries.join(end_times, _VERSION_KEY, "left").select(
        *_VERSION_KEY, "title", "genres", "valid_from", "valid_to"
    )


def feed_titles_as_received(
    movies: DataFrame, updates: DataFrame, feed: DataFrame
) -> DataFrame:
    """Look up `listed` and `title` as of `received_at` for each feed row with a movie id.

    This is an as-of join. A running count over the union of catalog changes and feed rows assigns
    each row its version, so a row matches at most one entry however often a movie changes.
    """
    versions = _build_versioned_entries(movies, updates)
    changes = versions.select("movie_id", F.col("changed_at").alias("received_at"))
    feed_events = feed.filter(has_movie_id()).select(
        "feed_id", "received_at", "movie_id"
    )
    # Changes have a null feed id, so they sort before feed rows with the same timestamp.
    is_change = F.isnull("feed_id")
    timeline = with_running_totals(
        feed_events.unionByName(changes, allowMissingColumns=True),
        ["movie_id"],
        ["received_at", "feed_id"],
        {"version": is_change.cast("int")},
    )
    enriched = balanced_join(
        materialize(timeline.filter(~is_change)), versions, _VERSION_KEY, "left"
    )
    is_listed = F.col("removed").eqNullSafe(False).alias("listed")
    return enriched.select(*feed_events.columns, is_listed, "title")


def _build_versioned_entries(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """Assign versions, from 1, to each movie's initial entry and its last update per timestamp."""
    snapshot = movies.filter(has_movie_id()).withColumn("removed", F.lit(False))
    changelog = snapshot.unionByName(updates, allowMissingColumns=True)
    deduplicated = greatest_per_key(
        changelog, ["movie_id", "changed_at"], ["update_id", "title", "genres"]
    )
    versions = with_running_totals(
        deduplicated, ["movie_id"], ["changed_at"], {"version": F.lit(1)}
    )
    return materialize(versions)
