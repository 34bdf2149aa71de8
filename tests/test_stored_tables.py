"""Persisted tables stay correct across out-of-order, repeated and interrupted runs."""

import re

import pytest
from pyspark.sql import functions as F

from reeltally.jobs.extracts import write_latest_votes, write_sample
from reeltally.jobs.history import MonthlyHistory
from reeltally.jobs.incremental import MovieStats
from reeltally.jobs.merges import CurrentCatalog, CurrentRatings
from reeltally.sources import filesystem
from reeltally.sources.keyed import KeyedTable
from reeltally.sources.tables import (
    MOVIE_UPDATES_SCHEMA,
    MOVIES_SCHEMA,
    RATING_FEED_SCHEMA,
    RATINGS_SCHEMA,
    read_tables,
)
from reeltally.sources.versions import VersionedFolder
from reeltally.sql import load_query_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    list_part_files,
    tuples,
    write_lines,
)

DECEMBER, JANUARY = 1_702_000_000, 1_705_000_000


def feed(spark, *rows, delivery=1):
    """Build a feed DataFrame from (user, movie, rating, rated_at); a null rating is a withdrawal."""
    indexed_rows = enumerate(rows, delivery * 100)
    feed_rows = [(n, delivery, n, *row, row[2] is None) for n, row in indexed_rows]
    return create_df(spark, RATING_FEED_SCHEMA, feed_rows)


def get_input_files(table, keys=None):
    return set(table.read(keys).inputFiles())


def test_keyed_table_auto_compaction_preserves_rows(spark, tmp_path):
    store = VersionedFolder(spark, str(tmp_path))
    table = KeyedTable(
        store, "t", "key INT, value INT", ["key"], ["value"], most_pending=2
    )
    assert table.read().isEmpty()
    for value in range(5):
        with store.commit() as version:
            table.upsert(version, create_df(spark, table.schema, [(value % 3, value)]))
    assert_same_rows(table.read(), [(0, 3), (1, 4), (2, 2)])
    layers = {
        re.search(r"(\d)/attempt_\w+/t/(\w+)", file).groups()
        for file in get_input_files(table)
    }
    assert layers == {("3", "merged_0_1"), ("4", "changes")}


def test_small_upsert_avoids_full_table_scan_and_rewrite(spark, tmp_path):
    store = VersionedFolder(spark, str(tmp_path))
    schema = "key BIGINT, value BIGINT"
    table = KeyedTable(
        store, "t", schema, ["key"], ["value"], most_pending=1, bucket_bytes=20_000
    )
    with store.commit() as version:
        table.upsert(
            version, spark.range(20_000).select("id", "id").toDF("key", "value")
        )
    base_files = get_input_files(table)
    for value in (6, 8, 9):
        with store.commit() as version:
            table.upsert(version, create_df(spark, schema, [(7, value)]))

    keys_df = create_df(spark, "key BIGINT", [(7,), (19_999,)])
    assert_same_rows(table.read(keys_df), [(7, 9), (19_999, 19_999)])
    assert (
        len(base_files) >= 8 and len(base_files & get_input_files(table, keys_df)) <= 2
    )
    assert base_files < get_input_files(table) and table.read().count() == 20_000


def test_finds_latest_version_without_listing_all_versions(
    spark, tmp_path, monkeypatch
):
    for version_number in range(700):
        write_lines(tmp_path / f"{version_number:010d}" / "attempt" / "_COMMITTED", [])
    write_lines(tmp_path / f"{700:010d}" / "stopped_attempt" / "rows", [])
    listed_paths = []
    original_child_names = filesystem.child_names
    monkeypatch.setattr(
        filesystem,
        "child_names",
        lambda _, path: listed_paths.append(path) or original_child_names(spark, path),
    )
    assert VersionedFolder(spark, str(tmp_path)).newest().number == 699
    assert len(listed_paths) < 40 and str(tmp_path) not in listed_paths


def test_write_latest_votes_overwrites_previous_output(spark, tmp_path):
    write_latest_votes(
        create_df(spark, RATINGS_SCHEMA, [(1, 1, 1.0, 1)]), str(tmp_path)
    )
    rows = [(2, 2, 5.0, None), (2, 2, 2.0, 7), (2, 2, 3.0, 7), (2, 2, 9.0, 8)]
    write_latest_votes(create_df(spark, RATINGS_SCHEMA, rows), str(tmp_path))
    assert tuples(
        VersionedFolder(spark, str(tmp_path)).current("votes", RATINGS_SCHEMA)
    ) == [rows[2]]


def test_delivery_merge_is_order_independent_and_idempotent(spark, edge_dir, tmp_path):
    ratings_df, feed_df = read_tables(spark, edge_dir, "ratings", "rating_feed")
    table = CurrentRatings(spark, str(tmp_path))
    table.merge(feed_df.filter("delivery_no > 3"))
    table.load(ratings_df)
    table.merge(feed_df.filter("delivery_no <= 12"))
    assert_matches_sql(table.read(), load_query_sql("merge_rating_feed"), edge_dir)


def test_late_rating_does_not_override_newer_withdrawal(
    spark, tmp_path, stopped_before_commit
):
    table = CurrentRatings(spark, str(tmp_path))
    table.load(create_df(spark, RATINGS_SCHEMA, [(1, 1, 3.0, 10), (1, 2, 7.0, 10)]))
    withdrawal_df = feed(spark, (1, 1, None, 30))
    with stopped_before_commit():
        table.merge(withdrawal_df)
    assert tuples(table.read()) == [(1, 1, 3.0, 10, "ratings")]

    table.merge(withdrawal_df, compact=True)
    table.merge(feed(spark, (1, 1, 5.0, 20), delivery=2))
    assert table.read().isEmpty()
    table.merge(feed(spark, (1, 1, 4.0, 40), (1, 1, 4.0, -1), delivery=3))
    assert tuples(table.read()) == [(1, 1, 4.0, 40, "feed")]
    assert_same_rows(
        table.unusable(), [(1, 2, 7.0, 10, False, None), (1, 1, 4.0, -1, False, 301)]
    )


def test_late_catalog_update_does_not_override_newer_delete(spark, tmp_path):
    catalog = CurrentCatalog(spark, str(tmp_path))
    catalog.load(create_df(spark, MOVIES_SCHEMA, [(1, "A", None), (2, "B", None)]))
    delete_df = create_df(spark, MOVIE_UPDATES_SCHEMA, [(1, 1, None, None, True, 20)])
    late_rows = [(2, 1, "A2", None, False, 10), (3, 2, None, "X", False, -5)]
    late_df = create_df(spark, MOVIE_UPDATES_SCHEMA, late_rows)
    for updates_df in (delete_df, late_df, delete_df):
        catalog.merge(updates_df, compact=updates_df is delete_df)
    assert tuples(catalog.read()) == [(2, None, "X")]


def test_movie_stats_applies_each_delivery_exactly_once(
    spark, tmp_path, stopped_before_commit
):
    stats = MovieStats(spark, str(tmp_path))
    history_df = create_df(
        spark,
        RATINGS_SCHEMA,
        [(1, 1, 4.0, 1)] * 9 + [(1, 2, None, 1), (1, None, 1.0, 1)],
    )
    first_delivery_df = feed(spark, (1, 1, 5.0, 1), (1, 1, None, 2), delivery=1)
    second_delivery_df = feed(spark, (1, 1, 3.5, 1), (1, 3, 9.0, 1), delivery=2)
    withdrawal_only_df = feed(spark, (1, 4, None, 1), delivery=3)

    stats.start(history_df)
    with stopped_before_commit():
        stats.add(second_delivery_df)
    stats.add(second_delivery_df.union(withdrawal_only_df))
    stats.start(history_df)
    stats.add(first_delivery_df.union(second_delivery_df))
    stats.add(first_delivery_df)
    assert_same_rows(
        stats.read(),
        [
            (1, 11, 11, 44.5 / 11, True, 2),
            (2, 1, 0, None, False, None),
            (3, 1, 1, 9.0, False, 2),
        ],
    )
    assert_same_rows(stats.applied_deliveries(), [(1,), (2,), (3,)])


def test_backfill_appends_only_missing_rows_without_rewriting_files(spark, tmp_path):
    history_dir = tmp_path / "history"
    history = MonthlyHistory(spark, str(history_dir))
    existing_rows = [(None, 1, 4.0, DECEMBER)] * 2 + [(1, 1, 4.0, None)]
    history.create(create_df(spark, RATINGS_SCHEMA, existing_rows))
    mtimes = {path: path.stat().st_mtime_ns for path in list_part_files(history_dir)}

    late_df = feed(
        spark,
        *existing_rows,
        (1, 2, 3.0, JANUARY),
        (1, 2, 3.0, JANUARY),
        (1, 3, None, DECEMBER),
    )
    history.backfill(late_df)
    history.backfill(late_df)
    assert_same_rows(
        history.month_figures(),
        [("2023-12", 2, 0, 2, 1), ("2024-01", 0, 1, 1, 1), ("unknown", 1, 0, 1, 1)],
    )
    assert {path: path.stat().st_mtime_ns for path in mtimes} == mtimes
    assert [p.parent.name for p in list_part_files(history_dir) if p not in mtimes] == [
        "rated_month=2024-01"
    ]


def test_sampling_by_user_is_uniform_and_deterministic(spark, small_dir, tmp_path):
    movies_df, ratings_df = read_tables(spark, small_dir, "movies", "ratings")
    sample = write_sample(movies_df, ratings_df, f"{tmp_path}/a").collect()
    sampled_user_ids = {row.user_id for row in sample}
    catalog_movie_ids = {row.movie_id for row in movies_df.collect()} - {None}
    expected_ratings = [
        row for row in ratings_df.collect() if row.user_id in sampled_user_ids
    ]
    assert_same_rows(
        sample, [(*row, row.movie_id in catalog_movie_ids) for row in expected_ratings]
    )
    referenced_movie_ids = {row.movie_id for row in sample} & catalog_movie_ids
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/a/movies.parquet"),
        [row for row in movies_df.collect() if row.movie_id in referenced_movie_ids],
    )

    rating_counts = dict(
        ratings_df.filter(F.isnotnull("user_id")).groupBy("user_id").count().collect()
    )
    users = sorted(rating_counts)
    for group in (
        users,
        users[: len(users) // 2],
        [user for user in users if rating_counts[user] > 10],
    ):
        tolerance = 1.5 * len(group) ** 0.5 + 1
        assert len(sampled_user_ids.intersection(group)) == pytest.approx(
            len(group) / 10, abs=tolerance
        )

    assert_same_rows(
        write_sample(movies_df, ratings_df.repartition(5), f"{tmp_path}/b"), sample
    )
    reseeded_sample = write_sample(
        movies_df, ratings_df, f"{tmp_path}/c", seed=1
    ).collect()
    assert (
        len(sampled_user_ids & {row.user_id for row in reseeded_sample})
        < len(sampled_user_ids) / 4
    )
