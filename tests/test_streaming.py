"""Tests for streaming jobs: per-batch results, failure recovery and varying batch boundaries."""

import pytest
from pyspark.errors import StreamingQueryException

from reeltally.cli import main
from reeltally.functions.times import SECONDS_PER_DAY
from reeltally.sources import filesystem
from reeltally.sources.tables import (
    MOVIE_UPDATES_SCHEMA,
    MOVIES_SCHEMA,
    RATING_FEED_SCHEMA,
    read_table,
)
from reeltally.sql import load_query_sql
from reeltally.streaming.message_log import MessageLog
from reeltally.streaming.milestones import ReviewMilestones
from reeltally.streaming.popularity import CsvPopularity, SlidingPopularity
from reeltally.streaming.scores import LiveMovieScores, LiveTopRated
from reeltally.streaming.sessions import RatingSessions
from reeltally.streaming.unlisted import UnlistedRatingBuffer
from tests.edge_cases import JANUARY_2024 as START
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    tuples,
    write_lines,
)

FEED_JOBS = {
    "stream_sliding_popularity": SlidingPopularity,
    "stream_drop_redeliveries": MessageLog,
    "stream_live_movie_scores": LiveMovieScores,
    "stream_rating_sessions": RatingSessions,
    "stream_review_milestones": ReviewMilestones,
}


@pytest.fixture
def folders(tmp_path):
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox"), str(tmp_path / "job")


def ingest_ratings_batch(job, day, *rows):
    """Write and process (user, movie, rating, rated_at) rows; a null rating is a withdrawal."""
    indexed_rows = enumerate(rows, day * 1_000)
    feed_rows = [
        (n, day, START + day * SECONDS_PER_DAY, *row, row[2] is None)
        for n, row in indexed_rows
    ]
    create_df(job.spark, RATING_FEED_SCHEMA, feed_rows).write.mode("append").parquet(
        job.inbox
    )
    job.catch_up()
    return sorted(tuples(job.result()))


@pytest.mark.parametrize("name", FEED_JOBS)
def test_processes_exactly_once_despite_failures_before_and_after_commit(
    spark, edge_dir, folders, monkeypatch, stopped_before_commit, name
):
    job = FEED_JOBS[name](spark, *folders)
    feed_df = read_table(spark, edge_dir, "rating_feed")
    original_create_marker = filesystem.create_marker

    def commit_then_fail(*args):
        original_create_marker(*args)
        raise OSError("stopped after the commit")

    feed_df.filter("delivery_no <= 2").write.mode("append").parquet(job.inbox)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="after the"
    ):
        patch.setattr(filesystem, "create_marker", commit_then_fail)
        job.catch_up()
    feed_df.filter("delivery_no > 2").write.mode("append").parquet(job.inbox)
    with stopped_before_commit():
        job.catch_up()
    job.catch_up()
    assert_matches_sql(job.result(), load_query_sql(name), edge_dir)


def test_running_query_updates_counts_as_csv_files_arrive(spark, folders, tmp_path):
    job = CsvPopularity(spark, *folders)
    write_lines(
        tmp_path / "inbox" / "a.csv", ["userId,movieId", "1,7", "2,+07,x", "3,8"]
    )
    (query,) = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        assert_same_rows(job.result(), [(7, 2), (8, 1)])
        write_lines(tmp_path / "b.csv", ["4,8", "5,9"])
        (tmp_path / "inbox" / "b.csv").hardlink_to(tmp_path / "b.csv")
        query.processAllAvailable()
        assert_same_rows(job.result(), [(7, 2), (8, 2), (9, 1)])
    finally:
        query.stop()


def test_backlog_is_split_into_micro_batches(spark, folders, tmp_path):
    job = CsvPopularity(spark, *folders)
    job.batch_bytes = 10
    for name in "abcd":
        write_lines(tmp_path / "inbox" / f"{name}.csv", ["1,7"])
    job.catch_up()
    assert tuples(job.result()) == [(7, 4)] and job.store.newest().number == 1


def test_live_top_rated_removes_movie_when_average_falls(spark, folders):
    job = LiveTopRated(
        spark, *folders, movies=create_df(spark, MOVIES_SCHEMA, [(1, "Fad", None)])
    )
    assert job.result().isEmpty()
    assert ingest_ratings_batch(job, 1, *[(1, 1, 4.5, START)] * 11) == [
        (1, "Fad", 4.5, 11)
    ]
    assert ingest_ratings_batch(job, 2, *[(1, 1, 3.5, START)] * 11) == []


def test_late_rating_merges_sessions_and_expired_sessions_are_evicted_from_state(
    spark, folders
):
    job = RatingSessions(spark, *folders)
    assert (
        len(
            ingest_ratings_batch(job, 1, (1, 1, 1.0, START), (1, 2, 2.0, START + 3_600))
        )
        == 2
    )
    merged_session = (1, START, START + 3_600, 3, 2.0)
    assert ingest_ratings_batch(job, 3, (1, 3, 3.0, START + 1_800)) == [merged_session]
    later_ts = START + 9 * SECONDS_PER_DAY
    assert ingest_ratings_batch(job, 9, (1, 4, 4.0, later_ts)) == [
        merged_session,
        (1, later_ts, later_ts, 1, 4.0),
    ]
    assert job.store.current("open", "started_at BIGINT").collect() == [(later_ts,)]


def test_superseded_ratings_do_not_affect_live_score(spark, folders):
    job = LiveMovieScores(spark, *folders)
    ingest_ratings_batch(
        job, 1, (1, 1, 0.7, START), (2, 1, 4.1, START), (3, 1, 3.3, START)
    )
    changes = [(2, 1, None, START + 9), (3, 1, None, START + 9), (1, 1, 5.0, START - 9)]
    assert ingest_ratings_batch(job, 2, *changes) == [(1, 1, 0.7, 2)]


def test_alert_is_emitted_in_batch_that_crosses_milestone(spark, folders):
    job = ReviewMilestones(spark, *folders)
    assert ingest_ratings_batch(job, 1, *[(1, 1, 4.0, START)] * 10) == []
    received_at = START + 2 * SECONDS_PER_DAY
    expected_alerts = [
        (1, 10, 2_000, received_at, 45 / 11),
        (1, 100, 2_090, received_at, 495 / 101),
    ]
    assert ingest_ratings_batch(job, 2, *[(1, 1, 5.0, START)] * 95) == expected_alerts


def test_reviews_with_late_future_or_null_event_times_go_to_side_output(spark, folders):
    job = SlidingPopularity(spark, *folders)
    event_times = [
        START + 2 * SECONDS_PER_DAY,
        START + 2 * SECONDS_PER_DAY - 1,
        START + 5 * SECONDS_PER_DAY + 3_601,
        None,
    ]
    windows = ingest_ratings_batch(
        job, 5, *[(1, 1, 4.0, rated_at) for rated_at in event_times]
    )
    assert [row[1:] for row in windows] == [(1, 1, 4.0)] * 7
    assert {row.rated_at for row in job.untimely().collect()} == set(event_times[1:])


def test_message_log_deduplicates_delivery_split_across_batches(spark, folders):
    job = MessageLog(spark, *folders)
    ingest_ratings_batch(job, 1, (None, 1, 4.0, START))
    second_batch_rows = [
        (1_000, 1, START + SECONDS_PER_DAY, user, 1, 4.0, START, False)
        for user in (None, 2)
    ]
    create_df(spark, RATING_FEED_SCHEMA, second_batch_rows).write.mode(
        "append"
    ).parquet(job.inbox)
    job.catch_up()
    assert_same_rows(job.result().select("user_id"), [(None,), (2,)])


def test_buffered_ratings_are_released_or_expired(
    spark, folders, tmp_path, stopped_before_commit
):
    updates_dir = str(tmp_path / "updates")
    catalog_path = str(tmp_path / "movies")
    create_df(spark, MOVIES_SCHEMA, [(1, "Listed", None)]).write.parquet(catalog_path)
    job = UnlistedRatingBuffer(
        spark, *folders, updates_dir, spark.read.parquet(catalog_path)
    )
    create_df(spark, MOVIE_UPDATES_SCHEMA, []).write.parquet(updates_dir)
    received_at = START + SECONDS_PER_DAY
    deadline = START + 8 * SECONDS_PER_DAY
    buffered_rows = ingest_ratings_batch(
        job, 1, *[(1, movie, 4.0, START) for movie in (1, 2, 3, None)]
    )
    assert buffered_rows == [
        (1_001, 2, received_at, None, None),
        (1_002, 3, received_at, None, None),
    ]

    updates = [
        (1, 2, "Just in time", None, False, deadline),
        (2, 2, None, None, True, deadline + 1),
        (3, 3, "Too late", None, False, deadline + 1),
    ]
    create_df(spark, MOVIE_UPDATES_SCHEMA, updates * 2).write.mode("append").parquet(
        updates_dir
    )
    with stopped_before_commit():
        job.catch_up()
    assert (
        main(["hold-unlisted", job.inbox, updates_dir, catalog_path, job.folder]) == 0
    )
    emitted_df = job.ratings().select("movie_id", "released_at", "title")
    assert_same_rows(emitted_df, [(1, None, None), (2, deadline, "Just in time")])
    assert tuples(job.expired().select("movie_id")) == [(3,)]
