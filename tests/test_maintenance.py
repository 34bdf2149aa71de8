"""Test user data erasure and compaction of the stored ratings."""

import pytest
from pyspark.sql import functions as F

from reeltally.cli import main
from reeltally.jobs import erasure, queries
from reeltally.jobs.compaction import CompactedRatings
from reeltally.jobs.erasure import UserDataStore
from reeltally.operators.compare import VerificationError, compute_fingerprint
from reeltally.sources import filesystem
from reeltally.sources.tables import read_tables
from tests.support import (
    assert_same_rows,
    create_df,
    list_part_files,
    create_duckdb_connection,
    write_data_dir,
)

HISTORY_ROWS = [(user, movie, 3.0, 1) for user in (1, 2, None) for movie in range(10)]
FEED_ROWS = [(n, n, n, n, 5, 5.0, n, n == 3) for n in (1, 2, 3)]


@pytest.fixture
def data_dir(tmp_path):
    return write_data_dir(tmp_path, {"ratings": HISTORY_ROWS, "rating_feed": FEED_ROWS})


@pytest.fixture
def records(spark, data_dir):
    store = UserDataStore(spark, f"{data_dir}/records")
    store.start(*read_tables(spark, data_dir, "ratings", "rating_feed"))
    return store


def test_erasure_removes_user_from_all_files(
    spark, records, data_dir, stopped_before_commit
):
    requests = create_df(spark, "user_id BIGINT", [(1,), (1,), (None,), (99,)])
    with stopped_before_commit():
        records.erase(requests)
    assert_same_rows(records.table("ratings"), HISTORY_ROWS)

    records.erase(requests)
    files = list_part_files(f"{data_dir}/records")
    users = spark.read.schema("user_id BIGINT").parquet(*map(str, files))
    assert {row.user_id for row in users.collect()} == {2, 3, None}
    assert_same_rows(records.totals().filter("movie_id = 5"), [(5, 3, 3, 11.0, 11 / 3)])
    records.erase(requests)
    assert (
        list_part_files(f"{data_dir}/records") == files and records.stale_copies() == []
    )


def test_stale_copies_from_earlier_runs_are_reported_but_not_deleted(
    spark, records, data_dir, monkeypatch, capsys
):
    monkeypatch.setattr(filesystem, "_OWN_FOLDERS", set())
    create_df(spark, "user_id BIGINT", [(1,)]).write.parquet(f"{data_dir}/requests")
    assert (
        main(["erase-raters", data_dir, f"{data_dir}/records", f"{data_dir}/requests"])
        == 1
    )
    stderr = capsys.readouterr().err
    stale_paths = records.stale_copies()
    assert len(stale_paths) == 2 and all(path in stderr for path in stale_paths)
    assert records.table("ratings").filter("user_id = 1").isEmpty()


def test_erasure_that_drops_unrelated_rows_is_not_committed(
    spark, records, monkeypatch
):
    original_join = erasure.balanced_join
    monkeypatch.setattr(
        erasure, "balanced_join", lambda *args: original_join(*args).dropna()
    )
    with pytest.raises(VerificationError, match="other users"):
        records.erase(create_df(spark, "user_id BIGINT", [(1,)]))
    assert_same_rows(records.table("ratings"), HISTORY_ROWS)


def test_fingerprint_is_sensitive_to_duplicates_and_null_positions(spark):
    def fingerprint(*rows):
        return compute_fingerprint(create_df(spark, "a INT, b INT", rows))

    assert (
        fingerprint((1, None), (2, 2))
        == fingerprint((2, 2), (1, None))
        != fingerprint((None, 1), (2, 2))
    )
    assert fingerprint((1, 1), (1, 1), (2, 2)) != fingerprint((1, 1), (2, 2), (2, 2))


def test_compacted_files_are_evenly_sized_and_sorted(spark_at_scale, edge_dir):
    table = queries.compact_ratings_job(spark_at_scale, edge_dir)
    indexed_rows = table.select(
        "file_no", F.monotonically_increasing_id(), "*"
    ).collect()
    rows = [row[3:] for row in sorted(indexed_rows, key=lambda row: row[:2])]
    expected_sql = """
        FROM ratings UNION ALL
        SELECT user_id, movie_id, rating, rated_at FROM rating_feed WHERE NOT withdrawn
        ORDER BY movie_id NULLS FIRST, rated_at NULLS FIRST, user_id NULLS FIRST, rating NULLS FIRST
    """
    assert rows == create_duckdb_connection(edge_dir).sql(expected_sql).fetchall()
    row_counts = [
        sum(row[0] == file_no for row in indexed_rows) for file_no in range(1, 17)
    ]
    assert len(table.inputFiles()) == 16 and max(row_counts) - min(row_counts) <= 1


def test_lookup_prunes_files_and_includes_appended_rows(
    spark, data_dir, stopped_before_commit
):
    ratings, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    table = CompactedRatings(spark, f"{data_dir}/table")
    table.start(ratings)
    with stopped_before_commit():
        table.compact(min_files=10)
    assert_same_rows(table.read(), HISTORY_ROWS)

    table.compact(min_files=2, rows_per_file=3)
    table.add(feed.filter("delivery_no = 1"))
    result = table.lookup(5)
    assert_same_rows(
        result, [(1, 5, 5.0, 1), *[row for row in HISTORY_ROWS if row[1] == 5]]
    )
    assert len(result.inputFiles()) == 2

    assert main(["compact-ratings", data_dir, f"{data_dir}/table"]) == 0
    assert_same_rows(
        table.compacted().drop("file_no"),
        [*HISTORY_ROWS, (1, 5, 5.0, 1), (2, 5, 5.0, 2)],
    )
