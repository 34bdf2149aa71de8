"""Tests for the CLI commands that update stored tables and streams, invoked as a scheduler would."""

import pytest

from reeltally.cli import main
from reeltally.jobs.history import MonthlyHistory
from reeltally.jobs.incremental import MovieStats
from reeltally.jobs.merges import CurrentCatalog, CurrentRatings
from reeltally.queries import named_queries
from reeltally.sources.tables import read_table
from reeltally.sql import load_query_sql
from reeltally.streaming.scores import LiveTopRated
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    tuples,
    write_data_dir,
    write_lines,
)

JANUARY_TIMESTAMP = 1_705_000_000


@pytest.fixture(scope="module")
def two_days(tmp_path_factory):
    """Return two data directories: the initial historical load and the next day's increment."""
    initial_load = {
        "movies": [(1, "Old", None), (2, "Gone", None)],
        "movie_updates": [(1, 1, "New", "Drama", False, JANUARY_TIMESTAMP)],
        "ratings": [(1, 1, 3.0, JANUARY_TIMESTAMP)],
        "rating_feed": [(1, 1, JANUARY_TIMESTAMP, 2, 1, 4.0, JANUARY_TIMESTAMP, False)],
    }
    incremental_load = {
        "movie_updates": [(2, 2, None, None, True, JANUARY_TIMESTAMP + 1)],
        "rating_feed": [
            (2, 2, JANUARY_TIMESTAMP + 1, 1, 1, 5.0, JANUARY_TIMESTAMP + 1, False)
        ],
    }
    return [
        write_data_dir(tmp_path_factory.mktemp("day"), tables)
        for tables in (initial_load, incremental_load)
    ]


@pytest.mark.parametrize(
    "command, table, expected",
    [
        ("merge-catalog", CurrentCatalog, [(1, "New", "Drama")]),
        ("update-totals", MovieStats, [(1, 3, 3, 4.0, False, 2)]),
        (
            "merge-ratings",
            CurrentRatings,
            [
                (1, 1, 5.0, JANUARY_TIMESTAMP + 1, "feed"),
                (2, 1, 4.0, JANUARY_TIMESTAMP, "feed"),
            ],
        ),
        (
            "backfill",
            MonthlyHistory,
            [
                (1, 1, 3.0, JANUARY_TIMESTAMP, False, "2024-01"),
                (2, 1, 4.0, JANUARY_TIMESTAMP, True, "2024-01"),
                (1, 1, 5.0, JANUARY_TIMESTAMP + 1, True, "2024-01"),
            ],
        ),
    ],
)
def test_daily_runs_are_incremental_and_idempotent(
    spark, two_days, tmp_path, command, table, expected
):
    table_dir = str(tmp_path / "table")
    for data_dir in (*two_days, two_days[0]):
        assert main([command, data_dir, table_dir]) == 0
    assert_same_rows(table(spark, table_dir).read(), expected)


def test_backfill_fails_on_uncommitted_history(
    spark, two_days, tmp_path, stopped_before_commit
):
    history = MonthlyHistory(spark, str(tmp_path / "history"))
    with stopped_before_commit():
        history.create(read_table(spark, two_days[0], "ratings"))
    with pytest.raises(FileNotFoundError, match="No complete history"):
        history.backfill(read_table(spark, two_days[0], "rating_feed"))
    assert main(["backfill", two_days[0], history.folder]) == 1


def test_sample_output_is_valid_input_for_other_commands(spark, two_days, tmp_path):
    sample_dir, export_dir, result_dir = (
        str(tmp_path / name) for name in ("sample", "export", "result")
    )
    assert main(["sample", two_days[0], sample_dir, "--share", "1"]) == 0
    assert main(["export-movies", sample_dir, export_dir]) == 0
    assert tuples(spark.read.text(export_dir)) == [
        ("movieId,title,genres",),
        ("1,Old,",),
    ]
    assert main(["query", "popularity_by_movie", sample_dir, result_dir]) == 0
    assert tuples(spark.read.parquet(result_dir)) == [(1, 1, 1, "Old")]


def test_ingest_reports_line_counts_by_error_type(spark, tmp_path, capsys):
    # The line with missing fields is synthetic test data.
    ratings_path = write_lines(tmp_path / "ratings.csv", ["1,1,4.0,1", "1,1"])
    assert main(["ingest-ratings", ratings_path, str(tmp_path / "table")]) == 0
    assert "field_count" in capsys.readouterr().out


def test_diff_reports_ignores_order_and_fails_on_mismatch(spark, tmp_path):
    archived_path = write_lines(tmp_path / "archived", ["1\tA", "2\tB"])
    reordered_path = write_lines(tmp_path / "reordered", ["2\tB", "1\tA"])
    extra_row_path = write_lines(tmp_path / "longer", ["1\tA", "2\tB", "2\tB"])
    assert (
        main(
            [
                "diff-reports",
                "popularity",
                archived_path,
                reordered_path,
                f"{tmp_path}/none",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "diff-reports",
                "popularity",
                archived_path,
                extra_row_path,
                f"{tmp_path}/some",
            ]
        )
        == 1
    )
    assert tuples(spark.read.parquet(f"{tmp_path}/some")) == [("current", 2, "B", 1)]


def test_stream_processes_all_available_input(spark, edge_dir, tmp_path):
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")
    read_table(spark, edge_dir, "rating_feed").write.parquet(input_dir)
    command = ["stream", "top_rated", input_dir, job_dir]
    assert main(command) == 1
    assert main([*command, "--catalog", f"{edge_dir}/movies.parquet"]) == 0
    job = LiveTopRated(spark, input_dir, job_dir, read_table(spark, edge_dir, "movies"))
    assert_matches_sql(job.result(), load_query_sql("stream_top_rated"), edge_dir)


def test_interval_triggered_stream_exits_on_query_failure(spark, tmp_path):
    # The corrupt file is synthetic test data.
    write_lines(tmp_path / "inbox" / "delivery.parquet", ["not Parquet"])
    directories = [str(tmp_path / "inbox"), str(tmp_path / "job")]
    assert main(["stream", "sessions", *directories, "--interval", "1 second"]) == 1


def test_lists_queries_and_fails_on_unknown_query(spark, tmp_path, capsys):
    assert main(["list"]) == 0
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(named_queries())
    assert main(["query", "unknown", str(tmp_path), str(tmp_path / "result")]) == 1
