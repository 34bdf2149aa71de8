"""Tests for text output and versioned publishing of the title reports."""

import pytest

from reeltally.cli import main
from reeltally.jobs.editions import VersionedReports
from reeltally.sources.tables import MOVIE_UPDATES_SCHEMA, RATING_FEED_SCHEMA
from tests.support import (
    assert_same_rows,
    create_df,
    tuples,
    write_data_dir,
    read_output_text,
)


def test_diff_of_reports_by_title_and_by_id_shows_duplicate_titles(spark, tmp_path):
    titles = ["Twin", "Twin", "A\tB", "A\x1fB", None]
    movies = [(movie_id, title, None) for movie_id, title in enumerate(titles)]
    ratings = [(1, movie_id, 3.0, 1) for movie_id in (0, 1, 1, 2, 3, 4)]
    data_dir = write_data_dir(tmp_path, {"movies": movies, "ratings": ratings})
    assert main(["title-reports", data_dir, f"{tmp_path}/out"]) == 0

    by_title_path, by_id_path = (
        f"{tmp_path}/out/{grouping}/popularity" for grouping in ("by_title", "by_movie")
    )
    assert read_output_text(by_title_path) == "1\tNULL\n1\tA B\n1\tA\x1fB\n3\tTwin\n"
    assert (
        main(
            [
                "diff-reports",
                "popularity",
                by_title_path,
                by_id_path,
                f"{tmp_path}/diff",
            ]
        )
        == 1
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/diff").filter("title NOT IN ('', 'NULL')"),
        [
            ("archived", 3, "Twin", 1),
            ("current", 1, "Twin", 1),
            ("current", 2, "Twin", 1),
        ],
    )


def test_report_publishing_is_atomic_and_idempotent(
    spark, tmp_path, stopped_before_commit
):
    tables = {
        "movies": [(1, "Old", None), (2, None, None)],
        "ratings": [
            (user_id, movie_id, 4.5, 9) for user_id in range(10) for movie_id in (1, 2)
        ],
        "rating_feed": [(1, 1, 10, 10, 1, 4.5, 10, False)],
    }
    output_dir = str(tmp_path / "editions")
    assert (
        main(["refresh-reports", write_data_dir(tmp_path, tables), output_dir, "1"])
        == 0
    )

    reports = VersionedReports(spark, output_dir)
    feed_df = create_df(
        spark, RATING_FEED_SCHEMA, [(n, 2, 20, n, 1, None, 20, True) for n in (2, 3)]
    )
    title_update_df = create_df(
        spark, MOVIE_UPDATES_SCHEMA, [(1, 1, "New", None, False, 20)]
    )
    with stopped_before_commit():
        reports.publish(2, feed_df, title_update_df)
    with pytest.raises(FileNotFoundError, match="no edition 2"):
        reports.report_path(2, "popularity")
    with pytest.raises(RuntimeError, match="is 2, not 3"):
        reports.publish(3, feed_df, title_update_df)

    reports.publish(2, feed_df, title_update_df)
    reports.publish(2, feed_df, title_update_df.limit(0))
    expected_v1 = [(1, None, 10, 4.5, False), (1, "Old", 11, 4.5, True)]
    expected_v2 = [(2, "New", 9, 4.5, False), (2, None, 10, 4.5, False)]
    assert_same_rows(reports.read(1, 2), expected_v1 + expected_v2)
    published_df = spark.read.parquet(reports.report_path(2, "popularity"))
    assert tuples(published_df) == [row[1:4] for row in expected_v2]
