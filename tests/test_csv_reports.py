"""Tests for the jobs that build reports from CSV files. The malformed lines are synthetic test data."""

from dataclasses import replace
from pathlib import Path

import pytest

from reeltally.cli import main
from reeltally.jobs.csv_reports import CsvReportJob, RejectedLineError
from reeltally.plans import reports
from tests import edge_cases
from tests.support import (
    assert_same_rows,
    list_part_files,
    write_lines,
    read_output_text,
)
from tests.test_reports import EXPECTED_ROWS_BY_REPORT


def as_text(rows):
    return "".join("\t".join(map(str, row)) + "\n" for row in rows)


@pytest.fixture
def job(tmp_path):
    """Create a job whose movies CSV has a header and CRLF line endings, and whose ratings have only a mid-file header."""
    movie_lines = ["movieId,title,genres", *map(edge_cases.csv_line, edge_cases.MOVIES)]
    rating_lines = [edge_cases.csv_line(row) for row in edge_cases.RATINGS]
    write_lines(tmp_path / "movies" / "all.csv", movie_lines, ending="\r\n")
    write_lines(tmp_path / "ratings" / "a.csv", rating_lines[:30])
    header = "userId,movieId,rating,timestamp"
    write_lines(
        tmp_path / "ratings" / "b.csv",
        [*rating_lines[30:40], "", header, *rating_lines[40:]],
    )
    return CsvReportJob(
        *(str(tmp_path / name) for name in ("movies", "ratings", "unsorted", "sorted"))
    )


def get_job_paths(job):
    return [job.movies_path, job.ratings_path, job.unsorted_path, job.sorted_path]


@pytest.mark.parametrize(
    "command, report",
    [
        ("popularity-report", reports.popularity_by_movie),
        ("top-rated-report", reports.top_rated_by_movie),
    ],
)
def test_writes_single_sorted_file_and_keeps_unsorted_output(
    spark, job, command, report
):
    assert main([command, *get_job_paths(job), "--strict"]) == 0
    expected = as_text(EXPECTED_ROWS_BY_REPORT[report])
    assert len(list_part_files(job.sorted_path)) == 1
    assert read_output_text(job.sorted_path) == expected
    assert sorted(read_output_text(job.unsorted_path).splitlines()) == sorted(
        expected.splitlines()
    )


def test_output_is_globally_sorted_across_part_files(spark_at_scale, job):
    replace(job, single_file=False).popularity(spark_at_scale)
    assert len(list_part_files(job.sorted_path)) > 1
    assert read_output_text(job.sorted_path) == as_text(
        EXPECTED_ROWS_BY_REPORT[reports.popularity_by_movie]
    )


def test_malformed_lines_are_quarantined(spark, job):
    write_lines(
        Path(job.ratings_path, "bad.csv"),
        ["1,3,oops,1", "1,3,oops,1", '1,"3', "1,x,4.0"],
    )
    write_lines(Path(job.movies_path, "bad.csv"), ["3,Zebra\tTab", "3,,Drama"])
    job.top_rated(spark)
    assert read_output_text(job.sorted_path) == as_text(
        EXPECTED_ROWS_BY_REPORT[reports.top_rated_by_movie]
    )
    assert_same_rows(
        spark.read.parquet(job.rejected_path),
        [
            ("ratings", "bad.csv", "rating", "1,3,oops,1", 2),
            ("ratings", "bad.csv", "quoting", '1,"3', 1),
            ("ratings", "bad.csv", "movie_id", "1,x,4.0", 1),
            ("movies", "bad.csv", "title", "3,Zebra\tTab", 1),
            ("movies", "bad.csv", "title", "3,,Drama", 1),
        ],
    )


def test_strict_mode_validates_only_used_fields_and_fails_before_writing(spark, job):
    write_lines(Path(job.ratings_path, "bad.csv"), ["1,8,oops,1"])
    strict_job = replace(job, strict=True)
    with pytest.raises(RejectedLineError, match="bad.csv: 1,8,oops,1"):
        strict_job.top_rated(spark)
    strict_job.popularity(spark)
    assert "2\tPadded (2011) \n" in read_output_text(job.sorted_path)


@pytest.mark.parametrize("taken", ["unsorted_path", "sorted_path"])
def test_fails_on_existing_output_directory_without_modifying_it(
    spark, job, tmp_path, taken, capsys
):
    existing_file = Path(write_lines(Path(getattr(job, taken), "keep.txt"), ["mine"]))
    paths_before = sorted(tmp_path.rglob("*"))
    assert main(["popularity-report", *get_job_paths(job)]) == 1
    assert "already exists" in capsys.readouterr().err
    assert (
        sorted(tmp_path.rglob("*")) == paths_before
        and existing_file.read_text() == "mine\n"
    )


def test_fails_on_missing_input(spark, job):
    missing_input_job = replace(job, ratings_path=f"{job.ratings_path}x")
    assert main(["top-rated-report", *get_job_paths(missing_input_job)]) == 1


def test_header_only_ratings_produce_empty_report(spark, job, tmp_path):
    header_only_path = write_lines(
        tmp_path / "none.csv", ["userId,movieId,rating,timestamp"]
    )
    replace(job, ratings_path=header_only_path).popularity(spark)
    assert read_output_text(job.sorted_path) == ""


def test_legacy_top_rated_report_preserves_known_quirks(spark, job):
    assert (
        main(["legacy-report", "top_rated", *get_job_paths(job)[:2], job.sorted_path])
        == 0
    )
    assert read_output_text(job.sorted_path) == as_text(
        [
            ('""Tin"" Moon, A (1991)",Musical', 4.045454545454546, 11),
            ("", 4.5, 12),
            ("Echo (2005),Drama", 4.5, 11),
        ]
    )


def test_legacy_popularity_report_sorts_by_utf16_and_deduplicates_lines(
    spark, tmp_path
):
    emoji = "\N{FERRIS WHEEL}"
    fullwidth_z = "\N{FULLWIDTH LATIN CAPITAL LETTER Z}"
    titles = [fullwidth_z, emoji, emoji, '"A ""B"", C"']
    movies_path = write_lines(
        tmp_path / "m.csv",
        [f"{movie_id},{title},Drama" for movie_id, title in enumerate(titles)],
    )
    ratings_path = write_lines(
        tmp_path / "r.csv", [f"1,{movie_id}" for movie_id in range(len(titles))]
    )
    assert (
        main(
            [
                "legacy-report",
                "popularity",
                movies_path,
                ratings_path,
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert (
        read_output_text(tmp_path / "out")
        == f'1\tA ""B"", C\n1\t{emoji}\n1\t{fullwidth_z}\n'
    )
