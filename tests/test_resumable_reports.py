"""Test that publishing both reports resumes correctly after an interruption."""

import pytest
from pyspark.sql import functions as F

from reeltally.cli import main
from reeltally.jobs.resumable_reports import ResumableReports, UnfinishedStageError
from reeltally.sources.report_files import POPULARITY_REPORT
from reeltally.sources.tables import read_tables
from reeltally.sql import load_query_sql
from tests.support import assert_matches_sql, list_part_files


def test_publish_fails_when_first_stage_is_uncommitted(
    spark, edge_dir, tmp_path, stopped_before_commit
):
    job = ResumableReports(spark, str(tmp_path))
    with stopped_before_commit():
        job.run(*read_tables(spark, edge_dir, "movies", "ratings"))
    assert list_part_files(tmp_path / "unsorted")
    with pytest.raises(UnfinishedStageError):
        job.publish(POPULARITY_REPORT)


def test_restart_ignores_partial_output_and_does_not_reread_ratings(
    spark_at_scale, edge_dir, tmp_path, stopped_before_commit
):
    movies, ratings = read_tables(spark_at_scale, edge_dir, "movies", "ratings")
    job = ResumableReports(spark_at_scale, str(tmp_path))
    job.save_unsorted(movies, ratings)
    with stopped_before_commit():
        job.run(movies, ratings)
    list_part_files(tmp_path / "popularity")[-1].write_text("")
    with pytest.raises(UnfinishedStageError):
        job.report_path(POPULARITY_REPORT)

    unreadable_ratings = ratings.filter(
        F.raise_error("the ratings were read again").cast("boolean")
    )
    job.run(movies, unreadable_ratings)
    assert len(list_part_files(job.report_path(POPULARITY_REPORT))) > 1
    assert_matches_sql(job.read(), load_query_sql("resumable_reports_job"), edge_dir)


def test_rerunning_completed_job_is_noop(spark, edge_dir, tmp_path):
    def publish_and_get_mtimes():
        assert main(["publish-reports", edge_dir, str(tmp_path)]) == 0
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}

    assert publish_and_get_mtimes() == publish_and_get_mtimes()
