"""Publish both reports from typed tables in checkpointed stages, so an interrupted run can resume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.ratings import TOP_RATED_THRESHOLDS, Thresholds
from reeltally.operators.catalog import with_sanitized_title
from reeltally.operators.totals import aggregate_by_movie
from reeltally.sources.report_files import (
    POPULARITY_REPORT,
    TOP_RATED_REPORT,
    ReportLayout,
    read_sorted_report,
    write_sorted_report,
)
from reeltally.sources.versions import VersionedFolder

REPORTS = (POPULARITY_REPORT, TOP_RATED_REPORT)


class UnfinishedStageError(RuntimeError):
    """Raised when a stage's output is requested before the stage has completed."""


class ResumableReports:
    """A resumable job that publishes both reports to a folder once.

    Each stage is committed when its output is complete and skipped on later runs. Partial output
    from an interrupted stage is never read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: Thresholds = TOP_RATED_THRESHOLDS,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.thresholds = thresholds

    def run(self, movies: DataFrame, ratings: DataFrame) -> None:
        """Run all stages that have not yet completed."""
        self.save_unsorted(movies, ratings)
        for layout in REPORTS:
            self.publish(layout)

    def save_unsorted(self, movies: DataFrame, ratings: DataFrame) -> None:
        """Run the first stage: write both unsorted reports from the job's only scan of the ratings."""
        stage = self._stage("unsorted")
        if stage.newest() is None:
            report = with_sanitized_title(aggregate_by_movie(ratings), movies)
            with stage.commit() as version:
                report = version.write(
                    POPULARITY_REPORT.name, report.select(*TOP_RATED_REPORT.columns)
                )
                version.write(
                    TOP_RATED_REPORT.name, report.filter(self.thresholds.passed())
                )

    def publish(self, layout: ReportLayout) -> None:
        """Publish one report from the first stage's output as globally sorted TSV files."""
        stage = self._stage(layout.name)
        if stage.newest() is None:
            report = self.spark.read.parquet(self._output("unsorted", layout))
            with stage.commit() as version:
                write_sorted_report(
                    report, layout, version.path(layout.name), single_file=False
                )

    def report_path(self, layout: ReportLayout) -> str:
        """Return the folder of a published report."""
        return self._output(layout.name, layout)

    def read(self) -> DataFrame:
        """Return the rows of both published reports with their `report` name and position (`place`)."""
        popularity, top_rated = (
            read_sorted_report(self.spark, layout, self.report_path(layout)).select(
                F.lit(layout.name).alias("report"), "*"
            )
            for layout in REPORTS
        )
        return popularity.unionByName(top_rated, allowMissingColumns=True).select(
            top_rated.columns
        )

    def _stage(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.folder}/{name}")

    def _output(self, stage: str, layout: ReportLayout) -> str:
        version = self._stage(stage).newest()
        if version is None:
            raise UnfinishedStageError(
                f"Stage {stage!r} in {self.folder} has not completed"
            )
        return version.path(layout.name)
