"""Write both reports by title as TSV and reconcile them with the reports by movie id."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.ratings import TOP_RATED_THRESHOLDS, Thresholds, coalesce_zero
from reeltally.operators.catalog import aggregate_by_title, with_sanitized_title
from reeltally.operators.skew import balanced_join
from reeltally.operators.totals import aggregate_by_movie
from reeltally.session import run_concurrently
from reeltally.sources.filesystem import fail_if_exists
from reeltally.sources.report_files import (
    POPULARITY_REPORT,
    TOP_RATED_REPORT,
    ReportLayout,
    read_report,
    read_sorted_report,
    write_report,
    write_title_report,
)
from reeltally.sources.scratch import Workspace


class TitleReports:
    """Four reports stored in one folder: popularity and top-rated, each `by_title` and `by_movie`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, grouping: str, layout: ReportLayout) -> str:
        return f"{self.folder}/{grouping}/{layout.name}"

    def save(
        self,
        movies: DataFrame,
        ratings: DataFrame,
        thresholds: Thresholds = TOP_RATED_THRESHOLDS,
    ) -> None:
        """Write all four reports from a single scan of the ratings. The folder must not already exist."""
        fail_if_exists(self.spark, self.folder)
        with Workspace(self.spark) as workspace:
            totals = workspace.save(aggregate_by_movie(ratings))
            by_title, by_movie = workspace.save_all(
                aggregate_by_title(totals, movies), with_sanitized_title(totals, movies)
            )
            report_filters = [
                (POPULARITY_REPORT, F.lit(True)),
                (TOP_RATED_REPORT, thresholds.passed()),
            ]
            output_specs = [
                ("by_title", by_title, write_title_report),
                ("by_movie", by_movie, write_report),
            ]
            write_tasks = [
                partial(
                    write_fn, df.filter(condition), layout, self.path(grouping, layout)
                )
                for layout, condition in report_filters
                for grouping, df, write_fn in output_specs
            ]
            run_concurrently(self.spark, *write_tasks)

    def compare(self) -> DataFrame:
        """Return the reports by title with `id_lines`, each title's row count in the report by movie id.

        A count above one means several movies were merged under that title. Zero means the title
        qualifies only when its movies' ratings are combined.
        """
        layouts = POPULARITY_REPORT, TOP_RATED_REPORT
        popularity, top_rated = run_concurrently(
            self.spark, *[partial(self._compared, layout) for layout in layouts]
        )
        return top_rated.unionByName(popularity, allowMissingColumns=True)

    def _compared(self, layout: ReportLayout) -> DataFrame:
        by_title = read_sorted_report(self.spark, layout, self.path("by_title", layout))
        by_movie = read_report(self.spark, layout, self.path("by_movie", layout))
        title_counts = by_movie.groupBy("title").agg(F.count("*").alias("id_lines"))
        return balanced_join(by_title, title_counts, "title", "left").select(
            F.lit(layout.name).alias("report"),
            *by_title.columns,
            coalesce_zero("id_lines"),
        )
