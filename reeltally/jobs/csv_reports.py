"""Build sorted TSV reports, grouped by movie id, from raw movie and rating CSV files.

The input is parsed in a single pass that produces both per-movie aggregates and rejected lines.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.ratings import TOP_RATED_THRESHOLDS, Thresholds, has_movie_id
from reeltally.operators.catalog import join_titles
from reeltally.session import run_concurrently
from reeltally.sources.csv_records import MOVIES_CSV, RATINGS_CSV, parse_required_fields
from reeltally.sources.filesystem import fail_if_exists
from reeltally.sources.lines import read_lines
from reeltally.sources.report_files import (
    POPULARITY_REPORT,
    TOP_RATED_REPORT,
    ReportLayout,
    sort_saved_report,
    write_report,
)
from reeltally.sources.scratch import Workspace


class RejectedLineError(ValueError):
    """Raised when an input line is invalid in strict mode."""


@dataclass(frozen=True)
class CsvReportJob:
    """A report job with its input and output paths. The output directories must not exist.

    Invalid lines are quarantined in `rejected_path` as Parquet, with their file, rejection reason
    and count. If `strict` is set, they fail the run before any output is written. If `single_file`
    is False, the report is written in parallel as files that are globally sorted in filename order.
    """

    movies_path: str
    ratings_path: str
    unsorted_path: str
    sorted_path: str
    strict: bool = False
    single_file: bool = True

    @property
    def rejected_path(self) -> str:
        return f"{self.unsorted_path.rstrip('/')}.rejected"

    def popularity(self, spark: SparkSession) -> None:
        """Write each reviewed movie's review count and title, sorted by ascending count."""
        parsed_df = parse_required_fields(
            read_lines(spark, self.ratings_path), RATINGS_CSV, "movie_id"
        )
        self._run(
            spark,
            POPULARITY_REPORT,
            _aggregate_with_rejects(parsed_df),
            listed=F.lit(True),
        )

    def top_rated(
        self, spark: SparkSession, thresholds: Thresholds = TOP_RATED_THRESHOLDS
    ) -> None:
        """Write each top-rated movie's title, average and count, sorted by ascending average."""
        lines_df = read_lines(spark, self.ratings_path)
        parsed_df = parse_required_fields(lines_df, RATINGS_CSV, "movie_id", "rating")
        stats_df = _aggregate_with_rejects(
            parsed_df, F.avg("rating").alias("avg_rating")
        )
        self._run(spark, TOP_RATED_REPORT, stats_df, listed=thresholds.passed())

    def _run(
        self,
        spark: SparkSession,
        layout: ReportLayout,
        stats_df: DataFrame,
        listed: Column,
    ) -> None:
        fail_if_exists(spark, self.unsorted_path, self.sorted_path, self.rejected_path)
        movie_lines_df = read_lines(spark, self.movies_path)
        movies_df = parse_required_fields(
            movie_lines_df, MOVIES_CSV, "movie_id", "title"
        )
        titles_df = _aggregate_with_rejects(movies_df, F.max("title").alias("title"))
        with Workspace(spark) as workspace:
            titles_df, stats_df = workspace.save_all(titles_df, stats_df)
            rejects_df = _select_rejects(titles_df, "movies").unionByName(
                _select_rejects(stats_df, "ratings")
            )
            if self.strict and (rejected := rejects_df.first()):
                raise RejectedLineError(
                    f"Bad {rejected.problem} in {rejected.file_name}: {rejected.line}"
                )

            filtered_df = stats_df.withColumnRenamed("copies", "review_count").filter(
                has_movie_id() & listed
            )
            report_df = join_titles(
                filtered_df,
                titles_df.filter(has_movie_id()).select("movie_id", "title"),
            )
            run_concurrently(
                spark,
                lambda: write_report(report_df, layout, self.unsorted_path),
                lambda: rejects_df.write.parquet(self.rejected_path),
            )
        sort_saved_report(
            spark,
            layout,
            self.unsorted_path,
            self.sorted_path,
            single_file=self.single_file,
        )


def _aggregate_with_rejects(parsed_df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate valid lines by `movie_id`, and invalid lines by file, text and rejection reason."""
    is_valid = F.isnull("problem")
    return parsed_df.groupBy(
        F.when(is_valid, F.col("movie_id")).alias("movie_id"),
        F.when(~is_valid, F.col("file_name")).alias("file_name"),
        F.when(~is_valid, F.col("line")).alias("line"),
        "problem",
    ).agg(F.count("*").alias("copies"), *agg_exprs)


def _select_rejects(aggregated_df: DataFrame, source: str) -> DataFrame:
    rejects_df = aggregated_df.filter(F.isnotnull("problem"))
    return rejects_df.select(
        F.lit(source).alias("source"), "file_name", "problem", "line", "copies"
    )
