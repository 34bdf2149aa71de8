"""Path-based job entry points used by the CLI. A scheduler can also call them directly."""

from typing import Literal

from pyspark.sql import SparkSession

from reeltally.functions.ratings import TOP_RATED_THRESHOLDS, Thresholds
from reeltally.jobs import extracts, ingest, legacy_reports
from reeltally.jobs.compaction import MIN_FILES, ROWS_PER_FILE, CompactedRatings
from reeltally.jobs.csv_reports import CsvReportJob
from reeltally.jobs.editions import VersionedReports
from reeltally.jobs.erasure import UserDataStore
from reeltally.jobs.history import MonthlyHistory
from reeltally.jobs.incremental import MovieStats
from reeltally.jobs.merges import CurrentCatalog, CurrentRatings
from reeltally.jobs.resumable_reports import REPORTS, ResumableReports
from reeltally.jobs.title_reports import TitleReports
from reeltally.jobs.warehouse_load import (
    LARGE_DATASET_TABLES,
    SMALL_DATASET_TABLES,
    load_warehouse,
    compute_control_totals,
)
from reeltally.plans import reports
from reeltally.queries import named_queries
from reeltally.sources.csv_records import MOVIES_CSV, write_csv
from reeltally.sources.filesystem import fail_if_exists
from reeltally.sources.lines import read_lines
from reeltally.sources.report_files import write_title_report
from reeltally.sources.tables import MOVIES_SCHEMA, read_table, read_tables
from reeltally.sources.warehouse import Warehouse
from reeltally.streaming.base import StreamJob
from reeltally.streaming.message_log import MessageLog
from reeltally.streaming.milestones import ReviewMilestones
from reeltally.streaming.popularity import CsvPopularity, SlidingPopularity
from reeltally.streaming.scores import LiveMovieScores, LiveTopRated
from reeltally.streaming.sessions import RatingSessions
from reeltally.streaming.unlisted import UnlistedRatingBuffer

Report = Literal["popularity", "top_rated"]
Stream = Literal[
    "counts", "top_rated", "windows", "log", "scores", "sessions", "milestones"
]

_LAYOUTS = {layout.name: layout for layout in REPORTS}
_STREAM_JOBS = {
    "counts": CsvPopularity,
    "windows": SlidingPopularity,
    "log": MessageLog,
    "scores": LiveMovieScores,
    "sessions": RatingSessions,
    "milestones": ReviewMilestones,
}


def popularity_report(
    spark: SparkSession,
    movies: str,
    ratings: str,
    unsorted: str,
    output: str,
    *,
    strict: bool = False,
    many_files: bool = False,
) -> None:
    """Build a report of all reviewed movies from CSV files, sorted by ascending review count."""
    job = CsvReportJob(
        movies, ratings, unsorted, output, strict, single_file=not many_files
    )
    job.popularity(spark)


def top_rated_report(
    spark: SparkSession,
    movies: str,
    ratings: str,
    unsorted: str,
    output: str,
    *,
    strict: bool = False,
    many_files: bool = False,
    count_above: int = TOP_RATED_THRESHOLDS.count_above,
    average_above: float = TOP_RATED_THRESHOLDS.average_above,
) -> None:
    """Build a report of top-rated movies from CSV files, sorted by ascending average rating."""
    job = CsvReportJob(
        movies, ratings, unsorted, output, strict, single_file=not many_files
    )
    job.top_rated(spark, Thresholds(count_above, average_above))


def legacy_report(
    spark: SparkSession, report: Report, movies: str, ratings: str, output: str
) -> None:
    """Build a legacy-format report from CSV files, for comparison with archived reports."""
    fail_if_exists(spark, output)
    line_dfs = read_lines(spark, movies), read_lines(spark, ratings)
    if report == "popularity":
        legacy_reports.write_legacy_popularity(*line_dfs, output)
    else:
        legacy_reports.write_legacy_top_rated(*line_dfs, output)


def diff_reports(
    spark: SparkSession, report: Report, archived: str, current: str, output: str
) -> None:
    """Compare two saved reports, write mismatched rows as Parquet, and fail if there are any."""
    diff_df = legacy_reports.compare_reports(spark, _LAYOUTS[report], archived, current)
    diff_df.write.parquet(output)
    if count := spark.read.parquet(output).count():
        raise ValueError(f"The reports differ in {count} rows; see {output}")


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    *,
    count_above: int = TOP_RATED_THRESHOLDS.count_above,
    average_above: float = TOP_RATED_THRESHOLDS.average_above,
) -> None:
    """Publish the popularity and top-rated reports, resuming any interrupted run."""
    job = ResumableReports(spark, folder, Thresholds(count_above, average_above))
    job.run(*read_tables(spark, data_dir, "movies", "ratings"))
    for layout in REPORTS:
        print(job.report_path(layout))


def title_reports(
    spark: SparkSession,
    data_dir: str,
    output: str,
    *,
    count_above: int = TOP_RATED_THRESHOLDS.count_above,
    average_above: float = TOP_RATED_THRESHOLDS.average_above,
) -> None:
    """Save both reports grouped by title and by movie id, and show where titles were merged."""
    movies_df, ratings_df = read_tables(spark, data_dir, "movies", "ratings")
    job = TitleReports(spark, output)
    job.save(movies_df, ratings_df, Thresholds(count_above, average_above))
    job.compare().filter("id_lines != 1").orderBy("report", "place").show()


def refresh_reports(
    spark: SparkSession, data_dir: str, folder: str, edition: int
) -> None:
    """Apply new votes and catalog updates, and publish the next edition of both title reports."""
    versioned_reports = VersionedReports(spark, folder)
    if not versioned_reports.exists():
        versioned_reports.start(*read_tables(spark, data_dir, "movies", "ratings"))
    versioned_reports.publish(
        edition, *read_tables(spark, data_dir, "rating_feed", "movie_updates")
    )
    for report in _LAYOUTS:
        print(versioned_reports.report_path(edition, report))


def warehouse_load(
    spark: SparkSession,
    database: str,
    movies: str,
    ratings: str,
    movies_large: str,
    ratings_large: str,
    *,
    location: str | None = None,
) -> None:
    """Overwrite the four warehouse tables from CSV files and show their control totals."""
    paths = movies, ratings, movies_large, ratings_large
    compute_control_totals(
        load_warehouse(spark, database, *paths, location=location)
    ).show()


def warehouse_report(
    spark: SparkSession,
    report: Report,
    database: str,
    output: str,
    *,
    large: bool = False,
    as_text: bool = False,
    count_above: int = TOP_RATED_THRESHOLDS.count_above,
    average_above: float = TOP_RATED_THRESHOLDS.average_above,
) -> None:
    """Write a report grouped by title from the warehouse tables, as Parquet or text."""
    fail_if_exists(spark, output)
    movies_df, reviews_df = map(
        Warehouse(spark, database).read,
        LARGE_DATASET_TABLES if large else SMALL_DATASET_TABLES,
    )
    if report == "popularity":
        report_df = reports.popularity_by_title(movies_df, reviews_df)
    else:
        report_df = reports.top_rated_by_title(
            movies_df, reviews_df, Thresholds(count_above, average_above)
        )
    if as_text:
        write_title_report(report_df, _LAYOUTS[report], output)
    else:
        report_df.write.parquet(output)


def ingest_ratings(spark: SparkSession, ratings: str, output: str) -> None:
    """Load valid lines from rating CSV files into a typed table and quarantine the rest."""
    ingest.ingest_ratings(spark, ratings, output).groupBy("problem").count().show()


def strict_load(spark: SparkSession, ratings: str, folder: str) -> None:
    """Load each new rating file atomically, and fail if any file is rejected."""
    load_results_df = ingest.StrictRatingsTable(spark, folder).load(ratings)
    if rejected := load_results_df.filter("NOT accepted").orderBy("file_path").first():
        error_location = f"Line {rejected.first_bad_line} of {rejected.file_name}"
        raise ValueError(f"{error_location} is malformed: {rejected.file_path}")


def export_movies(spark: SparkSession, data_dir: str, output: str) -> None:
    """Export the movie catalog in the quoted CSV format that the report commands read."""
    write_csv(read_table(spark, data_dir, "movies"), MOVIES_CSV, output)


def sample(
    spark: SparkSession,
    data_dir: str,
    output: str,
    *,
    share: float = 0.1,
    seed: int = 0,
) -> None:
    """Sample users and write their ratings and movies as a smaller dataset for test runs."""
    extracts.write_sample(
        *read_tables(spark, data_dir, "movies", "ratings"), output, share, seed
    )


def merge_ratings(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Upsert the feed into the current ratings table, initialized from the rating history."""
    table = CurrentRatings(spark, folder)
    if not table.exists():
        table.load(read_table(spark, data_dir, "ratings"))
    table.merge(read_table(spark, data_dir, "rating_feed"))


def merge_catalog(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Upsert movie updates into the stored catalog, initialized from the movies table."""
    catalog = CurrentCatalog(spark, folder)
    if not catalog.exists():
        catalog.load(read_table(spark, data_dir, "movies"))
    catalog.merge(read_table(spark, data_dir, "movie_updates"))


def update_totals(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Add new feed batches to the stored per-movie totals, initialized from the rating history."""
    stats = MovieStats(spark, folder)
    if not stats.exists():
        stats.start(read_table(spark, data_dir, "ratings"))
    stats.add(read_table(spark, data_dir, "rating_feed"))


def backfill(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Backfill the month-partitioned rating history from the feed, creating it on first use."""
    history = MonthlyHistory(spark, folder)
    if not history.exists():
        history.create(read_table(spark, data_dir, "ratings"))
    history.backfill(read_table(spark, data_dir, "rating_feed"))


def compact_ratings(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    *,
    min_files: int = MIN_FILES,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Append new feed batches, then compact the ratings into evenly sized files sorted by movie."""
    table = CompactedRatings(spark, folder)
    if not table.exists():
        table.start(read_table(spark, data_dir, "ratings"))
    table.add(read_table(spark, data_dir, "rating_feed"))
    table.compact(min_files, rows_per_file)


def erase_raters(
    spark: SparkSession, data_dir: str, folder: str, requests: str
) -> None:
    """Erase users from the stored ratings and feed, and fail if stale copies remain."""
    store = UserDataStore(spark, folder)
    if not store.exists():
        store.start(*read_tables(spark, data_dir, "ratings", "rating_feed"))
    store.erase(spark.read.parquet(requests))
    if stale_paths := store.stale_copies():
        raise RuntimeError(
            "Remove these copies from earlier runs to finish:\n"
            + "\n".join(stale_paths)
        )


def stream(
    spark: SparkSession,
    kind: Stream,
    inbox: str,
    folder: str,
    *,
    catalog: str | None = None,
    interval: str | None = None,
) -> None:
    """Resume a streaming job on a landing directory, running until caught up or indefinitely."""
    if kind != "top_rated":
        job = _STREAM_JOBS[kind](spark, inbox, folder)
    elif catalog:
        job = LiveTopRated(
            spark, inbox, folder, spark.read.schema(MOVIES_SCHEMA).parquet(catalog)
        )
    else:
        raise ValueError("The top-rated stream needs a catalog for its titles")
    _run_stream(job, interval)


def hold_unlisted(
    spark: SparkSession,
    inbox: str,
    updates_inbox: str,
    catalog: str,
    folder: str,
    *,
    interval: str | None = None,
) -> None:
    """Emit incoming ratings, buffering those for unknown movies until they enter the catalog."""
    movies_df = spark.read.schema(MOVIES_SCHEMA).parquet(catalog)
    _run_stream(
        UnlistedRatingBuffer(spark, inbox, folder, updates_inbox, movies_df), interval
    )


def query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a named query on a data directory and write the result as Parquet."""
    queries = named_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query {name!r}; `reeltally list` shows all of them"
        )
    fail_if_exists(spark, output)
    queries[name](spark, data_dir).write.parquet(output)


def _run_stream(job: StreamJob, interval: str | None) -> None:
    if interval:
        job.watch(interval)
    else:
        job.catch_up()


COMMANDS = (
    popularity_report,
    top_rated_report,
    legacy_report,
    diff_reports,
    publish_reports,
    title_reports,
    refresh_reports,
    warehouse_load,
    warehouse_report,
    ingest_ratings,
    strict_load,
    export_movies,
    sample,
    merge_ratings,
    merge_catalog,
    update_totals,
    backfill,
    compact_ratings,
    erase_raters,
    stream,
    hold_unlisted,
    query,
)
