"""Entry points that run each batch job end to end on a data folder.

Archived CSV lines are first restored to files. Jobs write to scratch space and return results
read back from that output.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.ratings import TOP_RATED_THRESHOLDS
from reeltally.jobs import extracts, legacy_reports
from reeltally.jobs.compaction import CompactedRatings
from reeltally.jobs.csv_reports import CsvReportJob
from reeltally.jobs.editions import VersionedReports
from reeltally.jobs.erasure import (
    UserDataStore,
    find_withdrawn_users,
    compute_erasure_impact,
)
from reeltally.jobs.history import MonthlyHistory
from reeltally.jobs.ingest import StrictRatingsTable, ingest_ratings
from reeltally.jobs.merges import (
    CurrentCatalog,
    CurrentRatings,
    classify_catalog_changes,
)
from reeltally.jobs.resumable_reports import ResumableReports
from reeltally.jobs.title_reports import TitleReports
from reeltally.jobs.warehouse_load import (
    SMALL_DATASET_TABLES,
    load_tables,
    load_warehouse,
    compute_control_totals,
)
from reeltally.operators.catalog import with_sanitized_title
from reeltally.operators.totals import aggregate_by_movie
from reeltally.operators.waves import split_feed_into_batches
from reeltally.plans import reports
from reeltally.session import run_concurrently
from reeltally.sources.csv_records import (
    MOVIES_CSV,
    RATINGS_CSV,
    CsvLayout,
    parse_and_validate_records,
    is_data_line,
    scan_csv,
    write_csv,
)
from reeltally.sources.filesystem import unique_name
from reeltally.sources.lines import read_lines, restore_files
from reeltally.sources.report_files import (
    POPULARITY_REPORT,
    TOP_RATED_REPORT,
    read_sorted_report,
    write_report,
    write_sorted_report,
)
from reeltally.sources.scratch import scratch_folder
from reeltally.sources.tables import read_table, read_tables
from reeltally.sources.warehouse import REVIEWS_TABLE, CsvTable, Warehouse

FIRST_VERSION_CUTOFF = datetime(2024, 1, 15, tzinfo=UTC)


def popularity_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the popularity report from raw CSV files as a single sorted file and read it back."""
    job = _build_report_job(spark, data_dir)
    job.popularity(spark)
    return read_sorted_report(spark, POPULARITY_REPORT, job.sorted_path)


def top_rated_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the top-rated report from raw CSV files as a single sorted file and read it back."""
    job = _build_report_job(spark, data_dir)
    job.top_rated(spark)
    return read_sorted_report(spark, TOP_RATED_REPORT, job.sorted_path)


def legacy_popularity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the legacy popularity report."""
    folder = _new_scratch_path(spark, "legacy_popularity")
    lines = read_tables(spark, data_dir, "movie_lines", "rating_lines")
    legacy_reports.write_legacy_popularity(*lines, folder)
    report = read_sorted_report(spark, POPULARITY_REPORT, folder)
    return report.select("place", POPULARITY_REPORT.line())


def legacy_top_rated_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy top-rated report, whose labels include genres."""
    folder = _new_scratch_path(spark, "legacy_top_rated")
    lines = read_tables(spark, data_dir, "movie_lines", "rating_lines")
    legacy_reports.write_legacy_top_rated(*lines, folder)
    return read_sorted_report(spark, TOP_RATED_REPORT, folder).withColumnRenamed(
        "title", "label"
    )


def legacy_report_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that differ between the legacy and current popularity reports."""
    legacy_path = _new_scratch_path(spark, "legacy_popularity")
    job = _build_report_job(spark, data_dir, single_file=False)
    lines = read_lines(spark, job.movies_path), read_lines(spark, job.ratings_path)
    run_concurrently(
        spark,
        lambda: legacy_reports.write_legacy_popularity(
            *lines, legacy_path, single_file=False
        ),
        lambda: job.popularity(spark),
    )
    return legacy_reports.compare_reports(
        spark, POPULARITY_REPORT, legacy_path, job.sorted_path
    )


def resumable_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interruption after the first report, resume, and return both published reports."""
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    folder = scratch_folder(spark, "reports")
    interrupted_job = ResumableReports(spark, folder)
    interrupted_job.save_unsorted(movies, ratings)
    interrupted_job.publish(POPULARITY_REPORT)

    resumed_job = ResumableReports(spark, folder)
    resumed_job.run(movies, ratings)
    return resumed_job.read()


def title_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return both reports by title, with each title's row count in the report by movie id."""
    job = TitleReports(spark, _new_scratch_path(spark, "title_reports"))
    job.save(*read_tables(spark, data_dir, "movies", "ratings"))
    return job.compare()


def refresh_reports_job(
    spark: SparkSession, data_dir: str, until: datetime = FIRST_VERSION_CUTOFF
) -> DataFrame:
    """Return two versions of the reports by title: with changes before `until`, and with all changes."""
    versioned_reports = VersionedReports(spark, scratch_folder(spark, "editions"))
    versioned_reports.start(*read_tables(spark, data_dir, "movies", "ratings"))
    feed, updates = read_tables(spark, data_dir, "rating_feed", "movie_updates")
    feed_filter, update_filter = (
        F.col(column) < until.timestamp() for column in ("received_at", "changed_at")
    )
    versioned_reports.publish(
        1, feed.filter(feed_filter), updates.filter(update_filter)
    )
    versioned_reports.publish(
        2, feed.filter(~feed_filter), updates.filter(~update_filter)
    )
    return versioned_reports.read(1, 2)


def write_unsorted_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the large dataset's top-rated report as unsorted TSV and return its lines."""
    folder = _new_scratch_path(spark, "unsorted")
    write_report(
        _build_report_rows(spark, data_dir).filter(TOP_RATED_THRESHOLDS.passed()),
        TOP_RATED_REPORT,
        folder,
    )
    return read_lines(spark, folder).select("line")


def write_sorted_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the large dataset's popularity report as a single sorted TSV file and read it back."""
    folder = _new_scratch_path(spark, "sorted")
    write_sorted_report(
        _build_report_rows(spark, data_dir), POPULARITY_REPORT, folder, single_file=True
    )
    return read_sorted_report(spark, POPULARITY_REPORT, folder)


def warehouse_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and reload the four warehouse tables, then return their control totals."""
    paths = run_concurrently(
        spark,
        lambda: _restore_archive(spark, data_dir, "movie_lines", gzipped=True),
        lambda: _restore_archive(spark, data_dir, "rating_lines", gzipped=True),
        lambda: _export_table(spark, data_dir, "movies", MOVIES_CSV, gzipped=True),
        lambda: _export_table(spark, data_dir, "ratings", RATINGS_CSV, gzipped=True),
    )
    database = unique_name("movie_reviews")
    location = scratch_folder(spark, "warehouse")
    load_warehouse(spark, database, *paths, location=location)
    return compute_control_totals(load_warehouse(spark, database, *paths))


def warehouse_popularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw CSV files into warehouse tables and query popularity by title."""
    return reports.popularity_by_title(*_load_small_dataset(spark, data_dir))


def warehouse_top_rated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw CSV files into warehouse tables and query the top-rated titles."""
    return reports.top_rated_by_title(*_load_small_dataset(spark, data_dir))


def create_csv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog to CSV, create a table over the files, and read it."""
    columns = {"movie_id": "BIGINT", "title": "STRING", "genres": "STRING"}
    table = CsvTable("catalog", columns, MOVIES_CSV)
    warehouse = _create_empty_warehouse(spark)
    warehouse.declare(table, _export_table(spark, data_dir, "movies", MOVIES_CSV))
    return warehouse.read(table)


def load_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the `reviews` table twice and return it. The second load overwrites the first."""
    input_path = _restore_archive(spark, data_dir, "rating_lines")
    warehouse = _create_empty_warehouse(spark)
    warehouse.load(REVIEWS_TABLE, input_path)
    warehouse.load(REVIEWS_TABLE, input_path)
    return warehouse.read(REVIEWS_TABLE)


def scan_movies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse movie CSV files into typed rows, including malformed lines and their validation errors."""
    return scan_csv(spark, _restore_archive(spark, data_dir, "movie_lines"), MOVIES_CSV)


def scan_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rating CSV files and return the typed rows and quarantined malformed lines."""
    input_path = _restore_archive(spark, data_dir, "rating_lines")
    return ingest_ratings(spark, input_path, _new_scratch_path(spark, "ingested"))


def strict_ratings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict load twice and return each rating file's validation result and loaded row count."""
    input_path = _restore_archive(spark, data_dir, "rating_lines")
    table = StrictRatingsTable(spark, scratch_folder(spark, "strict_ratings"))
    table.load(input_path)
    return table.with_loaded_rows(table.load(input_path)).drop("file_path")


def export_movies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog to CSV and return each data line with its parsed values."""
    export_path = _export_table(spark, data_dir, "movies", MOVIES_CSV)
    lines = read_lines(spark, export_path).filter(is_data_line(MOVIES_CSV))
    return parse_and_validate_records(lines, MOVIES_CSV).select(
        "line", *MOVIES_CSV.columns
    )


def ratings_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ratings joined to their movie titles and return the stored table."""
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    return extracts.write_ratings_with_titles(
        movies, ratings, scratch_folder(spark, "titled_ratings")
    )


def top_rated_one_vote_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest vote per user and movie, then compute the top-rated movies from those votes."""
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    votes = extracts.write_latest_votes(ratings, scratch_folder(spark, "votes"))
    return extracts.top_rated_by_votes(movies, ratings, votes)


def sample_small_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of users, write all their ratings and movies to a data folder, and return the ratings."""
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    return extracts.write_sample(movies, ratings, _new_scratch_path(spark, "sample"))


def merge_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed in two batches and return the current ratings."""
    ratings, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    table = CurrentRatings(spark, scratch_folder(spark, "current_ratings"))
    table.load(ratings)
    first_batch, second_batch = split_feed_into_batches(feed, 2)
    table.merge(first_batch)
    table.merge(second_batch, compact=True)
    return table.read()


def merge_movie_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge updates into the catalog and return it with each record's change type."""
    movies, updates = read_tables(spark, data_dir, "movies", "movie_updates")
    catalog = CurrentCatalog(spark, scratch_folder(spark, "current_catalog"))
    catalog.load(movies)
    before = catalog.read()
    catalog.merge(updates, compact=True)
    return classify_catalog_changes(before, catalog.read())


def late_month_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history from the feed and return monthly row counts before and after."""
    ratings, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    history = MonthlyHistory(spark, _new_scratch_path(spark, "history"))
    history.create(ratings)
    history.backfill(feed)
    return history.month_figures()


def erase_raters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users whose latest feed event is a withdrawal and return the impact on each movie."""
    ratings, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    store = UserDataStore(spark, scratch_folder(spark, "rater_records"))
    store.start(ratings, feed)
    before = store.totals()
    store.erase(find_withdrawn_users(feed))
    return compute_erasure_impact(before, store.totals())


def compact_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history and all deliveries, and return each row with its output file."""
    ratings, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    table = CompactedRatings(spark, scratch_folder(spark, "compacted_ratings"))
    table.start(ratings)
    table.add(feed)
    table.compact()
    return table.compacted()


def _new_scratch_path(spark: SparkSession, name: str) -> str:
    return f"{scratch_folder(spark, 'job')}/{name}"


def _restore_archive(
    spark: SparkSession, data_dir: str, archive: str, gzipped: bool = False
) -> str:
    lines = read_table(spark, data_dir, archive)
    return restore_files(lines, scratch_folder(spark, archive), gzipped=gzipped)


def _restore_small_dataset(spark: SparkSession, data_dir: str) -> list[str]:
    return run_concurrently(
        spark,
        lambda: _restore_archive(spark, data_dir, "movie_lines"),
        lambda: _restore_archive(spark, data_dir, "rating_lines"),
    )


def _export_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    layout: CsvLayout,
    gzipped: bool = False,
) -> str:
    return write_csv(
        read_table(spark, data_dir, table),
        layout,
        _new_scratch_path(spark, table),
        gzipped,
    )


def _build_report_job(
    spark: SparkSession, data_dir: str, single_file: bool = True
) -> CsvReportJob:
    input_paths = _restore_small_dataset(spark, data_dir)
    folder = scratch_folder(spark, "report")
    return CsvReportJob(
        *input_paths, f"{folder}/unsorted", f"{folder}/sorted", single_file=single_file
    )


def _build_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    return with_sanitized_title(aggregate_by_movie(ratings), movies)


def _create_empty_warehouse(spark: SparkSession) -> Warehouse:
    warehouse = Warehouse(spark, unique_name("movie_reviews"))
    warehouse.create(scratch_folder(spark, "warehouse"))
    return warehouse


def _load_small_dataset(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    warehouse = _create_empty_warehouse(spark)
    load_tables(
        warehouse, SMALL_DATASET_TABLES, _restore_small_dataset(spark, data_dir)
    )
    return [warehouse.read(table) for table in SMALL_DATASET_TABLES]
