"""Tests for CSV-backed warehouse tables. The malformed input lines are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from reeltally.cli import main
from reeltally.plans import reports
from reeltally.sources.csv_records import MOVIES_CSV, RATINGS_CSV, write_csv
from reeltally.sources.filesystem import unique_name
from reeltally.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA
from reeltally.sources.warehouse import (
    LARGE_REVIEWS_TABLE,
    MOVIES_TABLE,
    REVIEWS_TABLE,
    Warehouse,
)
from tests import edge_cases
from tests.support import (
    assert_same_rows,
    create_df,
    list_part_files,
    tuples,
    write_lines,
    read_output_text,
)
from tests.test_reports import EXPECTED_ROWS_BY_REPORT


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, unique_name("test"))
    warehouse.create(str(tmp_path / "the team's 100% own"))
    return warehouse


def test_fields_are_parsed_by_position_and_malformed_values_become_null(
    warehouse, tmp_path
):
    lines = [
        "1,1,1.0,1",
        "userId,movieId",
        "",
        '2,"2',
        "3,+03,oops",
        '"4",4,4.5,4,surplus',
        " ",
    ]
    warehouse.load(REVIEWS_TABLE, write_lines(tmp_path / "ratings.csv", lines))
    null_row = (None,) * 4
    expected = [null_row, (3, 3, None, None), (4, 4, 4.5, 4), null_row]
    assert_same_rows(warehouse.read(REVIEWS_TABLE), expected)


def test_load_overwrites_rows_and_failed_load_leaves_table_unchanged(
    spark, warehouse, tmp_path
):
    titles_query = f"SELECT title FROM {warehouse.database}.movies"
    warehouse.load(
        MOVIES_TABLE, write_lines(tmp_path / "old.csv", ["header", "1,Old,Drama"])
    )
    assert tuples(spark.sql(titles_query)) == [("Old",)]
    warehouse.load(
        MOVIES_TABLE, write_lines(tmp_path / "new.csv", ["header", '2," ""N"", \\ "'])
    )
    with pytest.raises(AnalysisException):
        warehouse.load(MOVIES_TABLE, str(tmp_path / "missing.csv"))
    assert tuples(spark.sql(titles_query)) == [(' "N", \\ ',)]
    assert (tmp_path / "old.csv").exists()


def test_ratings_csv_round_trip_preserves_rows_and_numeric_precision(
    spark, warehouse, tmp_path
):
    rows = [
        (None,) * 4,
        (-(2**63), 2**63 - 1, 1e-7, -1),
        (1, 1, 1e300, 0),
        (1, 1, 0.1 + 0.2, 0),
    ]
    export_path = write_csv(
        create_df(spark, RATINGS_SCHEMA, rows), RATINGS_CSV, str(tmp_path / "export")
    )
    warehouse.load(LARGE_REVIEWS_TABLE, export_path)
    assert set(tuples(warehouse.read(LARGE_REVIEWS_TABLE))) == set(rows)


def test_loaded_table_is_less_than_half_the_source_csv_size(warehouse, tmp_path):
    rows = [(n, n % 100, 3.5, 1_600_000_000 + n) for n in range(5_000)]
    source_path = tmp_path / "ratings.csv"
    lines = ["header", *(",".join(map(str, row)) for row in rows)]
    warehouse.load(REVIEWS_TABLE, write_lines(source_path, lines))
    assert_same_rows(warehouse.read(REVIEWS_TABLE), rows)
    assert (
        0
        < sum(file.stat().st_size for file in list_part_files(tmp_path))
        < source_path.stat().st_size / 2
    )


def test_rejects_sql_injection_in_database_name(spark):
    with pytest.raises(ValueError, match="database name"):
        Warehouse(spark, "a`.`b")


def test_reports_and_sql_return_same_results_from_loaded_tables(spark, tmp_path):
    movies_path = write_csv(
        create_df(spark, MOVIES_SCHEMA, edge_cases.MOVIES), MOVIES_CSV, f"{tmp_path}/m"
    )
    reviews_path = write_csv(
        create_df(spark, RATINGS_SCHEMA, edge_cases.RATINGS),
        RATINGS_CSV,
        f"{tmp_path}/r",
    )
    database = unique_name("test")
    assert (
        main(
            [
                "warehouse-load",
                database,
                movies_path,
                reviews_path,
                movies_path,
                reviews_path,
            ]
        )
        == 0
    )
    assert (
        main(["warehouse-report", "top_rated", database, f"{tmp_path}/out", "--large"])
        == 0
    )

    report_df = spark.read.parquet(f"{tmp_path}/out").orderBy("place").drop("place")
    assert tuples(report_df) == EXPECTED_ROWS_BY_REPORT[reports.top_rated_by_title]
    assert (
        main(
            [
                "warehouse-report",
                "popularity",
                database,
                f"{tmp_path}/text",
                "--as-text",
            ]
        )
        == 0
    )
    counts = [
        int(line.split("\t")[0])
        for line in read_output_text(tmp_path / "text").split("\n")[:-1]
    ]
    assert counts == [
        count for count, _ in EXPECTED_ROWS_BY_REPORT[reports.popularity_by_title]
    ]
    sql_result_df = spark.sql(
        f"SELECT count(*), title FROM {database}.reviews JOIN {database}.movies USING (movie_id) "
        "GROUP BY ALL ORDER BY ALL"
    )
    assert tuples(sql_result_df) == EXPECTED_ROWS_BY_REPORT[reports.popularity_by_title]
