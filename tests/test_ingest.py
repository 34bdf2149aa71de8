"""Test ingestion of rating files into typed tables. Malformed lines are synthetic."""

from reeltally.cli import main
from reeltally.jobs.ingest import StrictRatingsTable, ingest_ratings
from tests.support import assert_same_rows, tuples, write_lines

CSV_HEADER = "userId,movieId,rating,timestamp"


def test_loads_valid_rows_and_quarantines_malformed_lines(spark, tmp_path):
    path = write_lines(
        tmp_path / "day 1.csv", [CSV_HEADER, '1,"2', "1,2,,3", "1,2", "1,x,1,1"]
    )
    ingest_ratings(spark, path, f"{tmp_path}/out")
    valid_df = spark.read.parquet(f"{tmp_path}/out/table=ratings")
    assert tuples(valid_df.select("user_id", "movie_id", "rating", "rated_at")) == [
        (1, 2, None, 3)
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/table=quarantine")
    assert_same_rows(
        quarantine_df.select("file_name", "problem", "bad_line"),
        [
            ("day 1.csv", "quoting", '1,"2'),
            ("day 1.csv", "field_count", "1,2"),
            ("day 1.csv", "number", "1,x,1,1"),
        ],
    )


def test_first_malformed_line_is_found_across_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    lines = [CSV_HEADER, "", *["1,2,3.5,4"] * 70, "bad", *["1,2,3.5,4"] * 30, "worse"]
    path = write_lines(tmp_path / "long.csv", lines)
    load_results = StrictRatingsTable(session, f"{tmp_path}/table").load(path)
    assert tuples(load_results.drop("file_path")) == [
        ("long.csv", 2, 100, 2, 73, False)
    ]


def test_file_loads_are_atomic_and_idempotent(
    spark, tmp_path, stopped_before_commit, capsys
):
    input_dir = tmp_path / "inbox"
    table_dir = f"{tmp_path}/table"
    table = StrictRatingsTable(spark, table_dir)
    write_lines(input_dir / "a.csv", [CSV_HEADER, "1,1,1.0,1", "1,1,1.0,1"])
    write_lines(input_dir / "b.csv", ["2,2,2.0,2", "2,2,two,2"])
    with stopped_before_commit():
        table.load(str(input_dir))
    assert table.read().isEmpty()

    assert main(["strict-load", str(input_dir), table_dir]) == 1
    assert "Line 2 of b.csv" in capsys.readouterr().err
    assert_same_rows(table.read().drop("file_path"), [("a.csv", 1, 1, 1.0, 1)] * 2)

    write_lines(input_dir / "b.csv", ["2,2,2.0,2"])
    assert main(["strict-load", str(input_dir), table_dir]) == 0
    expected = [("a.csv", 1, 1, 1.0, 1)] * 2 + [("b.csv", 2, 2, 2.0, 2)]
    assert_same_rows(table.read().drop("file_path"), expected)


def test_same_file_name_in_different_directories_is_tracked_separately(spark, tmp_path):
    table = StrictRatingsTable(spark, f"{tmp_path}/table")
    lines_by_day = {
        "d1": ["1,1,1.0,1"] * 2,
        "d2": ["2,2,2.0,2"] * 3,
        "d3": ["3,3,3.0,3", "bad"],
    }
    for day, lines in lines_by_day.items():
        write_lines(tmp_path / day / "ratings.csv", lines)
    table.load(f"{tmp_path}/d1")
    load_results = table.with_loaded_rows(
        table.load(f"{tmp_path}/d*/ratings.csv")
    ).collect()
    assert sorted(
        (row.file_path[-14:], row.accepted, row.loaded_rows) for row in load_results
    ) == [
        ("d1/ratings.csv", True, 2),
        ("d2/ratings.csv", True, 3),
        ("d3/ratings.csv", False, 0),
    ]
