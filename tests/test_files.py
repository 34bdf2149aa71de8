"""Test that text, CSV and report files round-trip losslessly."""

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from reeltally.sources.csv_records import MOVIES_CSV, scan_csv, write_csv
from reeltally.sources.lines import (
    FILE_ORDER,
    read_lines,
    read_lines_skipping_first,
    restore_files,
    with_position,
)
from reeltally.sources.report_files import (
    POPULARITY_REPORT,
    TOP_RATED_REPORT,
    read_report,
    read_sorted_report,
    sort_saved_report,
    write_report,
    write_sorted_report,
)
from reeltally.sources.tables import LINE_ARCHIVE_SCHEMA, MOVIES_SCHEMA
from tests.edge_cases import csv_line
from tests.support import (
    assert_same_rows,
    create_df,
    list_part_files,
    get_physical_plan,
    tuples,
    write_lines,
    read_output_text,
)

REPORT_SCHEMA = "title STRING, avg_rating DOUBLE, review_count BIGINT"

SPECIAL_CHARS = ' ",\\#\0\N{BYTE ORDER MARK}\N{LINE SEPARATOR}\N{FERRIS WHEEL}'
TEXT = st.text(
    st.sampled_from(SPECIAL_CHARS)
    | st.characters(codec="utf-8", exclude_characters="\t\r\n")
)
LONGS = st.integers(-(2**63), 2**63 - 1)
DOUBLES = st.floats(allow_nan=False, allow_infinity=False)

few_large_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)


@pytest.fixture
def spark_with_tiny_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return session


@few_large_examples
@given(rows=st.lists(st.tuples(st.none() | LONGS, TEXT, st.none() | TEXT), min_size=30))
def test_movies_csv_round_trip(spark, tmp_path_factory, rows):
    rows = [
        *rows,
        (None, None, None),
        (1, "\t", " "),
        (2, '""', '\\"'),
        (None, "#", '"'),
    ]
    output_dir = f"{tmp_path_factory.mktemp('csv')}/movies"
    write_csv(create_df(spark, MOVIES_SCHEMA, rows), MOVIES_CSV, output_dir)
    files = [
        path.read_bytes().decode().split("\n")[:-1]
        for path in list_part_files(output_dir)
    ]
    assert {lines[0] for lines in files} == {"movieId,title,genres"}
    assert [line for lines in files for line in lines[1:]] == [
        csv_line(row) for row in rows
    ]
    assert_same_rows(
        scan_csv(spark, output_dir, MOVIES_CSV).select(*MOVIES_CSV.columns),
        [(movie, title or None, genres or None) for movie, title, genres in rows],
    )


@few_large_examples
@given(
    rows=st.lists(st.tuples(TEXT, DOUBLES, LONGS), min_size=30),
    single_file=st.booleans(),
)
def test_sorted_report_reads_back_in_order(
    spark_at_scale, tmp_path_factory, rows, single_file
):
    output_dir = f"{tmp_path_factory.mktemp('report')}/sorted"
    report = create_df(spark_at_scale, REPORT_SCHEMA, rows)
    write_sorted_report(report, TOP_RATED_REPORT, output_dir, single_file=single_file)
    sorted_rows = sorted(rows, key=lambda row: (row[1], row[0], row[2]))
    expected = [(position, *row) for position, row in enumerate(sorted_rows, 1)]
    assert (
        tuples(read_sorted_report(spark_at_scale, TOP_RATED_REPORT, output_dir))
        == expected
    )


@pytest.mark.parametrize("saved", [False, True])
def test_large_single_file_is_sorted_in_parallel(
    spark_at_scale, tmp_path, monkeypatch, saved
):
    rows = [(f"\N{BYTE ORDER MARK}{n * 7 % 300:03d}", 4.5, n) for n in range(300)]
    report = create_df(spark_at_scale, REPORT_SCHEMA, rows)
    layout = TOP_RATED_REPORT
    unsorted_dir = str(tmp_path / "unsorted")
    sorted_dir = str(tmp_path / "sorted")
    write_report(report, layout, unsorted_dir)
    lines_per_task = []
    original_write = DataFrameWriter.text

    def write_spy(writer, path):
        original_write(writer, path)
        parts = list_part_files(path.removeprefix("file:"))
        lines_per_task.extend(part.read_bytes().count(b"\n") for part in parts)

    monkeypatch.setattr(DataFrameWriter, "text", write_spy)
    if saved:
        sort_saved_report(
            spark_at_scale, layout, unsorted_dir, sorted_dir, single_file=True
        )
    else:
        write_sorted_report(report, layout, sorted_dir, single_file=True)
    assert max(lines_per_task) < len(rows) / 2 and len(list_part_files(sorted_dir)) == 1
    expected = [(position, *row) for position, row in enumerate(sorted(rows), 1)]
    assert tuples(read_sorted_report(spark_at_scale, layout, sorted_dir)) == expected


def test_empty_report_writes_one_empty_file(spark_at_scale, tmp_path):
    empty_df = create_df(spark_at_scale, REPORT_SCHEMA, [])
    output_dir = str(tmp_path / "sorted")
    write_sorted_report(empty_df, TOP_RATED_REPORT, output_dir, single_file=True)
    assert [part.read_bytes() for part in list_part_files(output_dir)] == [b""]


def test_bom_in_title_is_preserved_at_start_of_file(spark, tmp_path):
    rows = [("\N{BYTE ORDER MARK}A", 4.5, count) for count in range(5)]
    write_report(
        create_df(spark, REPORT_SCHEMA, rows),
        TOP_RATED_REPORT,
        str(tmp_path / "report"),
    )
    assert_same_rows(
        read_report(spark, TOP_RATED_REPORT, str(tmp_path / "report")), rows
    )


def test_read_report_skips_log_lines(spark, tmp_path):
    # The log line is synthetic.
    path = write_lines(
        tmp_path / "saved.txt", ['"#a \t4.5\t11', "WARN: done", "\t5.0\t12", ""]
    )
    assert tuples(read_report(spark, TOP_RATED_REPORT, path)) == [
        ('"#a ', 4.5, 11),
        ("", 5.0, 12),
    ]


def test_report_writers_reject_existing_path_and_tab_in_title(spark, tmp_path):
    report = create_df(spark, REPORT_SCHEMA, [("a\tb", 4.5, 11)])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_report(report.limit(0), POPULARITY_REPORT, str(tmp_path))
    with pytest.raises(Exception, match="tab or a line break"):
        write_sorted_report(
            report, POPULARITY_REPORT, str(tmp_path / "new"), single_file=True
        )


def test_restored_files_keep_names_and_line_order_across_chunks(
    spark_with_tiny_splits, tmp_path
):
    rows = [
        (name, line_no, f"line {line_no}")
        for name in ("", "007", "a/b c")
        for line_no in range(1, 60)
    ]
    archive = create_df(spark_with_tiny_splits, LINE_ARCHIVE_SCHEMA, rows[::-1])
    restored_dir = restore_files(archive, str(tmp_path), 25)
    lines = with_position(read_lines(spark_with_tiny_splits, restored_dir))
    sorted_lines = lines.orderBy(*FILE_ORDER).select("file_name", "line")
    assert tuples(sorted_lines) == [(name, line) for name, _, line in rows]
    assert_same_rows(
        read_lines_skipping_first(spark_with_tiny_splits, restored_dir).select(
            "file_name", "line"
        ),
        [(name, line) for name, line_no, line in rows if line_no > 1],
    )


def test_gzipped_chunks_skip_only_first_line_of_each_file(
    spark_with_tiny_splits, tmp_path
):
    texts = [
        "",
        "second",
        "\N{BYTE ORDER MARK}opens a piece",
        "long " * 200,
        "",
        "last",
    ]
    rows = [
        (name, line_no, line)
        for name in ("a.csv", "b.gz")
        for line_no, line in enumerate(texts, 1)
    ]
    archive = create_df(spark_with_tiny_splits, LINE_ARCHIVE_SCHEMA, rows[::-1])
    restored_dir = restore_files(archive, str(tmp_path), 2, gzipped=True)
    assert_same_rows(
        read_lines_skipping_first(spark_with_tiny_splits, restored_dir).select(
            "file_name", "line"
        ),
        [(name, line) for name, line_no, line in rows if line_no > 1],
    )


@pytest.mark.parametrize("most_tasks", [1, 1_000])
def test_skips_only_first_line_of_each_file(
    spark_with_tiny_splits, tmp_path, most_tasks
):
    spark_with_tiny_splits.conf.set("spark.sql.files.maxPartitionNum", most_tasks)
    files = {
        "a/x": ["", "kept"],
        "b/x": ["same"] * 90,
        "b/y": ["alone"],
        "b/z": ["first", " "],
    }
    for name, lines in files.items():
        write_lines(tmp_path / name, lines)
    lines = read_lines_skipping_first(spark_with_tiny_splits, f"{tmp_path}/*/*")
    assert "Exchange" not in get_physical_plan(lines)
    assert_same_rows(
        lines.select("line"),
        [(x,) for file_lines in files.values() for x in file_lines[1:]],
    )


def test_skips_headers_when_small_files_share_a_partition(spark, tmp_path):
    files = {f"small{n}": ["header", f"row {n}"] for n in range(64)}
    files["large"] = ["header", *["x" * 100_000] * 50]
    for name, lines in files.items():
        write_lines(tmp_path / "raw" / name, lines)
    read_lines_skipping_first(spark, f"{tmp_path}/raw").select("line").write.text(
        f"{tmp_path}/loaded"
    )
    assert len(list_part_files(tmp_path / "loaded")) == 4
    expected = [line for lines in files.values() for line in lines[1:]]
    assert sorted(read_output_text(tmp_path / "loaded").splitlines()) == sorted(
        expected
    )


@pytest.mark.parametrize("limit", ["-1", "10m"])
def test_row_positions_are_consecutive_across_file_splits(
    spark_with_tiny_splits, tmp_path, limit
):
    spark_with_tiny_splits.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    path = write_lines(tmp_path / "report", [f"{-n}\ttitle" for n in range(1, 100)])
    report = read_sorted_report(spark_with_tiny_splits, POPULARITY_REPORT, path)
    assert tuples(report) == [(n, -n, "title") for n in range(1, 100)]
    assert_same_rows(report.filter("review_count = -7"), [(7, -7, "title")])
    assert_same_rows(report.union(report), tuples(report) * 2)
