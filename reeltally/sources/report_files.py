"""Read and write reports as TSV without header or quoting. Writes fail if the folder exists."""

from codecs import BOM_UTF8
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.fields import split_plain, format_tsv_line
from reeltally.operators.skew import balanced_join, fits_broadcast
from reeltally.sources.filesystem import (
    child_names,
    concatenate,
    create_marker,
    fail_if_exists,
    starts_with,
)
from reeltally.sources.lines import (
    FILE_ORDER,
    SPLIT_COLUMNS,
    compute_once,
    escape_leading_bom,
    is_first_in_partition,
    read_lines,
    with_position,
)
from reeltally.sources.scratch import Workspace, materialize


@dataclass(frozen=True)
class ReportLayout:
    """A report's column names and types, and its ascending sort keys."""

    name: str
    columns: Mapping[str, str]
    order: tuple[str, ...]

    def line(self) -> Column:
        """Format a row as a TSV line."""
        return format_tsv_line(*[F.col(name) for name in self.columns]).alias("line")


POPULARITY_REPORT = ReportLayout(
    "popularity",
    columns={"review_count": "bigint", "title": "string"},
    order=("review_count", "title"),
)
TOP_RATED_REPORT = ReportLayout(
    "top_rated",
    columns={"title": "string", "avg_rating": "double", "review_count": "bigint"},
    order=("avg_rating", "title", "review_count"),
)


def write_report(rows: DataFrame, layout: ReportLayout, folder: str) -> None:
    """Write the rows in their current order, one file per partition."""
    lines_df = compute_once(rows.select(*layout.columns), {"line": layout.line()})
    lines_df = lines_df.select(
        escape_leading_bom(F.col("line"), opens_file=is_first_in_partition())
    )
    lines_df.write.option("maxRecordsPerFile", 0).text(folder)


def write_sorted_report(
    rows: DataFrame,
    layout: ReportLayout,
    folder: str,
    *,
    single_file: bool,
    order: Sequence[str | Column] | None = None,
) -> None:
    """Write globally sorted rows, either as part files in name order or as a single file.

    The sort is distributed unless `single_file` is set and the rows fit the broadcast threshold.
    """
    rows = rows.select(*layout.columns)
    order = order or layout.order
    if not single_file:
        write_report(_range_sort(rows, order), layout, folder)
        return
    with Workspace(rows.sparkSession) as workspace:
        # Size estimates for joins are far too high. Materializing gives the actual size.
        _write_single_file(
            rows if fits_broadcast(rows) else workspace.save(rows),
            layout,
            folder,
            order,
        )


def sort_saved_report(
    spark: SparkSession,
    layout: ReportLayout,
    path: str,
    folder: str,
    *,
    single_file: bool,
) -> None:
    """Like `write_sorted_report`, but for a saved report, whose size is known from its files."""
    report_df = read_report(spark, layout, path)
    if single_file:
        _write_single_file(report_df, layout, folder, layout.order)
    else:
        write_sorted_report(report_df, layout, folder, single_file=False)


def write_title_report(rows: DataFrame, layout: ReportLayout, folder: str) -> None:
    """Write a per-title report as sorted part files.

    The sort uses the raw titles. Afterwards, null titles become NULL and tabs become spaces.
    """
    formatted_title = F.coalesce(
        F.replace("title", F.lit("\t"), F.lit(" ")), F.lit("NULL")
    )
    sorted_df = rows.select(*layout.columns).orderBy(*layout.order)
    write_report(sorted_df.withColumn("title", formatted_title), layout, folder)


def read_report(spark: SparkSession, layout: ReportLayout, path: str) -> DataFrame:
    """Read a saved report into typed columns.

    Lines with the wrong field count, such as captured console output, are dropped.
    """
    return _parse_report_lines(read_lines(spark, path), layout)


def read_sorted_report(
    spark: SparkSession, layout: ReportLayout, path: str
) -> DataFrame:
    """Read a saved report and add `place`, a 1-based row number across its files in name order.

    Rows are returned in order. A report within the broadcast threshold is numbered in one pass.
    """
    df = with_position(
        _parse_report_lines(read_lines(spark, path), layout, *SPLIT_COLUMNS)
    )
    if not fits_broadcast(df):
        return _number_rows_by_split(df, layout)
    row_number = (F.monotonically_increasing_id() + 1).alias("place")
    return (
        df.coalesce(1)
        .sortWithinPartitions(*FILE_ORDER)
        .select(row_number, *layout.columns)
    )


def _range_sort(rows: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    # Tie order is arbitrary. Breaking ties by partition ID spreads a hot sort key across ranges.
    return rows.withColumn("_origin", F.spark_partition_id()).orderBy(*order, "_origin")


def _write_single_file(
    rows: DataFrame, layout: ReportLayout, folder: str, order: Sequence[str | Column]
) -> None:
    """Write one sorted file. Large reports are written in parallel, then concatenated serially."""
    if fits_broadcast(rows):
        write_report(rows.coalesce(1).sortWithinPartitions(*order), layout, folder)
        return
    spark = rows.sparkSession
    fail_if_exists(spark, folder)
    with Workspace(spark) as workspace:
        staging_dir = workspace.new_path()
        lines_df = _range_sort(rows, order).select(layout.line())
        lines_df.write.options(maxRecordsPerFile=0, compression="none").text(
            staging_dir
        )
        part_names = [
            name for name in child_names(spark, staging_dir) if name.startswith("part-")
        ]
        part_names.sort(key=lambda name: int(name.split("-")[1]))
        part_paths = [f"{staging_dir}/{name}" for name in part_names]
        # Double a byte order mark at the start of the file, because readers strip the first one.
        prefix = BOM_UTF8 if starts_with(spark, part_paths[0], BOM_UTF8) else b""
        concatenate(spark, part_paths, f"{folder}/{part_names[0]}", prefix)
    create_marker(spark, f"{folder}/_SUCCESS")


def _number_rows_by_split(rows: DataFrame, layout: ReportLayout) -> DataFrame:
    """Assign global row numbers using per-split offsets, collecting only split statistics.

    The rows are materialized first, because a second scan might use different split boundaries.
    """
    spark, rows = rows.sparkSession, materialize(rows)
    splits = sorted(
        rows.groupBy(*SPLIT_COLUMNS).agg(F.min("position"), F.count("*")).collect()
    )
    first_row_numbers = accumulate((split[-1] for split in splits), initial=1)
    offsets = [
        start - split[-2]
        for start, split in zip(first_row_numbers, splits, strict=False)
    ]

    columns = {name: [split[name] for split in splits] for name in SPLIT_COLUMNS}
    offset_table = pa.table(
        {**columns, "shift": offsets, "split_no": list(range(len(splits)))}
    )
    schema = (
        rows.select(*SPLIT_COLUMNS)
        .schema.add("shift", "long")
        .add("split_no", "integer")
    )
    joined_df = balanced_join(
        rows, spark.createDataFrame(offset_table, schema), SPLIT_COLUMNS
    )
    partitioned_df = joined_df.repartitionById(max(len(splits), 1), "split_no")
    row_number = (F.col("position") + F.col("shift")).alias("place")
    return partitioned_df.select(row_number, *layout.columns).sortWithinPartitions(
        "place"
    )


def _parse_report_lines(
    lines_df: DataFrame, layout: ReportLayout, *keep_columns: str
) -> DataFrame:
    fields = split_plain(F.col("line"), "\t")
    values = [
        F.get(fields, index).cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(layout.columns.items())
    ]
    return lines_df.filter(F.size(fields) == len(layout.columns)).select(
        *keep_columns, *values
    )
