"""Read and write text files as rows that track their source file and position in it.

A file is either a regular file or one stored in pieces as `file_name=<name>/piece=<n>/`. The
partitioned layout lets many tasks write one large file in parallel.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.session import shuffle_partitions, clone_session, task_count
from reeltally.sources.filesystem import matches_any

# These columns identify an input split, which one task reads sequentially. `position` increments
# by one per line within a split, so sorting by `FILE_ORDER` restores the original line order.
SPLIT_COLUMNS = ("file_name", "piece", "split_start")
FILE_ORDER = (*SPLIT_COLUMNS, "position")

# Spark reports file names URI-encoded.
_DECODED_FILE_NAME_SQL = """
    if(contains(_metadata.file_name, '%'),
       url_decode(replace(_metadata.file_name, '+', '%2B')),
       _metadata.file_name)
"""
_SOURCE_FILE_PATH_SQL = (
    "regexp_replace(_metadata.file_path, '/piece=[0-9]+/[^/]+$', '')"
)

LINES_PER_PIECE = 500_000

# Gzip files are not splittable, but each holds only one task's output.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Files are coalesced by count, so the size threshold keeps a task's input within 128 MB.
_SMALL_FILE_BYTES = 4 << 20
_SMALL_FILES_PER_TASK = 32

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_lines(spark: SparkSession, path: str, with_path: bool = False) -> DataFrame:
    """Read a file, folder or glob pattern into a `line` column plus `SPLIT_COLUMNS`.

    Files in different folders can share a name. `with_path` adds `file_path` to tell them apart.
    """
    if matches_any(spark, f"{path}/file_name=*"):
        text_df = spark.read.schema(
            "value STRING, file_name STRING, piece BIGINT"
        ).text(path)
        name_sql = "coalesce(file_name, '')"
        piece_sql = "piece"
        path_sql = _SOURCE_FILE_PATH_SQL
    else:
        text_df = spark.read.text(path)
        name_sql = _DECODED_FILE_NAME_SQL
        piece_sql = "0"
        path_sql = "_metadata.file_path"
    return text_df.selectExpr(
        f"{name_sql} AS file_name",
        f"{piece_sql} AS piece",
        "_metadata.file_block_start AS split_start",
        "value AS line",
        *([f"{path_sql} AS file_path"] if with_path else []),
    )


def read_lines_skipping_first(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_lines`, but always drop the first line of each file, without a shuffle.

    Spark packs small files into one partition unless the file open cost equals a whole split. The
    result belongs to a cloned session with that setting, where a file can only start at the first
    row of a partition. After that row is dropped, small files are coalesced into fewer tasks.
    """
    one_split_per_task = {
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        ),
        "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    }
    lines_df = read_lines(clone_session(spark, one_split_per_task), path)

    def drop_header(file_filter: Column) -> DataFrame:
        flagged_df = lines_df.filter(file_filter).withColumn(
            "opens_task", is_first_in_partition()
        )
        return flagged_df.filter("piece > 0 OR split_start > 0 OR NOT opens_task").drop(
            "opens_task"
        )

    is_small = F.col("_metadata.file_size") < _SMALL_FILE_BYTES
    num_partitions = max(
        -(-len(lines_df.inputFiles()) // _SMALL_FILES_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    return drop_header(~is_small).unionByName(
        drop_header(is_small).coalesce(num_partitions)
    )


def is_first_in_partition() -> Column:
    """Flag the first row of each partition, where generated IDs start at a multiple of 2^33."""
    return F.monotonically_increasing_id() % (1 << 33) == 0


def with_position(lines_df: DataFrame) -> DataFrame:
    """Add a `position` column to the output of `read_lines`. Call this before any shuffle."""
    return lines_df.withColumn("position", F.monotonically_increasing_id())


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns through a single-row generator so they are evaluated only once.

    Predicate pushdown copies a projection's expressions into the filter, which would parse each
    line several times. The optimizer cannot do this with a generator.
    """
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", F.inline_outer(F.array(values)))


def restore_files(
    archive_df: DataFrame,
    folder: str,
    lines_per_piece: int = LINES_PER_PIECE,
    gzipped: bool = False,
) -> str:
    """Append a (`file_name`, `line_no`, `line`) table to `folder` as files, and return `folder`.

    Files are split into pieces to keep tasks balanced when file sizes are skewed. A large archive
    uses more partitions than the session's shuffle setting so that the sort does not spill.
    """
    line_index = F.col("line_no") - 1
    line = escape_leading_bom(
        F.col("line"), opens_file=line_index % lines_per_piece == 0
    )
    pieces_df = archive_df.withColumn("piece", F.floor(line_index / lines_per_piece))
    num_partitions = task_count(archive_df)
    if num_partitions > shuffle_partitions(archive_df.sparkSession):
        pieces_df = pieces_df.repartition(num_partitions, "file_name", "piece")
    else:
        # AQE coalesces small partitions only if no explicit partition count is given.
        pieces_df = pieces_df.repartition("file_name", "piece")
    (
        pieces_df.sortWithinPartitions("file_name", "piece", "line_no")
        .select("file_name", "piece", line.alias("line"))
        .write.mode("append")
        .options(maxRecordsPerFile=0, **(GZIP_OPTIONS if gzipped else {}))
        .partitionBy("file_name", "piece")
        .text(folder)
    )
    return folder


def escape_leading_bom(line: Column, opens_file: Column) -> Column:
    """Double a byte order mark at the start of a file, because readers strip the first one."""
    needs_escape = opens_file & line.startswith(_BYTE_ORDER_MARK)
    return F.when(needs_escape, F.concat(F.lit(_BYTE_ORDER_MARK), line)).otherwise(line)
