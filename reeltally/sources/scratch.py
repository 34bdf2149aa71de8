"""Persist intermediate results to shared storage so they survive executor loss.

The location is set by `spark.checkpoint.dir`. Only a local session may leave it unset.
"""

import re
import tempfile
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reeltally.session import run_concurrently
from reeltally.sources.filesystem import TemporaryFolder, remove_at_exit, unique_name


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, using it as the checkpoint directory if unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="reeltally_")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, empty temporary folder that lasts until the application exits."""
    return TemporaryFolder(spark, shared_folder(spark), purpose).path


def write_parquet(
    rows: DataFrame, path: str, schema: StructType | None = None
) -> DataFrame:
    """Write the rows to a new path and read them back, by default with their original schema."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(schema or rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the rows as Parquet, which supports column pruning and has a known size."""
    return write_parquet(rows, f"{scratch_folder(rows.sparkSession, 'table')}/rows")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows. Unlike a Parquet round trip, this preserves partitioning and order.

    The checkpoint's folder is removed when the application exits.
    """
    shared_folder(rows.sparkSession)
    checkpoint_df = rows.checkpoint()
    checkpoint_path = (
        checkpoint_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    remove_at_exit(rows.sparkSession, checkpoint_path)
    return checkpoint_df


class Workspace:
    """A context manager for intermediate tables, which are all removed on exit.

    A result that outlives the `with` block must be passed through `materialize` inside it.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._folder = TemporaryFolder(spark, shared_folder(spark), "work")

    def new_path(self) -> str:
        """Return an unused path whose contents are removed when the block exits."""
        return f"{self._folder.path}/{unique_name('table')}"

    def save(self, rows: DataFrame, schema: StructType | None = None) -> DataFrame:
        """Like `materialize`, but the data is removed when the block exits."""
        return write_parquet(rows, self.new_path(), schema)

    def save_all(self, *dfs: DataFrame) -> list[DataFrame]:
        """Save independent DataFrames concurrently."""
        return run_concurrently(
            dfs[0].sparkSession, *[partial(self.save, df) for df in dfs]
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()
