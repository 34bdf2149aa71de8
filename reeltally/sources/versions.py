"""Versioned Parquet tables with atomic commits.

Each version is written to a new numbered folder and becomes visible only when an empty commit
marker is added after the data. An interrupted job therefore leaves the previous version readable
and is safe to rerun. Nothing is renamed or overwritten. Concurrent writers to the same folder are
not supported.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltally.sources import filesystem
from reeltally.sources.scratch import write_parquet

_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class Version:
    """A single atomic change, which may write several tables."""

    number: int
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table in this version and return a DataFrame that reads it back."""
        return write_parquet(df, self.path(table))


class VersionedFolder:
    """Versions numbered consecutively from 0, with each write attempt in `<number>/<attempt>/`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def version(self, number: int) -> Version | None:
        """Return the version with this number, or None if it has not been committed."""
        for attempt in filesystem.child_names(self.spark, self._attempts(number)):
            version = Version(number, f"{self._attempts(number)}/{attempt}")
            if filesystem.exists(self.spark, version.path(_COMMIT_MARKER)):
                return version
        return None

    def newest(self) -> Version | None:
        """Find the latest committed version in O(log n) probes, without listing all versions."""
        latest, step = self.version(0), 1
        while latest and step:
            candidate = self.version(latest.number + step)
            latest, step = (candidate, 2 * step) if candidate else (latest, step // 2)
        return latest

    def newest_first(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        version = self.newest()
        while version:
            yield version
            version = self.version(version.number - 1)

    @contextmanager
    def commit(self, number: int | None = None) -> Iterator[Version]:
        """Open the next version and commit it if the block exits without error.

        If `number` is given, it must match the next version number.
        """
        latest = self.newest()
        next_number = latest.number + 1 if latest else 0
        if number not in (None, next_number):
            raise RuntimeError(
                f"The next version in {self.path} is {next_number}, not {number}"
            )
        attempt = filesystem.unique_name("attempt")
        version = Version(next_number, f"{self._attempts(next_number)}/{attempt}")
        yield version
        filesystem.create_marker(self.spark, version.path(_COMMIT_MARKER))

    def current(self, table: str, schema: str) -> DataFrame:
        """Read a snapshot table, which every version replaces. Empty before the first commit."""
        latest = self.newest()
        return self.read([latest.path(table)] if latest else [], schema)

    def accumulated(self, table: str, schema: str) -> DataFrame:
        """Read an append-only table across all committed versions."""
        return self.read(
            [version.path(table) for version in self.newest_first()], schema
        )

    def read(self, paths: Sequence[str], schema: str) -> DataFrame:
        if paths:
            return self.spark.read.schema(schema).parquet(*paths)
        fields = StructType.fromDDL(schema)
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in fields
        ]
        return self.spark.range(0).select(*null_columns).limit(0)

    def _attempts(self, number: int) -> str:
        return f"{self.path}/{number:010d}"
