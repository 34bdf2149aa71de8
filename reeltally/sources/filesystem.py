"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they accept any path that Spark can read. The library only
deletes folders created by the running application.
"""

import uuid
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_OWN_FOLDERS: set[str] = set()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def matches_any(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = _resolve(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def fail_if_exists(spark: SparkSession, *paths: str) -> None:
    """Fail fast with `FileExistsError` if any output path already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"Output path already exists: {path}")


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, False).close()


def starts_with(spark: SparkSession, path: str, prefix: bytes) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as input_stream:
        return all(input_stream.read() == byte for byte in prefix)


def concatenate(
    spark: SparkSession, parts: Sequence[str], path: str, prefix: bytes = b""
) -> None:
    """Stream `prefix` and `parts` to a temp file, then rename it so readers never see partial output."""
    folder, _, name = path.rpartition("/")
    fs, temp_path = _resolve(spark, f"{folder}/_{name}")
    io_utils = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils")
    with closing(fs.create(temp_path, False)) as output_stream:
        output_stream.write(prefix)
        for part in parts:
            part_fs, part_path = _resolve(spark, part)
            with closing(part_fs.open(part_path)) as input_stream:
                io_utils.copyBytes(input_stream, output_stream, 1 << 20)
    if not fs.rename(temp_path, _resolve(spark, path)[1]):
        raise OSError(f"Could not publish {path}")


def register_owned_folder(spark: SparkSession, path: str) -> None:
    """Register a folder that this application is about to create, so it can be deleted later."""
    fail_if_exists(spark, path)
    _OWN_FOLDERS.add(path)


def remove_owned_folders(spark: SparkSession, parent: str, keep: str) -> None:
    """Delete the folders this application registered under `parent`, except those under `keep`."""
    for path in sorted(_OWN_FOLDERS):
        if path.startswith(f"{parent}/") and not path.startswith(f"{keep}/"):
            fs, hadoop_path = _resolve(spark, path)
            fs.delete(hadoop_path, True)
            _OWN_FOLDERS.discard(path)


def remove_at_exit(spark: SparkSession, own_folder: str) -> None:
    """Mark a folder that this application just created for deletion on exit."""
    fs, hadoop_path = _resolve(spark, own_folder)
    fs.deleteOnExit(hadoop_path)


class TemporaryFolder:
    """A new, randomly named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent.rstrip('/')}/{unique_name(prefix)}"
        self._filesystem, self._location = _resolve(spark, self.path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def remove(self) -> None:
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex}"


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
