"""SparkSession setup and utilities. The library works with any classic (non-Connect) session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Slices are assigned to tasks at random, so use several per task to balance the load.
_SLICES_PER_TASK = 4

# About half a million ratings in Parquet, which need roughly 100 MB to sort or aggregate.
TASK_BYTES = 4 << 20

_DEFAULTS_LOCK = Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource sizing come from `spark-submit` or `settings`."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone `spark` with config overrides, so that a job never modifies its caller's session."""
    new_session = spark.newSession()
    runtime_settings = spark.conf.getAll.items() - new_session.conf.getAll.items()
    for key, value in (*runtime_settings, *settings.items()):
        new_session.conf.set(key, value)
    return new_session


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` not already set. Holds a lock, so keep the block short."""
    with _DEFAULTS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently and return their results.

    This keeps a small action from leaving cores idle. All actions finish before the first failure
    is raised.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
    return [future.result() for future in futures]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slice_count(spark: SparkSession, num_tasks: int | None = None) -> int:
    """Return the slice count n for skew handling: no key should send over 1/n of a table to one task."""
    return _SLICES_PER_TASK * (num_tasks or shuffle_partitions(spark))


def broadcast_limit(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasting is off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimated_bytes(df: DataFrame) -> int:
    """Return the size shown by `explain("cost")`: the file size for a scan, an overestimate for a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the source tables that `df` reads, ignoring those of unknown size."""
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    java_leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaves = [java_leaves.apply(i) for i in range(java_leaves.size())]
    sizes = [
        int(leaf.stats().sizeInBytes())
        for leaf in leaves
        if leaf.nodeName() == "LogicalRelation"
    ]
    return sum(size for size in sizes if size < default_size)


def task_count(df: DataFrame) -> int:
    """Return the shuffle partition count, increased if needed to cap input per task at `TASK_BYTES`."""
    return max(shuffle_partitions(df.sparkSession), -(-input_bytes(df) // TASK_BYTES))
