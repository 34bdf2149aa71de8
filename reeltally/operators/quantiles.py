"""Exact order statistics per key. Spark's `percentile` would hold a key's values in one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.ordering import with_running_totals
from reeltally.operators.skew import balanced_join
from reeltally.sources.scratch import materialize


def cumulative_value_counts(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return the count and cumulative count of each distinct non-null value per key.

    `copies` is the value's count, and `last_position` is the 1-based position of its last
    occurrence in sorted order. `value_count` and `value_mean` cover all values of the key.
    """
    counts = (
        df.filter(F.isnotnull(value))
        .groupBy(key, value)
        .agg(F.count("*").alias("copies"))
    )
    counts = materialize(counts)
    mean = F.sum(F.col("copies").cast("double") * F.col(value)) / F.sum("copies")
    stats = counts.groupBy(key).agg(
        F.sum("copies").alias("value_count"), mean.alias("value_mean")
    )
    with_stats = balanced_join(counts, stats, key)
    return with_running_totals(
        with_stats, [key], [value], {"last_position": F.col("copies")}
    )


def value_at(value: str, position: Column) -> Column:
    """Return an aggregate over `cumulative_value_counts` for the value at a 1-based `position`."""
    return F.min(F.when(F.col("last_position") >= position, F.col(value)))
