"""Row numbers, running totals and top-N rows, without sorting a whole table or group in a task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.session import task_count
from reeltally.sources.scratch import checkpoint, materialize


def with_row_number(df: DataFrame, *order: str | Column) -> DataFrame:
    """Sort `df` and add a global 1-based row number as `place`.

    Each range partition numbers its own rows, and only per-partition statistics are collected.
    The sort samples its range boundaries, so it is checkpointed to keep them stable.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*order).withColumns(position_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_row"), F.count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_row_id
        next_row_number += row_count
    row_number = F.col("_row") + F.get(F.lit(offsets), F.col("_range"))
    return sorted_df.select(row_number.alias("place"), *df.columns)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    amounts: Mapping[str, Column],
    save: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add a cumulative sum per key for each of `amounts`, including the current row.

    `order` must be unique within a key; null amounts count as zero. Rows are range-partitioned
    evenly at a bounded size, so a hot key spans many tasks, and each range is offset by the sum of
    the preceding ones. Boundaries are sampled, so `save` materializes the rows to keep them stable.
    """
    helper_cols = {"_range": F.spark_partition_id(), "_all": F.lit(0)}
    tasks = task_count(df)
    ranged = save(
        df.repartitionByRange(tasks, *keys, *order).withColumns(
            {**helper_cols, **amounts}
        )
    )
    keys = keys or ["_all"]

    prior = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a range's boundary keys can span several ranges, and only its first key can continue from
    # a preceding one, so both broadcast tables have at most one row per range.
    key = F.struct(*keys)
    # Deduplicate first: `min` over structs is sort-based and would otherwise sort a whole split.
    # Spark would optimize a plain `distinct` away here.
    deduped = (
        ranged.groupBy("_range", *keys)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 0")
    )
    bounds = deduped.groupBy("_range").agg(
        F.min(key).alias("_first"), F.max(key).alias("_last")
    )
    offsets = (
        ranged.join(F.broadcast(bounds), "_range")
        .filter((key == F.col("_first")) | (key == F.col("_last")))
        .groupBy(*keys, "_range")
        .agg(*[F.sum(name).alias(name) for name in amounts])
        .select(
            "_range",
            F.struct(*keys).alias("_continued"),
            F.count("*").over(prior).alias("_earlier_ranges"),
            F.struct(*[F.sum(name).over(prior).alias(name) for name in amounts]).alias(
                "_carry"
            ),
        )
        .filter(F.col("_earlier_ranges") > 0)
    )

    running_window = Window.partitionBy(*keys, "_range").orderBy(*order)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offset = F.when(F.col("_continued") == key, F.col("_carry"))
    totals = [
        (
            F.zeroifnull(offset[name]) + F.zeroifnull(F.sum(name).over(running_window))
        ).alias(name)
        for name in amounts
    ]
    partitioned = ranged.repartitionById(tasks, "_range")
    joined = partitioned.join(F.broadcast(offsets), "_range", "left")
    return joined.select(*df.columns, *totals)


def top_n_per_group(
    df: DataFrame, key: str, order: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based row number in `place`.

    Spark also pushes limits of up to 1,000 below the shuffle, so each task shuffles at most `limit`
    rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the greatest row by `order`. Nulls sort lowest.

    The remaining columns break ties. Partial aggregation reduces hot keys before the shuffle.
    """
    sort_cols = [
        name for name in dict.fromkeys([*order, *df.columns]) if name not in keys
    ]
    if not sort_cols:
        return df.distinct()
    max_rows = df.groupBy(*keys).agg(F.max(F.struct(*sort_cols)).alias("_winner"))
    return max_rows.select(*keys, "_winner.*").select(*df.columns)
