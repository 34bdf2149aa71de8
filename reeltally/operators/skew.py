"""Skew-resistant joins and repartitioning using key salting.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Most
joins here have an aggregate on one side, so hot keys are detected and salted explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from reeltally.session import broadcast_limit, estimated_bytes, slice_count, task_count

SALT = "_salt"

# Hot key detection samples about this many bytes of the key columns per slice. Size estimates can
# be far too high, so the sample fraction has a lower bound.
_SAMPLED_BYTES_PER_SLICE = 16_384
_MIN_SAMPLE_FRACTION = 0.01


def balanced_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join where `facts` may have hot keys.

    A side within the session's broadcast limit is broadcast. Otherwise hot keys in `facts` are
    salted, and their lookup rows are replicated for every salt. Detecting hot keys takes one extra
    scan of the key columns of `facts`. The sort-merge join then uses `tasks` partitions, by
    default the session's shuffle partition count.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), keys, how)
    if how == "inner" and fits_broadcast(facts):
        return F.broadcast(facts).join(lookup, keys)

    def shuffle_join(
        left: DataFrame, right: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if tasks:
            left = left.repartition(tasks, *join_keys)
            right = right.repartition(tasks, *join_keys)
        return left.join(right, join_keys, how)

    hot_keys = find_hot_keys(facts, keys, slice_count(facts.sparkSession, tasks))
    if hot_keys.isEmpty():
        return shuffle_join(facts, lookup, keys)
    return shuffle_join(
        add_salt(facts, hot_keys), replicate_for_salts(lookup, hot_keys), [*keys, SALT]
    ).drop(SALT)


def repartition_evenly(
    df: DataFrame, keys: Sequence[str], judged_by: DataFrame | None = None
) -> DataFrame:
    """Repartition by key into bounded-size partitions ahead of a high-cardinality aggregation.

    Such an aggregation would otherwise hold nearly a whole input split in its hash table. Hot keys
    are salted. If `df` is expensive to compute, pass an upstream DataFrame as `judged_by` to
    estimate the size and hot keys from it instead.
    """
    source = df if judged_by is None else judged_by
    tasks = task_count(source)
    num_slices = slice_count(df.sparkSession, tasks)
    # A composite key can only be hot if its first column is, which has fewer values to count.
    hot_keys = find_hot_keys(source, keys[:1], num_slices)
    if len(keys) > 1 and not hot_keys.isEmpty():
        hot_keys = find_hot_keys(source, keys, num_slices)
    if hot_keys.isEmpty():
        return df.repartition(tasks, *keys)
    return add_salt(df, hot_keys).repartition(tasks, *keys, SALT).drop(SALT)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], num_slices: int | None = None
) -> DataFrame:
    """Return keys too large for one slice, with their salt count in a final `_slices` column.

    Sampling is safe because it only affects partitioning, never results. Key frequencies sum to 1,
    so there are fewer hot keys than `num_slices` (by default `slice_count`) at any table size.
    They are collected to the driver so that every downstream use sees the same keys.
    """
    spark, keys_df = df.sparkSession, df.select(*keys)
    num_slices = num_slices or slice_count(spark)
    target_fraction = (
        num_slices * _SAMPLED_BYTES_PER_SLICE / max(estimated_bytes(keys_df), 1)
    )
    sample = keys_df.sample(
        min(max(target_fraction, _MIN_SAMPLE_FRACTION), 1.0), seed=0
    )
    key_counts = sample.groupBy(*keys).agg(F.count("*").alias("_rows"))
    frequency = F.col("_rows") / key_counts.agg(F.sum("_rows")).scalar()
    num_salts = F.ceil(frequency * num_slices).cast("int")
    hot_keys = key_counts.select(*keys, num_salts.alias("_slices")).filter(
        F.col("_slices") > 1
    )
    return spark.createDataFrame(hot_keys.toArrow(), hot_keys.schema)


def add_salt(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Add a salt column that spreads the rows of each hot key.

    The salt hashes the row's atomic columns and partition id, which spreads even exact duplicates.
    It is deterministic and independent of row order, so a retried task assigns the same salts.
    """
    atomic_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    salt = F.pmod(F.hash(*atomic_cols, F.spark_partition_id()), F.col("_slices"))
    return _with_slice_count(df, hot_keys).select(*df.columns, salt.alias(SALT))


def replicate_for_salts(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Replicate each row once per salt value of its key."""
    salt = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    return _with_slice_count(df, hot_keys).select(*df.columns, salt.alias(SALT))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether Spark's size estimate, based on file sizes, is within the broadcast limit."""
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession)


def _with_slice_count(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Add each key's salt count as `_slices`. The join is null-safe, as null can be a hot key."""
    keys = hot_keys.columns[:-1]
    hot_keys = hot_keys.toDF(*[f"_hot_{key}" for key in keys], "_slices")
    join_condition = [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in keys]
    joined = df.join(F.broadcast(hot_keys), join_condition, "left")
    return joined.withColumn("_slices", F.coalesce("_slices", F.lit(1)))
