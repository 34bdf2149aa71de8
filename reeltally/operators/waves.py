"""Split a stored table into batches for replay."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_into_batches(
    df: DataFrame, split_key: Column, num_batches: int
) -> list[DataFrame]:
    """Split `df` into `num_batches` ascending ranges of the non-null numeric `split_key`.

    Rows with the same key stay in one batch, and batches have roughly equal distinct key counts.
    """
    distinct_keys = df.select(split_key.alias("unit")).distinct()
    bounds = distinct_keys.approxQuantile(
        "unit", [i / num_batches for i in range(1, num_batches)], 0.01
    )
    batch_index = sum(((split_key > bound).cast("int") for bound in bounds), F.lit(0))
    return [df.filter(batch_index == i) for i in range(num_batches)]


def split_feed_into_batches(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the feed into `num_batches` batches of complete deliveries, oldest first."""
    return split_into_batches(feed, F.col("delivery_no"), num_batches)
