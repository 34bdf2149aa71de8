"""Compare two DataFrames as multisets (bags) of rows."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class VerificationError(RuntimeError):
    """Raised when a rewritten table does not contain the expected rows."""


class Fingerprint(NamedTuple):
    rows: int
    checksum: Decimal | None


def compute_fingerprint(df: DataFrame) -> Fingerprint:
    """Compute a row count and an order-independent checksum in one scan, without shuffling rows."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    return Fingerprint(
        *df.agg(F.count("*"), F.sum(row_hash.cast("decimal(38)"))).first()
    )


def bag_difference(
    left: DataFrame, right: DataFrame, sides: tuple[str, str]
) -> DataFrame:
    """Return the rows whose counts differ between `left` and `right`, using null-safe equality.

    `side` is the label from `sides` of the input with more copies, and `surplus` is how many more.
    A single aggregation covers both directions.
    """
    signed = left.withColumn("_sign", F.lit(1)).unionByName(
        right.withColumn("_sign", F.lit(-1))
    )
    count_diffs = signed.groupBy(*left.columns).agg(F.sum("_sign").alias("_balance"))
    return count_diffs.filter(F.col("_balance") != 0).select(
        F.when(F.col("_balance") > 0, sides[0]).otherwise(sides[1]).alias("side"),
        *left.columns,
        F.abs("_balance").alias("surplus"),
    )
