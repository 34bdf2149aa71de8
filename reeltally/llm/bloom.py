"""A bounded-size Bloom filter, built from DataFrame operations, to prune rows before a shuffle.

`lookup_df` is scanned several times, so it should be materialized. The join key must have the same
data type on both sides, because the hash depends on the type.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.key_filter import (
    KEYS_PER_WORD,
    MOST_WORDS,
    split_by_bloom_filter,
)
from reeltally.operators.skew import balanced_join, fits_broadcast

# The filter is a table of 64-bit words. Its size scales with the key count within these bounds.
_LEAST_WORDS, _MOST_WORDS = 1 << 17, MOST_WORDS

# Above this key count, the false positive rate is too high for the filter to be worthwhile.
_MOST_KEYS = 24 * _MOST_WORDS


def bloom_prefilter(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` may be in `lookup_df`. An exact join must remove false positives."""
    candidates_df, _ = _split_by_bloom_filter(rows, lookup_df, key)
    return candidates_df


def bloom_semi_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Run a left semi join, pruning most non-matching rows before the shuffle."""
    return bloom_prefilter(rows, lookup_df, key).join(lookup_df, key, "left_semi")


def bloom_anti_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Run a left anti join in which most non-matching rows bypass the shuffle."""
    if fits_broadcast(lookup_df):
        return balanced_join(rows, lookup_df, key, "left_anti")
    candidates_df, unmatched_df = _split_by_bloom_filter(rows, lookup_df, key)
    return unmatched_df.unionByName(
        balanced_join(candidates_df, lookup_df, key, "left_anti")
    )


def _split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against `lookup_df`."""
    key_count = lookup_df.count()
    if key_count > _MOST_KEYS:
        return rows, rows.filter(F.lit(False))
    return split_by_bloom_filter(
        rows,
        lookup_df,
        [key],
        min(max(key_count // KEYS_PER_WORD, _LEAST_WORDS), _MOST_WORDS),
    )
