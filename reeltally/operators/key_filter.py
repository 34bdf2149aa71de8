"""Pre-filter join input with a broadcast Bloom filter, before any rows are shuffled."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_WORD, MOST_WORDS = 8, 1 << 21
_BITS_PER_KEY = 3


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], num_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `lookup` and rows whose key definitely is not.

    The filter has `num_words` 64-bit words. The keys must have the same types on both sides.
    """
    word_index, mask = _word_index_and_mask(keys, num_words)
    bloom = F.broadcast(
        lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(bloom, might_contain, "left_semi"), df.join(
        bloom, might_contain, "left_anti"
    )


def _word_index_and_mask(keys: Sequence[str], num_words: int) -> tuple[Column, Column]:
    """Return a key's word index in the filter and its bit mask within that word."""
    hashed = F.xxhash64(*keys)
    offsets = [
        F.shiftright(hashed, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in offsets
    ]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    return F.pmod(F.shiftright(hashed, 32), F.lit(num_words)), mask
