"""Circulant MinHash (Li and Li, 2021) over a text's word shingles.

Uses two permutations instead of one per signature position. The first permutes the shingles.
Position k is then their minimum value under the second permutation, circularly shifted by k.
Both are computed rather than stored, so they can cover 2**64 and 2**32 values respectively.
"""

import numpy as np

from reeltally.llm.arrays import mix64, hash_words

_WORD_WEIGHT = 0x9E3779B97F4A7C15

# Multiplication by an odd number and a right xorshift are both bijections on 32-bit integers.
_ODD_MULTIPLIERS = (0x9E3779B1, 0x85EBCA6B)

# Shingles are permuted in batches that fit in the CPU cache.
_BATCH_SIZE = 1024


def hash_shingles(text: str, shingle_size: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of the distinct shingles of `shingle_size` words.

    A text with fewer words has one shingle, and a text without words has none.
    """
    word_hashes = hash_words(text.encode())
    shingle_size = min(shingle_size, len(word_hashes))
    count = len(word_hashes) - shingle_size + 1
    shingles = word_hashes[:count]
    for shift in range(1, shingle_size):
        shingles = (
            shingles * np.uint64(_WORD_WEIGHT) + word_hashes[shift : shift + count]
        )
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def compute_signature(shingles: np.ndarray, num_hashes: int) -> np.ndarray:
    """Compute the MinHash signature of a shingle set.

    Two signatures match at each position with probability equal to their sets' Jaccard similarity.
    """
    first_multiplier, second_multiplier = map(np.uint32, _ODD_MULTIPLIERS)
    permuted = mix64(shingles).astype(np.uint32) * first_multiplier
    shifts = np.arange(1, num_hashes + 1, dtype=np.uint32)[:, None] * first_multiplier
    signature = np.full(num_hashes, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(permuted), _BATCH_SIZE):
        values = permuted[start : start + _BATCH_SIZE] - shifts
        values ^= values >> np.uint32(15)
        values *= second_multiplier
        np.minimum(signature, values.min(axis=1), out=signature)
    return signature


def compute_band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a 64-bit key per LSH band, mixing in positions so that keys differ across bands."""
    indexed_values = (
        np.arange(len(signature), dtype=np.uint64) << np.uint64(32) | signature
    )
    return mix64(indexed_values).reshape(num_bands, -1).sum(axis=1, dtype=np.uint64)
