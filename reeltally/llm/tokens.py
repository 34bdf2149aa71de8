"""Tokenization from a `tokenizers` file, with a cache to avoid re-encoding repeated words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reeltally.llm.arrays import (
    to_binary_array,
    flatten_strings,
    to_list_array,
    counts_to_offsets,
)

# The cache is cleared when it exceeds this size.
_CACHE_BYTES = 48 << 20

# Number of uncached words to encode per batch.
_BATCH_SIZE = 512

# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"


class CachingEncoder:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)` several times faster.

    A byte-level tokenizer never merges across word boundaries, so texts can be split into words and
    their token ids cached. With any other tokenizer, texts are encoded without splitting.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        data, offsets = flatten_strings(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._token_bytes is not None:
            is_boundary[:-1] = _find_word_starts(data, offsets)
            for token in self._tokenizer.get_added_tokens_decoder().values():
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token.content)
                ).tolist():
                    is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = pc.dictionary_encode(to_binary_array(data, word_offsets))
        ids = self._ids_of(words.dictionary).take(words.indices)
        counts = pc.list_value_length(ids).to_numpy()
        return (
            ids.flatten().to_numpy(),
            counts_to_offsets(counts)[np.searchsorted(word_offsets, offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        cache_idx = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = np.flatnonzero(cache_idx < 0)
        is_space_prefixed = pc.match_substring_regex(
            words.take(cache_misses).cast(pa.string()), r"^ \pL+$"
        )
        can_concat = is_space_prefixed.to_numpy(zero_copy_only=False) & (
            self._token_bytes is not None
        )

        id_chunks = [self._ids]
        for mask, tokenize in (can_concat, self._together), (~can_concat, self._apart):
            rows = cache_misses[mask]
            new_words = words.take(rows)
            cache_idx[rows] = len(self._words) + np.arange(len(new_words))
            self._words = pa.concat_arrays([self._words, new_words])
            id_chunks += [
                tokenize(new_words[i : i + _BATCH_SIZE])
                for i in range(0, len(new_words), _BATCH_SIZE)
            ]
        self._ids = pa.concat_arrays(id_chunks)
        return self._ids.take(cache_idx)

    def _apart(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)

    def _together(self, words: pa.Array) -> pa.Array:
        """Encode space-prefixed words as one string, then split the token ids by byte offset."""
        data, offsets = flatten_strings(words)
        ids = self._apart(pa.array([data.tobytes()])).flatten().to_numpy()
        return to_list_array(
            ids, np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return token byte lengths indexed by id, or None if the tokenizer is not plain byte-level."""
    if tokenizer.normalizer is not None or not isinstance(
        tokenizer.pre_tokenizer, ByteLevel
    ):
        return None
    if (
        tokenizer.pre_tokenizer.add_prefix_space
        or not tokenizer.pre_tokenizer.use_regex
    ):
        return None
    vocabulary = tokenizer.get_vocab()
    if not all(symbol in vocabulary for symbol in ByteLevel.alphabet()):
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths


def _find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes a byte-level tokenizer splits before, regardless of context."""
    is_non_space = ~np.isin(np.arange(256), list(_WHITESPACE_LEAD_BYTES))[data]
    is_non_space[offsets[offsets < len(data)]] = False
    is_visible_ascii = (data > ord(" ")) & (data < 127)
    is_letter = (data | 32) - np.uint8(ord("a")) < 26

    is_word_start = np.zeros(len(data), bool)
    is_word_start[:-1] |= (data[:-1] == ord(" ")) & is_non_space[1:]
    is_word_start[1:] |= is_letter[:-1] & is_visible_ascii[1:] & ~is_letter[1:]
    is_line_end = is_visible_ascii[:-1] & (data[1:] == ord("\n"))
    is_word_start[1:] |= is_line_end
    is_word_start[2:] |= is_line_end[:-1] & is_non_space[2:]
    return is_word_start
