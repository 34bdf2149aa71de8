"""Inputs to the text quality classifier: labeling function votes and hashed features.

Both use only word shape and repetition, not meaning, so they work the same way for any language
with whitespace-delimited words.
"""

import string

import numpy as np

from reeltally.llm.arrays import mix64, hash_words
from reeltally.llm.label_model import ABSTAIN, GOOD, JUNK

# Inclusive (max good, min junk) ratio thresholds per labeling function, which abstains in between.
LABELLERS = {
    "symbol_characters": (0.02, 0.06),
    "words_ending_in_symbol": (0.05, 0.2),
    "irregular_words": (0.1, 0.25),
    "capital_letters": (0.15, 0.4),
    "shouted_words": (0.1, 0.3),
    "words_echoing_a_neighbor": (0.1, 0.25),
    "commonest_word": (0.15, 0.3),
    "repeated_word_pairs": (0.3, 0.6),
    "repeated_word_triples": (0.15, 0.4),
}

# Ratios are unreliable below this word count, so all labeling functions abstain.
MIN_WORDS = 12

_SPACE, _LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL = range(6)
_CHARS_BY_CLASS = {
    _SPACE: string.whitespace,
    _LETTER: string.ascii_lowercase,
    _CAPITAL: string.ascii_uppercase,
    _DIGIT: string.digits,
    _PUNCTUATION: ".,;:?'\"()-",
}


def _build_byte_classes() -> bytes:
    """Build a byte-to-class translation table, treating non-ASCII bytes as lowercase letters."""
    classes = {
        ord(char): char_class
        for char_class, chars in _CHARS_BY_CLASS.items()
        for char in chars
    }
    return bytes(
        classes.get(byte, _SYMBOL if byte < 128 else _LETTER) for byte in range(256)
    )


_BYTE_CLASSES = _build_byte_classes()


class TextSignals:
    """Word shape and repetition signals for a single text.

    A word counts as a repeat if it matches either of the two preceding words, or ends a trigram
    already seen twice anywhere in the text. A second occurrence is normal in prose.
    """

    def __init__(self, text: str) -> None:
        encoded = text.encode()
        self.words = hash_words(encoded)
        self._classes = (b" %b " % encoded).translate(_BYTE_CLASSES)
        classes = np.frombuffer(self._classes, np.uint8)
        in_word = classes != _SPACE
        space_idx, last_idx = (
            np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        )
        self._first, self._second, self._last = classes[
            [space_idx + 1, space_idx + 2, last_idx]
        ]
        self._echoes = np.zeros(len(self.words), bool)
        for lag in (1, 2):
            self._echoes[lag:] |= self.words[lag:] == self.words[:-lag]

        bigrams = self.words[:-1] * np.uint64(31) + self.words[1:]
        trigrams = bigrams[:-1] * np.uint64(31) + self.words[2:]
        self._repeats = self._echoes.copy()
        self._repeats[2:] |= _seen_twice_before(trigrams)
        self._commonest = np.unique(self.words, return_counts=True)[1].max(initial=0)
        self._repeated_pairs = _count_duplicates(bigrams)
        self._repeated_triples = _count_duplicates(trigrams)

    def votes(self) -> list[int]:
        """Return one vote per labeling function in `LABELLERS`."""
        if len(self.words) < MIN_WORDS:
            return [ABSTAIN] * len(LABELLERS)
        ratios = self._shares()
        return [
            (
                GOOD
                if ratios[name] <= max_good
                else JUNK if ratios[name] >= min_junk else ABSTAIN
            )
            for name, (max_good, min_junk) in LABELLERS.items()
        ]

    def features(self, num_features: int) -> np.ndarray:
        """Return a hashed feature vector of word shape, character class and repetition ratios."""
        shapes = ((self._first * 6 + self._second) * 6 + self._last).astype(np.int64)
        feature_groups = [
            2 * shapes + self._repeats,
            self._first,
            self._second,
            self._last,
            self._repeats,
        ]
        feature_ids = np.concatenate(
            [group + np.int64(512 * i) for i, group in enumerate(feature_groups)]
        )
        repeat_counts = [self._commonest, self._repeated_pairs, self._repeated_triples]
        counts = np.append(
            np.bincount(feature_ids, minlength=512 * len(feature_groups)), repeat_counts
        )
        nonzero_ids = np.flatnonzero(counts)
        buckets = mix64(nonzero_ids.astype(np.uint64)) % np.uint64(num_features)
        ratios = counts[nonzero_ids] / max(len(self.words), MIN_WORDS)
        return np.bincount(buckets.astype(np.int64), ratios, num_features)

    def _shares(self) -> dict[str, float]:
        count = self._classes.count
        num_words = len(self.words)
        has_edge_symbol = (self._first == _SYMBOL) | (self._last == _SYMBOL)
        has_caps_prefix = (self._first == _CAPITAL) & (self._second == _CAPITAL)
        return {
            "symbol_characters": count(_SYMBOL) / (len(self._classes) - count(_SPACE)),
            "words_ending_in_symbol": np.count_nonzero(self._last == _SYMBOL)
            / num_words,
            "irregular_words": np.count_nonzero(
                has_edge_symbol | has_caps_prefix | self._repeats
            )
            / num_words,
            "capital_letters": count(_CAPITAL)
            / max(count(_CAPITAL) + count(_LETTER), 1),
            "shouted_words": np.count_nonzero(has_caps_prefix) / num_words,
            "words_echoing_a_neighbor": np.count_nonzero(self._echoes) / num_words,
            "commonest_word": self._commonest / num_words,
            "repeated_word_pairs": self._repeated_pairs / (num_words - 1),
            "repeated_word_triples": self._repeated_triples / (num_words - 2),
        }


def _count_duplicates(hashes: np.ndarray) -> int:
    sorted_hashes = np.sort(hashes)
    return np.count_nonzero(sorted_hashes[1:] == sorted_hashes[:-1])


def _seen_twice_before(hashes: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes, kind="stable")
    seen = np.zeros(len(hashes), bool)
    seen[order[2:]] = hashes[order[2:]] == hashes[order[:-2]]
    return seen
