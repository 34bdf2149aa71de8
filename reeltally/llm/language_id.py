"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile ranks a text's most frequent character n-grams. Each document is assigned the language
whose profile has the smallest out-of-place distance from its own.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.corpus import (
    drop_null_doc_ids,
    repartition_if_small,
    select_texts,
    sanitize_text,
)
from reeltally.operators.ordering import top_n_per_group

UNDETERMINED = "und"
PROFILE_SIZE = 1000
MAX_LANGUAGES = 1000

# N-grams of up to three code points are packed into one integer, using 21 bits per code point.
_BITS_PER_CHAR = 21
_SPACE_CODE_POINT = ord(" ")

_BATCH_CHARS = 1 << 20


def learn_profiles(
    documents: DataFrame,
    profile_size: int = PROFILE_SIZE,
    max_languages: int = MAX_LANGUAGES,
) -> dict[str, list[str]]:
    """Return the most frequent 1- to 3-character n-grams across all `text` for each `lang`.

    Ties are broken by length, then code point. Rows with a null language or no letters are ignored.
    Exceeding `max_languages` raises `ValueError`, which bounds the data collected to the driver.
    """

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in _concat_by_language(batch):
                ngrams, counts = _count_ngrams(text)
                langs = pa.repeat(pa.scalar(lang, pa.string()), len(ngrams))
                yield pa.record_batch({"lang": langs, "gram": ngrams, "count": counts})

    labeled_df = drop_null_doc_ids(documents).filter(F.isnotnull("lang"))
    examples_df = labeled_df.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    partial_counts_df = repartition_if_small(examples_df).mapInArrow(
        count_partition_ngrams, "lang string, gram long, count long"
    )
    totals_df = partial_counts_df.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    ranked_df = top_n_per_group(
        totals_df, "lang", [F.desc("count"), "gram"], profile_size
    )
    sorted_ngrams = F.sort_array(F.collect_list(F.struct("place", "gram")))["gram"]
    profiles = (
        ranked_df.groupBy("lang")
        .agg(sorted_ngrams)
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(profiles) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages")
    return {
        lang: [_unpack_ngram(ngram) for ngram in ngrams] for lang, ngrams in profiles
    }


def identify_languages(
    documents: DataFrame,
    profiles: Mapping[str, Sequence[str]],
    doc_profile_size: int = 300,
) -> DataFrame:
    """Predict each row's language from its text, returning `doc_id`, `lang_pred` and `score`.

    Compares the `doc_profile_size` most frequent n-grams of the full text. The score ranges from 1
    (identical ranks in the language profile) to 0 (no shared n-grams). Ties are broken by language
    name. If the text is null or has no letters, or there are no profiles, the prediction is
    `UNDETERMINED` with a score of 0.
    """

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rank_table = _RankTable(profiles, doc_profile_size)
        for batch in batches:
            predictions = [rank_table.nearest(text.as_py()) for text in batch["text"]]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pa.array(
                        [lang for lang, _ in predictions], pa.string()
                    ),
                    "score": pa.array(
                        [score for _, score in predictions], pa.float64()
                    ),
                }
            )

    schema = "doc_id long, lang_pred string, score double"
    return repartition_if_small(select_texts(documents)).mapInArrow(
        predict_partition, schema
    )


class _RankTable:
    """Lookup table of n-gram ranks by language. The last row is a sentinel for unknown n-grams."""

    def __init__(
        self, profiles: Mapping[str, Sequence[str]], doc_profile_size: int
    ) -> None:
        self._langs = sorted(profiles)
        self._document_grams = doc_profile_size
        self._penalty = max([doc_profile_size, *map(len, profiles.values())])
        packed_profiles = [
            [_pack_ngram(ngram) for ngram in profiles[lang]] for lang in self._langs
        ]
        vocabulary = sorted({ngram for ngrams in packed_profiles for ngram in ngrams})
        self._grams = np.array([*vocabulary, np.iinfo(np.int64).max])
        self._ranks = np.full(
            (len(self._grams), len(packed_profiles)), 2 * self._penalty, np.int32
        )
        for column, ngrams in enumerate(packed_profiles):
            self._ranks[np.searchsorted(self._grams, ngrams), column] = np.arange(
                len(ngrams)
            )

    def nearest(self, text: str) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(text)
        if not len(ngrams) or not self._langs:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self._document_grams]]
        rows = np.searchsorted(self._grams, profile)
        rows[self._grams[rows] != profile] = -1
        out_of_place = np.abs(self._ranks[rows] - np.arange(len(profile))[:, None])
        distances = np.minimum(out_of_place, self._penalty).sum(axis=0)
        best = distances.argmin()
        return self._langs[best], float(
            1 - distances[best] / (self._penalty * len(profile))
        )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct packed n-grams of lowercased, space-padded words, and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    code_points = np.where(is_letter, code_points, _SPACE_CODE_POINT).astype(np.int64)
    bigrams = code_points[:-1] << _BITS_PER_CHAR | code_points[1:]
    trigrams = bigrams[:-1] << _BITS_PER_CHAR | code_points[2:]
    ngrams = [
        code_points[is_letter],
        bigrams[is_letter[:-1] | is_letter[1:]],
        trigrams[is_letter[1:-1]],
    ]
    return np.unique(np.concatenate(ngrams), return_counts=True)


def _concat_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, str]]:
    """Concatenate a batch's texts into per-language chunks so n-grams can be counted in bulk."""
    buffers = defaultdict(list)
    sizes = defaultdict(int)
    for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
        buffers[lang].append(text.as_py())
        sizes[lang] += len(buffers[lang][-1])
        if sizes[lang] >= _BATCH_CHARS:
            del sizes[lang]
            yield lang, " ".join(buffers.pop(lang))
    for lang, parts in buffers.items():
        yield lang, " ".join(parts)


def _pack_ngram(ngram: str) -> int:
    return sum(
        ord(char) << _BITS_PER_CHAR * index
        for index, char in enumerate(reversed(ngram))
    )


def _unpack_ngram(packed: int) -> str:
    return (
        _unpack_ngram(packed >> _BITS_PER_CHAR) + chr(packed % (1 << _BITS_PER_CHAR))
        if packed
        else ""
    )
