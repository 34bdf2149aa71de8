"""Tests for language identification on held-out documents and against a brute-force reference."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltally.llm import queries
from reeltally.llm.corpus import read_corpus_table
from reeltally.llm.language_id import identify_languages, learn_profiles
from tests.llm.brute_force import clean_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_generated_rows,
)
from tests.support import assert_same_rows, create_df, tuples


def create_examples_df(spark, rows):
    return create_df(spark, "lang STRING, text STRING", rows).withColumn(
        "doc_id", F.lit(1)
    )


def build_ngram_profile(text, size):
    padded = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngram_counts = Counter(
        w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del ngram_counts[" "]
    return sorted(
        ngram_counts, key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram)
    )[:size]


def test_predicts_language_of_held_out_documents(spark, small_dir):
    labels = dict(read_generated_rows(small_dir, "documents", "doc_id", "lang"))
    rows = queries.predicted_languages(spark, small_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.99
    )


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    corpus = read_corpus_table(spark, tiny_dir, "documents")
    relabelled = corpus.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    relabelled.write.parquet(f"{tmp_path}/documents.parquet")
    expected = tuples(queries.predicted_languages(spark, tiny_dir))
    assert_same_rows(queries.predicted_languages(spark, str(tmp_path)), expected)


def test_edge_cases_match_brute_force(spark_at_scale):
    texts = {
        "aa": generate_text(7, 500),
        "ab": generate_text(7, 500),
        "fr": "école élève 日本語 straße",
    }
    invalid_examples = [(None, "unlabelled"), ("zz", None), ("zz", "123 !")]
    profiles = learn_profiles(
        create_examples_df(spark_at_scale, [*texts.items(), *invalid_examples]), 300
    )
    assert profiles == {
        lang: build_ngram_profile(text, 300) for lang, text in texts.items()
    }

    def rank_distance(doc_profile, lang_profile):
        return sum(
            abs(lang_profile.index(g) - n) if g in lang_profile else 300
            for n, g in enumerate(doc_profile)
        )

    expected = []
    for doc_id, text in clean_rows(EDGE_CASE_ROWS):
        doc_profile = build_ngram_profile(text, 300)
        min_distance, lang = min(
            (rank_distance(doc_profile, lang_profile), lang)
            for lang, lang_profile in profiles.items()
        )
        expected.append(
            (doc_id, lang, 1 - min_distance / 300 / len(doc_profile))
            if doc_profile
            else (doc_id, "und", 0.0)
        )
    assert_same_rows(
        identify_languages(
            create_documents_df(spark_at_scale, EDGE_CASE_ROWS), profiles
        ),
        expected,
    )


def test_handles_empty_examples_and_empty_corpus(spark):
    profiles = learn_profiles(create_examples_df(spark, []))
    assert tuples(
        identify_languages(create_documents_df(spark, [(1, "text")]), profiles)
    ) == [(1, "und", 0)]
    assert identify_languages(create_documents_df(spark, []), profiles).isEmpty()


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        learn_profiles(
            create_examples_df(spark, [(lang, "text") for lang in "abc"]),
            max_languages=2,
        )
