"""Tests for the quality classifier against held-out labels."""

import numpy as np
import pytest

from reeltally.llm import queries
from reeltally.llm.label_model import ABSTAIN, GOOD, JUNK, fit_label_model
from reeltally.llm.quality import drop_low_quality, score_quality, train_quality_model
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_generated_rows,
    with_extra_columns,
    words,
)
from tests.support import assert_same_rows

CLEAN_DOCS = [(100 + n, generate_text(n, 40 + n)) for n in range(120)]

# Synthetic texts, deliberately corrupted.
CORRUPTED_DOCS = [
    (1_000 + 10 * n + variant, " ".join(corrupt(word) for word in words(n, 50)))
    for n in range(5)
    for variant, corrupt in enumerate(
        [str.upper, "{}###".format, "{} |".format, lambda _: "buy now"]
    )
]

# Synthetic spam: ordinary phrases and full sentences repeated many times.
REPETITIVE_DOCS = [(2_000 + n, " ".join(words(n, n) * 30)) for n in (3, 4, 5, 8)]
REPETITIVE_DOCS += [
    (2_000 + n, " ".join([generate_text(n, n)] * repeats))
    for n, repeats in [(12, 1_000), (30, 10)]
]


def test_predictions_match_ground_truth_labels(spark, small_dir):
    predictions = {
        row.doc_id: row.kept
        for row in queries.quality_scores(spark, small_dir).collect()
    }
    assert len(predictions) == len(
        read_generated_rows(small_dir, "documents", "doc_id")
    )
    labels = read_generated_rows(small_dir, "labels", "doc_id", "quality")
    assert (
        np.mean([predictions[doc_id] for doc_id, is_good in labels if is_good]) >= 0.99
    )
    assert (
        np.mean([predictions[doc_id] for doc_id, is_good in labels if not is_good])
        <= 0.05
    )


def test_scores_edge_case_rows(spark_at_scale):
    scores = score_quality(
        create_documents_df(
            spark_at_scale, EDGE_CASE_ROWS + CLEAN_DOCS + CORRUPTED_DOCS
        )
    ).collect()
    assert len(scores) == len(EDGE_CASE_ROWS + CLEAN_DOCS + CORRUPTED_DOCS) - 1
    assert {row.doc_id for row in scores if row.score == 0 and row.doc_id < 100} >= {
        -1,
        0,
        10,
    }
    assert len({row.score for row in scores if row.doc_id in (3, 2**63 - 1)}) == 1
    assert all(row.kept for row in scores if row.doc_id in (1, 2, 3, 4, 9))


def test_drops_only_low_quality_docs_with_small_training_sample(spark):
    corpus_df = create_documents_df(
        spark, CLEAN_DOCS + CORRUPTED_DOCS + [(None, generate_text(1)), (0, None)]
    )
    model = train_quality_model(corpus_df, max_training_rows=100)
    assert_same_rows(drop_low_quality(corpus_df, model), with_extra_columns(CLEAN_DOCS))


def test_drops_repetitive_docs_but_keeps_unrepeated_versions(spark):
    clean_docs = CLEAN_DOCS + [(n, generate_text(n, n)) for n in (12, 30)]
    filtered_df = drop_low_quality(
        create_documents_df(spark, clean_docs + CORRUPTED_DOCS + REPETITIVE_DOCS)
    )
    assert_same_rows(filtered_df, with_extra_columns(clean_docs))


@pytest.mark.parametrize(
    "rows", [[], CLEAN_DOCS[:1], CLEAN_DOCS, [(1, "Too short to vote on.")]]
)
def test_clean_corpus_is_unchanged(spark, rows):
    assert_same_rows(
        drop_low_quality(create_documents_df(spark, rows)), with_extra_columns(rows)
    )


def test_label_model_recovers_labeling_function_accuracies():
    rng = np.random.default_rng(0)
    accuracy_on_good, accuracy_on_junk = np.array(
        [[0.95, 0.9, 0.7, 0.85, 0.6], [0.6, 0.9, 0.8, 0.7, 0.95]]
    )
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_junk
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, JUNK),
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_junk == pytest.approx(accuracy_on_junk, abs=0.02)
