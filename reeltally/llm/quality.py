"""Score document quality with a weakly supervised classifier.

1. Overlapping heuristic labellers vote on every document, and Spark counts the vote patterns.
2. Expectation-maximisation estimates the labellers' accuracies from those counts (`label_model`).
3. A logistic regression is fitted to a bounded sample, using hashed features and the posteriors as
   soft labels.

Scoring is a single pass with no shuffle, and also covers texts on which the labellers abstain.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.arrays import flatten_lists
from reeltally.llm.corpus import (
    drop_null_doc_ids,
    repartition_if_small,
    select_texts,
    sanitize_text,
)
from reeltally.llm.label_model import ABSTAIN, LabelModel, fit_label_model, sigmoid
from reeltally.llm.text_signals import LABELLERS, MIN_WORDS, TextSignals

MAX_TRAINING_ROWS = 8192
DIMENSIONS = 512

_L2_PENALTY = 0.05

# Prior log-odds that the bias is regularized toward. Without evidence, a text is likely prose.
_PRIOR_BIAS = 1.0


@dataclass(frozen=True)
class QualityModel:
    """Logistic quality classifier. `typical` is the mean feature contribution to the log-odds."""

    labellers: LabelModel
    weights: np.ndarray
    bias: float
    typical: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is prose, or 0 if it is null or has no words.

        For texts shorter than `MIN_WORDS`, the missing fraction is imputed with the training mean.
        """
        weights = self.weights
        bias = self.bias
        mean_contribution = self.typical

        def score_text(value: str | None) -> float:
            signals = TextSignals(value or "")
            missing_fraction = max(1 - len(signals.words) / MIN_WORDS, 0)
            log_odds = (
                signals.features(len(weights)) @ weights
                + missing_fraction * mean_contribution
                + bias
            )
            return float(sigmoid(log_odds)) if len(signals.words) else 0.0

        @F.arrow_udf("double")
        def quality_score(values: pa.Array) -> pa.Array:
            return pa.array(
                [score_text(value.as_py()) for value in values], pa.float64()
            )

        return quality_score(text)


def train_quality_model(
    documents: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Fit the label model on all documents and the classifier on a sample.

    Up to `max_training_rows` rows are sampled by a hash of `doc_id`. Their feature vectors are
    collected to the driver, along with the counts of at most 3 ** len(LABELLERS) vote patterns.
    """
    corpus = select_texts(documents)
    vote_counts = sorted(
        _extract_votes_and_features(repartition_if_small(corpus))
        .groupBy("votes")
        .count()
        .collect()
    )
    patterns = np.array([votes for votes, _ in vote_counts]).reshape(-1, len(LABELLERS))
    counts = np.array([count for _, count in vote_counts], np.float64)
    label_model = fit_label_model(patterns, counts)

    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    sampled_df = _extract_votes_and_features(
        corpus.filter(sample_key <= max_training_rows / max(counts.sum(), 1)),
        dimensions,
    )
    sample = (
        sampled_df.orderBy(sample_key, "features").limit(max_training_rows).toArrow()
    )
    votes = flatten_lists(sample["votes"]).reshape(-1, len(LABELLERS))
    features = flatten_lists(sample["features"]).reshape(-1, dimensions)
    has_vote = (votes != ABSTAIN).any(axis=1)
    weights, bias = _fit_logistic(
        features[has_vote], label_model.posterior(votes[has_vote])
    )
    mean_contribution = (
        features[has_vote].sum(axis=0) @ weights / max(has_vote.sum(), 1)
    )
    return QualityModel(label_model, weights, bias, float(mean_contribution))


def score_quality(
    documents: DataFrame, model: QualityModel | None = None, min_score: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `score` and a `kept` flag (`score >= min_score`) for each row.

    If no model is given, one is trained on `documents`. Text that is null or has no words scores 0.
    Each row is scored on its text alone, so identical texts get identical scores.
    """
    model = model or train_quality_model(documents)
    scored_df = repartition_if_small(select_texts(documents)).select(
        "doc_id", model.score(F.col("text")).alias("score")
    )
    return scored_df.withColumn("kept", F.col("score") >= min_score)


def drop_low_quality(
    documents: DataFrame, model: QualityModel | None = None, min_score: float = 0.5
) -> DataFrame:
    """Return the documents that score at least `min_score` (see `score_quality`)."""
    model = model or train_quality_model(documents)
    return drop_null_doc_ids(documents).filter(
        model.score(sanitize_text()) >= min_score
    )


def _extract_votes_and_features(corpus: DataFrame, dimensions: int = 0) -> DataFrame:
    """Return `doc_id`, `votes` and `features` per row. `features` is null if `dimensions` is 0."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes, features = [], []
            for text in batch["text"]:
                signals = TextSignals(text.as_py())
                votes.append(signals.votes())
                features.append(signals.features(dimensions) if dimensions else None)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "votes": pa.array(votes, pa.list_(pa.int8())),
                    "features": pa.array(features, pa.list_(pa.float32())),
                }
            )

    return corpus.mapInArrow(
        extract_partition, "doc_id long, votes array<byte>, features array<float>"
    )


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit ridge logistic regression to soft labels by damped Newton steps; return (weights, bias)."""
    active_columns = np.flatnonzero(features.any(axis=0))
    design_matrix = np.column_stack(
        [features[:, active_columns], np.ones(len(features))]
    )
    prior = np.append(np.zeros(len(active_columns)), _PRIOR_BIAS)

    def loss(weights: np.ndarray) -> float:
        log_odds = design_matrix @ weights
        penalty = _L2_PENALTY / 2 * np.square(weights - prior).sum()
        return np.logaddexp(0, log_odds).sum() - targets @ log_odds + penalty

    weights, improvement = prior, np.inf
    while improvement > 1e-8:
        probs = sigmoid(design_matrix @ weights)
        gradient = (probs - targets) @ design_matrix + _L2_PENALTY * (weights - prior)
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + _L2_PENALTY * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while (improvement := loss(weights) - loss(weights - step)) < 0:
            step /= 2
        weights = weights - step

    full_weights = np.zeros(features.shape[1])
    full_weights[active_columns] = weights[:-1]
    return full_weights, float(weights[-1])
