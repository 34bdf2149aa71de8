"""Tests for secret detection by regex and by statistical randomness tests. All secrets are fake."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from reeltally.llm import queries
from reeltally.llm.randomness import (
    ENCODINGS,
    chi_squared_tail,
    infer_encoding,
    randomness_p_value,
    runs_test,
    serial_correlation_test,
    uniformity_test,
)
from reeltally.llm.secret_scan import compute_fdr_threshold, find_secrets
from tests.llm.brute_force import clean_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_generated_rows,
    words,
)

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
)
SECRET_PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
]

# Synthetic test data: none of these are real credentials.
EDGE_CASE_TEXTS = [
    "\N{FERRIS WHEEL} API_KEY\" : 'not.a-real/key=' and Passwd=short",
    "token=token = notasecret, secret=token=abc, to\N{KELVIN SIGN}en=notfolded",
    f"token={'ab' * 12} {'c' * 23} AKIA{'X' * 15} secret:AKIA{'0' * 24}",
]


def test_known_secret_formats_match_reference_regexes(
    spark_at_scale, tiny_dir, tmp_path
):
    generated_texts = [
        text for (text,) in read_generated_rows(tiny_dir, "documents", "text")
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(EDGE_CASE_TEXTS + generated_texts, 100))
    create_documents_df(spark_at_scale, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = []
    for doc_id, text in clean_rows(rows):
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, group, min_length) in enumerate(
                SECRET_PATTERNS
            )
            for match in pattern.finditer(text)
            if len(match[group]) >= min_length
        )
        digest = hashlib.sha256(
            ",".join(span[2] for span in spans).encode()
        ).hexdigest()
        expected.append(
            (doc_id, *[sum(span[1] == n for span in spans) for n in range(3)], digest)
        )

    actual = queries.secret_spans(spark_at_scale, str(tmp_path)).collect()
    assert sorted(row[:5] for row in actual) == sorted(expected)
    assert "assign:0:30,hex:6:30,assign:75:110,access:82:110,hex:86:110" in {
        row.spans for row in actual
    }


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark):
    # Fake credentials.
    rows = [(1, "my Password = 'abcdef'"), (2, "my Password = 'abcde'")]
    spans = dict(find_secrets(create_documents_df(spark, rows)).collect())
    assert spans == {1: [("assign", 3, 21)], 2: []}


def test_digest_orders_assignment_spans_by_key_offset(spark, tmp_path):
    # Fake credentials: an assignment starting inside an access key ID, after a four-byte character.
    text = f"\N{FERRIS WHEEL} AKIA{'X' * 11}TOKEN={'0' * 24}"
    create_documents_df(spark, [(1, text)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spans = "access:2:22,assign:17:47,hex:23:47"
    actual = queries.secret_spans(spark, str(tmp_path)).collect()
    assert actual == [(1, 1, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)]


def test_detects_random_tokens_but_not_long_identifiers(spark):
    rng, rows, expected = random.Random(7), [], set()
    for doc_id in range(300):
        _, alphabet = ENCODINGS[rng.choice(["base62", "base64", "base32", "upper hex"])]
        secret = "".join(rng.choices(alphabet, k=rng.choice([24, 40, 64])))
        identifier = rng.choice(["", "_", "/"]).join(words(-doc_id, 9))
        rows.append((doc_id, f"{secret} {identifier} {generate_text(doc_id)}"))
        expected.add((doc_id, "random", 0, len(secret)))
    scan_results = find_secrets(create_documents_df(spark, rows)).collect()
    detected = {(row.doc_id, *span) for row in scan_results for span in row.spans}
    assert len(detected & expected) >= 0.95 * len(expected)
    assert len(detected - expected) <= 0.05 * len(detected)


def test_empty_corpus(spark):
    assert find_secrets(create_documents_df(spark, [])).isEmpty()


def test_fdr_threshold_is_stricter_for_lengths_where_prose_looks_random():
    trial_counts = Counter(
        {(False, length, score): 50 for length in (8, 12) for score in (0, 5, 10)}
    )
    trial_counts.update({(True, 8, 5): 30, (True, 8, 10): 70, (True, 12, 10): 100})
    assert (
        compute_fdr_threshold(trial_counts, 8, 0.05),
        compute_fdr_threshold(trial_counts, 12, 0.05),
    ) == (5, 10)


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_randomness_p_values_are_calibrated(encoding):
    rng, (_, alphabet) = random.Random(1), ENCODINGS[encoding]
    assert infer_encoding(alphabet) == encoding
    p_values = np.array(
        [randomness_p_value("".join(rng.choices(alphabet, k=48))) for _ in range(1_000)]
    )
    assert 0.02 < np.mean(p_values < 0.05) < 0.11


def test_each_randomness_test_detects_its_target_pattern():
    assert uniformity_test([0, 1, 2] * 20, 16) < 1e-9
    assert uniformity_test(list(range(16)) * 4, 16) == 1
    assert runs_test([n // 2 + 8 * (n % 2) for n in range(16)] * 4, 16) < 1e-9
    assert serial_correlation_test(sorted(list(range(16)) * 4), 16) < 1e-9


@pytest.mark.parametrize(
    "statistic, freedom", [(3.841, 1), (11.070, 5), (12.592, 6), (82.529, 63)]
)
def test_chi_squared_tail_matches_tabulated_critical_values(statistic, freedom):
    assert chi_squared_tail(statistic, freedom) == pytest.approx(0.05, abs=1e-4)
