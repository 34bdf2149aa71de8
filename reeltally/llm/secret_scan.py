"""Detect credentials using regex rules for known formats and randomness tests for the rest.

Long tokens are scored with the statistical tests in the `randomness` module. Ordinary text can pass
by chance, especially when short. To estimate this false positive rate, decoys of the same length as
each token are sampled from the surrounding prose and scored too. The Benjamini-Hochberg procedure
then sets a corpus-wide threshold for each length class to control the false discovery rate.

The texts are read once. Only the findings are materialized, and only their histogram is shuffled.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reeltally.llm.corpus import repartition_if_small, select_texts
from reeltally.llm.randomness import randomness_p_value
from reeltally.sources.scratch import materialize


class Rule(NamedTuple):
    """Regex rule that reports the full match if `group` has at least `min_length` characters."""

    pattern: str
    group: int
    min_length: int


# Known formats: assignments to credential keywords, cloud access key IDs and long hex strings.
RULES = {
    "assign": Rule(
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    "access": Rule(r"AKIA[A-Z0-9]+", group=0, min_length=20),
    "hex": Rule(r"[0-9a-f]{24,}", group=0, min_length=24),
}
RANDOM_KIND = "random"

MIN_TOKEN_LENGTH = 20
_TOKEN_PATTERN = re.compile(rf"[A-Za-z0-9+/_-]{{{MIN_TOKEN_LENGTH},}}")
_DECOYS_PER_TOKEN = 3

# A token's `doubt` level is floor(-log2(p-value)). Tokens that reach this level (p of about 0.001)
# are always rejected as non-random.
_REJECTED_LEVEL = 10

# The length class is floor(2 * log2(length)). This many classes cover the longest possible text.
_LENGTH_CLASSES = 64

_TRIAL_FIELDS = [("length_class", pa.int32()), ("doubt", pa.int32())]
_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
_FINDINGS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("spans", pa.list_(pa.struct(_SPAN_FIELDS + _TRIAL_FIELDS))),
        ("trials", pa.list_(pa.struct([("decoy", pa.bool_()), *_TRIAL_FIELDS]))),
    ]
)


def find_secrets(documents: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return `doc_id` and its secret `spans` (kind, start, end) for each row, sorted by start.

    Offsets are in code points. `kind` is a key of `RULES`, or `RANDOM_KIND` for a token detected
    only by the randomness tests. Spans from different rules may overlap, and ties on start follow
    rule order. Null or empty text has no spans. Duplicate rows each get their own result. If no
    prose in the corpus is long enough to provide decoys for a length class, only the fixed p-value
    cutoff applies.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["doc_id"].to_pylist(), batch["text"], strict=True)
            findings = [
                {"doc_id": doc_id, **_scan_text(text.as_py())} for doc_id, text in rows
            ]
            yield pa.RecordBatch.from_pylist(findings, _FINDINGS_SCHEMA)

    findings = materialize(
        repartition_if_small(select_texts(documents)).mapInArrow(
            scan_partition, from_arrow_schema(_FINDINGS_SCHEMA)
        )
    )
    grouped_trials = findings.select(F.inline("trials")).groupBy(
        "decoy", "length_class", "doubt"
    )
    trial_counts = Counter(
        {row[:3]: row["count"] for row in grouped_trials.count().collect()}
    )
    thresholds = F.lit(
        [
            compute_fdr_threshold(trial_counts, n, false_discovery_rate)
            for n in range(_LENGTH_CLASSES)
        ]
    )

    def is_accepted(span: Column) -> Column:
        return (span.kind != RANDOM_KIND) | (
            span.doubt < F.get(thresholds, span.length_class)
        )

    accepted_spans = F.filter("spans", is_accepted)
    spans = F.transform(
        accepted_spans, lambda span: span.dropFields("length_class", "doubt")
    )
    return findings.select("doc_id", spans.alias("spans"))


def compute_fdr_threshold(
    trial_counts: Counter, length_class: int, false_discovery_rate: float
) -> int:
    """Return the highest exclusive `doubt` threshold that meets the FDR for a length class.

    A threshold of 0 accepts no tokens. `trial_counts` is keyed by (decoy, length class, doubt). The
    fraction of decoys below a level is the empirical p-value at that level, under the null
    hypothesis that a token is ordinary text.
    """
    levels = range(_REJECTED_LEVEL + 1)
    token_counts = [trial_counts[False, length_class, level] for level in levels]
    decoy_counts = [trial_counts[True, length_class, level] for level in levels]

    def meets_fdr(threshold: int) -> bool:
        expected_false_positives = (
            sum(token_counts)
            * sum(decoy_counts[:threshold])
            / max(sum(decoy_counts), 1)
        )
        return expected_false_positives <= false_discovery_rate * sum(
            token_counts[:threshold]
        )

    return max(filter(meets_fdr, levels))


def _scan_text(text: str) -> dict[str, list[tuple]]:
    spans = [
        (kind, *match.span(), None, None)
        for kind, rule in RULES.items()
        for match in re.finditer(rule.pattern, text)
        if len(match[rule.group]) >= rule.min_length
    ]
    tokens = list(_TOKEN_PATTERN.finditer(text))
    trials = []
    if tokens:
        rule_mask = bytearray(len(text))
        for _, start, end, *_ in spans:
            rule_mask[start:end] = b"\1" * (end - start)
        prose = re.sub(r"[^A-Za-z0-9]+", "", _TOKEN_PATTERN.sub("", text))
        for token in tokens:
            if not all(rule_mask[token.start() : token.end()]):
                trial = _score_token(token[0])
                spans.append((RANDOM_KIND, *token.span(), *trial))
                trials += [
                    (False, *trial),
                    *(
                        (True, *_score_token(decoy))
                        for decoy in _sample_decoys(prose, token)
                    ),
                ]
    return {"spans": sorted(spans, key=lambda span: span[1]), "trials": trials}


def _sample_decoys(prose: str, token: re.Match) -> list[str]:
    """Sample evenly spaced, token-length substrings of `prose`, or none if it is too short."""
    length = len(token[0])
    num_positions = len(prose) - length + 1
    shifts = [
        num_positions * n // _DECOYS_PER_TOKEN
        for n in range(min(num_positions, _DECOYS_PER_TOKEN))
    ]
    starts = [(token.start() + shift) % num_positions for shift in shifts]
    return [prose[start : start + length] for start in starts]


def _score_token(token: str) -> tuple[int, int]:
    """Return the token's length class and `doubt` level."""
    p_value = max(randomness_p_value(token), 2.0**-_REJECTED_LEVEL)
    return int(2 * math.log2(len(token))), int(-math.log2(p_value))
