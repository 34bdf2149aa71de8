"""Tests that the Bloom filter reduces shuffled rows without changing join results."""

import pytest
from pyspark.sql import functions as F

from reeltally.llm import bloom
from reeltally.llm.corpus import exclude_documents
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, with_extra_columns
from tests.support import assert_same_rows, create_df

KEYS = [None, *range(300), *[7] * 150]
LOOKUP_KEYS = range(0, 300, 7)


@pytest.mark.parametrize(
    "limits",
    [{}, {"_MOST_WORDS": 1}, {"_MOST_KEYS": 1}],
    ids=["roomy", "crowded", "skipped"],
)
def test_semi_and_anti_joins_are_exact(spark_at_scale, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(bloom, name, value)
    df, lookup = (
        create_df(spark_at_scale, "id BIGINT", list(zip(ids)))
        for ids in (KEYS, LOOKUP_KEYS)
    )
    matched = bloom.bloom_semi_join(df, lookup, "id")
    unmatched = bloom.bloom_anti_join(df, lookup, "id")
    assert_same_rows(matched, [(key,) for key in KEYS if key in LOOKUP_KEYS])
    assert_same_rows(unmatched, [(key,) for key in KEYS if key not in LOOKUP_KEYS])


def test_false_positive_rate_stays_low_with_millions_of_keys(spark):
    absent_keys = spark.range(-10_000, 0)
    assert (
        bloom.bloom_prefilter(absent_keys, spark.range(4_000_000), "id").count() < 600
    )


def test_exclude_documents_matches_int_and_bigint_ids(spark_at_scale):
    rows = [row for row in EDGE_CASE_ROWS if row[0] in range(8)]
    corpus = create_documents_df(spark_at_scale, rows).withColumn(
        "doc_id", F.col("doc_id").cast("int")
    )
    result = exclude_documents(
        corpus, create_df(spark_at_scale, "doc_id BIGINT", [(3,), (3,), (6,), (None,)])
    )
    assert result.dtypes == corpus.dtypes
    assert_same_rows(
        result, with_extra_columns(row for row in rows if row[0] not in (3, 6))
    )
