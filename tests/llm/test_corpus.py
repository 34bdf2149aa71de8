"""Tests for the input normalization shared by all corpus operators."""

from pyspark.sql import functions as F

from reeltally.llm.corpus import select_texts
from tests.support import tuples


def test_replaces_invalid_utf8(spark):
    # The corrupted text is synthetic test data.
    corpus = (
        spark.range(1)
        .select("id", F.lit(b"a\xffb").cast("string"))
        .toDF("doc_id", "text")
    )
    assert tuples(select_texts(corpus).select(F.hex("text"))) == [("61EFBFBD62",)]
