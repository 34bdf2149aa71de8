"""Tests for line deduplication against a brute-force reference."""

import pytest

from reeltally.llm import queries
from reeltally.llm.line_dedup import dedupe_lines, drop_repeated_lines
from reeltally.llm.sql import build_query_sql
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, with_extra_columns
from tests.llm.support import assert_matches_sql
from tests.support import assert_same_rows

LINE_DEDUP_DOCS = [
    (20, "ten chars!\nnine char\nonly here twice\nonly here twice\nten chars!"),
    (21, "\v TEN CHARS!\t\r\nnine char\n\nlast\n"),
    (22, "ten chars!"),
    (23, "\N{FERRIS WHEEL}" * 9),
    (24, "\N{FERRIS WHEEL}" * 9),
    *[
        (doc_id, "\n".join(f"numbered line {n}" for n in range(60_000)))
        for doc_id in (25, 26)
    ],
    *[(doc_id, f"a very common footer\nline {doc_id}") for doc_id in range(100, 400)],
]


@pytest.mark.parametrize("min_documents", [2, 3])
def test_edge_cases_match_brute_force(spark_at_scale, min_documents):
    deduped = dedupe_lines(
        create_documents_df(spark_at_scale, EDGE_CASE_ROWS + LINE_DEDUP_DOCS),
        min_documents,
    )
    assert_same_rows(
        deduped,
        brute_force.deduped_lines(EDGE_CASE_ROWS + LINE_DEDUP_DOCS, min_documents),
    )


def test_query_matches_reference_sql(spark, small_dir):
    result = queries.repeated_lines(spark, small_dir)
    assert_matches_sql(result, build_query_sql("repeated_lines"), small_dir)


def test_preserves_extra_columns(spark):
    rows = [(1, "a shared line"), (2, "own\nA shared line"), (3, None)]
    expected = [(1, "a shared line"), (2, "own"), (3, None)]
    assert_same_rows(
        drop_repeated_lines(create_documents_df(spark, rows)),
        with_extra_columns(expected),
    )


def test_handles_empty_corpus(spark):
    assert dedupe_lines(create_documents_df(spark, [])).isEmpty()
