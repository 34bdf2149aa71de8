"""Tests for benchmark decontamination against a brute-force reference."""

import random

import pytest

from reeltally.llm import queries
from reeltally.llm.bloom import bloom_prefilter
from reeltally.llm.decontamination import find_benchmark_matches, drop_contaminated
from reeltally.llm.sql import build_query_sql
from reeltally.sources.scratch import Workspace
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_extra_columns,
    words,
)
from tests.llm.support import assert_matches_sql, only_native_plans
from tests.support import assert_same_rows, create_df

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


@pytest.mark.parametrize("least", [0.3, 0.8])
def test_finds_all_matches_across_text_lengths(spark_at_scale, monkeypatch, least):
    rng = random.Random(5)
    items = [
        (size, " ".join(words(f"item {size}", size)))
        for size in (*range(3, 40), 90, 400)
    ]
    rows = [
        (
            100 + n,
            " ".join(
                words(-n, rng.choice([0, 300])) + tokens[: int(len(tokens) * fraction)]
            ),
        )
        for n, (tokens, fraction) in enumerate(
            (text.split(), fraction)
            for _, text in items
            for fraction in (0.4, 0.8, 0.85, 0.9, 1)
        )
    ]
    long_doc_suffix = " ".join(words(4, 30_000)[-20:]).upper()
    items += [
        (None, generate_text(1)),
        (500, None),
        (501, ""),
        (502, long_doc_suffix),
        *[(503, generate_text(3))] * 2,
    ]

    corpus = create_documents_df(spark_at_scale, rows + EDGE_CASE_ROWS)
    benchmark = create_df(spark_at_scale, BENCHMARK_SCHEMA, items)
    with only_native_plans(monkeypatch):
        matches = find_benchmark_matches(corpus, benchmark, min_containment=least)
    expected = brute_force.find_contained_items(rows + EDGE_CASE_ROWS, items, 5, least)
    assert (9, 502, 1.0) in expected
    assert_same_rows(matches, expected)


def test_prompt_shared_by_all_items_adds_no_candidate_pairs(spark, monkeypatch):
    prompt = generate_text("prompt", 10)
    items = [(n, f"{prompt} {generate_text(f'item {n}', 30)}") for n in range(200)]
    rows = [(n, f"{generate_text(n)} {prompt}") for n in range(200)] + [
        (500, items[7][1])
    ]
    pair_counts, original_save = [], Workspace.save

    def save_and_count_pairs(workspace, df):
        saved = original_save(workspace, df)
        if {"doc_id", "item_id"} <= set(saved.columns):
            pair_counts.append(saved.count())
        return saved

    monkeypatch.setattr(Workspace, "save", save_and_count_pairs)
    matches = find_benchmark_matches(
        create_documents_df(spark, rows), create_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert_same_rows(matches, [(500, 7, 1.0)])
    assert pair_counts == [1]


def test_query_matches_reference_sql(spark, tiny_dir):
    leaks = queries.benchmark_leaks(spark, tiny_dir)
    assert not leaks.isEmpty()
    assert_matches_sql(leaks, build_query_sql("benchmark_leaks"), tiny_dir)


@pytest.mark.parametrize(
    "has_rows, has_items", [(True, True), (True, False), (False, True)]
)
def test_drops_only_contaminated_documents(spark, has_rows, has_items):
    clean = [(1, generate_text(1)), (2, None)] * has_rows
    contaminated = [(3, generate_text(2))] * has_rows
    benchmark = create_df(
        spark, BENCHMARK_SCHEMA, [(1, generate_text(2, 20))] * has_items
    )
    result = drop_contaminated(
        create_documents_df(spark, clean + contaminated), benchmark
    )
    assert_same_rows(
        result, with_extra_columns(clean if has_items else clean + contaminated)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates = bloom_prefilter(spark.range(200_000), spark.range(0, 200_000, 4), "id")
    assert (
        candidates.filter("id % 4 = 0").count() == 50_000
        and candidates.count() < 51_000
    )
