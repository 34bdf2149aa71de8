"""Tests for grouping spelling variants by normalized title."""

import unicodedata
from collections import Counter, defaultdict

import pytest
from reeltally.plans import queries
from tests.support import assert_same_rows, create_duckdb_connection


@pytest.mark.parametrize("data", ["small_dir", "edge_dir"])
def test_title_variants_against_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = create_duckdb_connection(data_dir).sql
    review_counts = Counter(
        movie_id for (movie_id,) in sql("SELECT movie_id FROM ratings").fetchall()
    )
    titles_by_key = defaultdict(set)
    movie_ids_by_key = defaultdict(set)
    for movie_id, title in sql("SELECT movie_id, title FROM movies").fetchall():
        if movie_id is not None and title is not None:
            normalized_title = unicodedata.normalize("NFKD", title).lower()
            key = "".join(
                c
                for c in normalized_title
                if unicodedata.category(c).startswith(("L", "Nd"))
            )
            titles_by_key[key].add(title)
            movie_ids_by_key[key].add(movie_id)
    expected = [
        (
            key,
            sorted(titles_by_key[key]),
            len(ids),
            sum(review_counts[movie_id] for movie_id in ids),
        )
        for key, ids in movie_ids_by_key.items()
        if key and len(titles_by_key[key]) > 1
    ]
    assert expected
    assert_same_rows(queries.title_variants(spark, data_dir), expected)
