"""Tests for catalog version history (SCD Type 2) and point-in-time title lookups for feed rows."""

import pytest

from reeltally.plans.catalog_history import catalog_versions, feed_titles_as_received
from reeltally.sources.tables import MOVIE_UPDATES_SCHEMA, MOVIES_SCHEMA
from tests.support import assert_same_rows, create_df


@pytest.fixture
def catalog(spark_at_scale):
    """Return movies and updates: movie 1 is retitled twice in one second, deleted and reinserted; movie 2 is added later."""
    movies = [(1, "A", None), (1, "B", None), (None, "No Id", None)]
    updates = [
        (9, 1, "C", None, False, 10),
        (9, 1, "C", None, False, 10),
        (8, 1, "Overruled", None, False, 10),
        (2, 1, None, None, True, 20),
        (1, 1, None, "Drama", False, 30),
        (5, 2, "Late", None, False, 20),
    ]
    return create_df(spark_at_scale, MOVIES_SCHEMA, movies), create_df(
        spark_at_scale, MOVIE_UPDATES_SCHEMA, updates
    )


def test_validity_intervals_are_contiguous_except_after_delete(catalog):
    assert_same_rows(
        catalog_versions(*catalog),
        [
            (1, 1, "B", None, None, 10),
            (1, 2, "C", None, 10, 20),
            (1, 4, None, "Drama", 30, None),
            (2, 1, "Late", None, 20, None),
        ],
    )


def test_update_takes_effect_at_its_exact_timestamp(spark_at_scale, catalog):
    expected = [
        (1, 9, 1, True, "B"),
        (2, 10, 1, True, "C"),
        (3, 20, 1, False, None),
        (4, 99, 1, True, None),
        (5, 19, 2, False, None),
        (6, 20, 2, True, "Late"),
        (7, 20, 3, False, None),
    ]
    feed_rows = [(8, 20, None), *[row[:3] for row in expected]]
    feed_df = create_df(
        spark_at_scale, "feed_id BIGINT, received_at BIGINT, movie_id BIGINT", feed_rows
    )
    assert_same_rows(feed_titles_as_received(*catalog, feed_df), expected)
