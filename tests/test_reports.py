"""Test the sort order, edge cases and physical plans of the two main reports."""

import pytest

from reeltally.functions.ratings import Thresholds
from reeltally.plans import reports, scores, steps
from reeltally.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA
from tests import edge_cases
from tests.support import create_df, get_physical_plan, tuples

TIN_MOON_TITLE = '"Tin" Moon, A (1991)'
SINGLE_RATING_ROWS = [(1, "Padded (2011) "), (1, "lower case"), (1, "Élan (1999)")]
EXPECTED_ROWS_BY_REPORT = {
    reports.popularity_by_movie: [
        *SINGLE_RATING_ROWS,
        (6, "Twin (2000)"),
        (7, "Twin (2000)"),
        (10, "Owl, The (1990)"),
        (11, TIN_MOON_TITLE),
        (11, "Echo (2005)"),
        (11, "Echo (2005)"),
        (11, "Plain Tale (2001)"),
        (12, ""),
    ],
    reports.popularity_by_title: [
        *SINGLE_RATING_ROWS,
        (10, "Owl, The (1990)"),
        (11, TIN_MOON_TITLE),
        (11, "Plain Tale (2001)"),
        (13, "Twin (2000)"),
        (22, "Echo (2005)"),
    ],
    reports.top_rated_by_movie: [
        (TIN_MOON_TITLE, 4.045454545454546, 11),
        ("", 4.5, 12),
        ("Echo (2005)", 4.5, 11),
        ("Echo (2005)", 4.5, 11),
    ],
    reports.top_rated_by_title: [
        (TIN_MOON_TITLE, 4.045454545454546, 11),
        ("Echo (2005)", 4.5, 22),
        ("Twin (2000)", 4.769230769230769, 13),
    ],
}


def run(spark, report, movies=(), ratings=(), **options):
    movies = create_df(spark, MOVIES_SCHEMA, [*edge_cases.MOVIES, *movies])
    result = report(
        movies,
        create_df(spark, RATINGS_SCHEMA, [*edge_cases.RATINGS, *ratings]),
        **options
    )
    assert [row.place for row in result.collect()] == list(range(1, result.count() + 1))
    return tuples(result.drop("movie_id", "place"))


@pytest.mark.parametrize("report", EXPECTED_ROWS_BY_REPORT)
def test_report_returns_expected_rows_in_order(spark_at_scale, report):
    assert (
        run(spark_at_scale, report, ratings=[(1, None, 5.0, 1)])
        == EXPECTED_ROWS_BY_REPORT[report]
    )


def test_duplicate_movie_id_is_deduplicated_by_movie_but_counted_per_title(spark):
    duplicate_movies = [(1, "Plainer Tale (2001)", None)]
    by_movie = run(spark, reports.popularity_by_movie, duplicate_movies)
    by_title = run(spark, reports.popularity_by_title, duplicate_movies)
    assert [row for row in by_movie if "Tale" in row[1]] == [
        (11, "Plainer Tale (2001)")
    ]
    assert [row[0] for row in by_title if "Tale" in row[1]] == [11, 11]


def test_null_rating_is_counted_but_excluded_from_average(spark):
    rows = run(spark, reports.top_rated_by_movie, ratings=[(50, 2, None, 1)])
    assert rows[-1] == ("Owl, The (1990)", 5.0, 11)


def test_thresholds_are_configurable(spark):
    rows = run(spark, reports.top_rated_by_movie, thresholds=Thresholds(6, 4.5))
    assert rows == [("Owl, The (1990)", 5.0, 10), ("Twin (2000)", 5.0, 7)]


def test_margin_is_fewest_low_ratings_that_drop_movie_from_top_rated(spark):
    tables = create_df(spark, MOVIES_SCHEMA, edge_cases.MOVIES), create_df(
        spark, RATINGS_SCHEMA, edge_cases.RATINGS
    )
    margin = (
        scores.top_rated_margins(*tables).filter("movie_id = 99").first().pans_to_drop
    )

    def is_top_rated(low_rating_count):
        rows = run(
            spark,
            reports.top_rated_by_movie,
            ratings=[(1, 99, 0.5, 1)] * low_rating_count,
        )
        return "" in [title for title, *_ in rows]

    assert is_top_rated(margin - 1) and not is_top_rated(margin)


def test_sort_steps_return_sorted_rows(spark_at_scale, edge_dir):
    by_count = tuples(steps.sort_by_count_title(spark_at_scale, edge_dir))
    assert by_count == sorted(by_count)
    by_average = steps.sort_by_average_title(spark_at_scale, edge_dir).collect()
    sort_keys = [
        (mean, title, count) for title, mean, count in by_average if mean is not None
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("step", [steps.sort_by_count_title, steps.count_by_title])
def test_count_steps_prune_columns_and_aggregate_before_join(
    spark_at_scale, tiny_dir, step
):
    plan = get_physical_plan(step(spark_at_scale, tiny_dir))
    assert "ReadSchema: struct<movie_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(movie_id)]" in plan
    assert plan.index("SortMergeJoin") < plan.rindex("partial_count(1)")
    assert "Python" not in plan
