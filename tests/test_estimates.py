"""Test that approximate aggregates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from reeltally.plans import estimates, queries
from tests.support import create_duckdb_connection, tuples


@pytest.fixture(params=["small_dir", "edge_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_raters(spark, data_dir):
    exact = create_duckdb_connection(data_dir).sql("""
        SELECT movie_id,
               count(DISTINCT CASE WHEN rated_at > 0 AND rated_at < 4e9
                                   THEN year(make_timestamp(rated_at * 1000000)) ELSE 0 END),
               count(*), count(DISTINCT user_id)
        FROM ratings WHERE user_id NOT NULL AND movie_id NOT NULL GROUP BY 1 ORDER BY 1
    """)
    estimated = sorted(tuples(queries.approx_distinct_raters(spark, data_dir)))
    for row, expected in zip(estimated, exact.fetchall(), strict=True):
        assert row[:3] == expected[:3]
        assert row[3] >= 1 and row[3] == pytest.approx(expected[3], rel=0.05, abs=2)


def test_yearly_sketches_have_bounded_size_and_merge_across_years(spark):
    mid_2020 = 1_593_561_600
    seconds_per_year = 365 * 86_400
    offset = F.explode(F.lit([0, 1, 2])).alias("offset")
    ratings = spark.range(200_000).select("id", offset)
    ratings = ratings.select(
        (F.col("id") + F.col("offset") * 100_000).alias("user_id"),
        F.lit(1).alias("movie_id"),
        (F.col("offset") * seconds_per_year + mid_2020).alias("rated_at"),
    )
    sketches = estimates.yearly_rater_summaries(ratings)
    assert sketches.agg(F.max(F.length("raters"))).first()[0] < 17_000
    two_year_estimate = estimates.distinct_raters(
        sketches.filter("year <= 2021")
    ).first()
    assert two_year_estimate.approx_raters == pytest.approx(300_000, rel=0.03)


@pytest.mark.parametrize("first_id", [0, 99_500])
def test_heavy_hitter_at_threshold_is_found_regardless_of_row_order(spark, first_id):
    is_heavy_hitter = F.col("id").between(first_id, first_id + 499)
    ratings = spark.range(100_000).select(
        F.when(is_heavy_hitter, -1).otherwise(F.col("id"))
    )
    assert tuples(estimates.most_reviewed(ratings.toDF("movie_id"))) == [
        (-1, 500, 100_000)
    ]


def test_popularity_quantiles(spark, data_dir):
    sql = create_duckdb_connection(data_dir).sql
    measures = {
        "movie_reviews": "SELECT count(*) FROM ratings WHERE movie_id NOT NULL GROUP BY movie_id",
        "user_reviews": "SELECT count(*) FROM ratings WHERE user_id NOT NULL GROUP BY user_id",
        "movie_average": """SELECT avg(rating) FROM ratings WHERE movie_id NOT NULL
                            GROUP BY movie_id HAVING count(*) > 10 AND count(rating) > 0""",
    }
    values = {
        name: sorted(v for (v,) in sql(query).fetchall())
        for name, query in measures.items()
    }
    rows = queries.approx_popularity_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (name, percentile)
        for name in sorted(measures)
        for percentile in estimates.PERCENTILES
    ]
    for measure, percentile, count, value in rows:
        min_rank = bisect_left(values[measure], value) + 1
        max_rank = bisect_right(values[measure], value)
        tolerance = 0.002 * count + 1
        assert count == len(values[measure]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_quantiles_are_null_for_empty_input(spark, empty_dir):
    rows = queries.approx_popularity_quantiles(spark, empty_dir).collect()
    assert [row[2:] for row in rows] == [(0, None)] * 18


def test_genre_audience_overlap(spark, data_dir):
    audiences = create_duckdb_connection(data_dir).sql("""
        SELECT genre, list(DISTINCT user_id)
        FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
        JOIN ratings USING (movie_id)
        WHERE user_id NOT NULL AND genre NOT IN ('', '(no genres listed)') GROUP BY 1 ORDER BY 1
    """)
    rows = sorted(tuples(queries.approx_genre_audience_overlap(spark, data_dir)))
    pairs = combinations(audiences.fetchall(), 2)
    for (*genres, approx_union, approx_overlap), ((a, users_a), (b, users_b)) in zip(
        rows, pairs, strict=True
    ):
        exact_union = len({*users_a, *users_b})
        assert genres == [a, b] and 0 <= approx_overlap <= approx_union
        assert approx_union == pytest.approx(exact_union, abs=0.05 * exact_union + 2)
        assert approx_overlap == pytest.approx(
            len(set(users_a) & set(users_b)), abs=0.08 * exact_union + 2
        )
