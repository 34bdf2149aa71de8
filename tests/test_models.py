"""Test that each model beats its baseline on held-out data, without data leakage."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltally.functions.times import SECONDS_PER_DAY
from reeltally.models import queries
from reeltally.models.cold_start import cold_start_scores
from reeltally.models.fake_raters import score_fake_raters, drop_fake_raters
from reeltally.models.forecast import DEFAULT_CUTOFF, forecast_reviews
from reeltally.models.genre_inference import infer_missing_genres
from reeltally.models.rating_prediction import predict_latest_votes
from reeltally.models.recommender import ClusterRecommender, recommend_with_holdout
from reeltally.models.taste_segments import build_taste_segments
from reeltally.operators.biases import TOLERANCE, fit_biases
from reeltally.operators.graph import BipartiteGraph
from reeltally.operators.votes import aggregate_by_user_movie
from reeltally.sources.tables import (
    MOVIES_SCHEMA,
    RATINGS_SCHEMA,
    read_table,
    read_tables,
)
from tests.support import (
    assert_same_rows,
    create_df,
    create_duckdb_connection,
    tuples,
    write_data_dir,
)

CUTOFF_TIMESTAMP = int(DEFAULT_CUTOFF.timestamp())


class InMemoryDataset:
    """A data directory loaded into Python objects. Only generated data has learnable patterns."""

    def __init__(self, folder, has_patterns):
        sql = create_duckdb_connection(folder).sql
        self.folder = folder
        self.has_patterns = has_patterns
        self.ratings = sql(
            "FROM ratings ORDER BY rated_at NULLS FIRST, rating"
        ).fetchall()
        self.genres = {}
        for movie, _, genres in sql("FROM movies WHERE movie_id NOT NULL").fetchall():
            parsed_genres = set((genres or "").split("|")) - {"", "(no genres listed)"}
            self.genres[movie] = self.genres.get(movie, set()) | parsed_genres

    def histories(self, predicate=lambda rating: True):
        """Return each user's (movie, latest rating) pairs, oldest first."""
        latest = defaultdict(dict)
        for user, movie, rating, rated_at in self.ratings:
            if user is not None and movie is not None and predicate(rating):
                latest[user][movie] = (
                    rated_at is not None,
                    rated_at or 0,
                    movie,
                    rating,
                )
        return {
            user: [row[2:] for row in sorted(by_movie.values())]
            for user, by_movie in latest.items()
        }


@pytest.fixture(scope="module", params=["small_dir", "edge_dir"])
def data(request):
    return InMemoryDataset(
        request.getfixturevalue(request.param),
        has_patterns=request.param == "small_dir",
    )


def on_scale(rating):
    return rating is not None and 0.5 <= rating <= 5


def split(histories):
    held_out = {
        user: history[-1] for user, history in histories.items() if len(history) >= 5
    }
    return {
        u: history[:-1] if u in held_out else history
        for u, history in histories.items()
    }, held_out


def test_predicted_ratings_beat_movie_mean_baseline(spark, data):
    training, held_out = split(data.histories(on_scale))
    rows = queries.predict_ratings(spark, data.folder).collect()
    assert_same_rows(
        [row[:3] for row in rows], [(user, *vote) for user, vote in held_out.items()]
    )
    assert all(on_scale(row.predicted) for row in rows)

    ratings_by_movie = defaultdict(list)
    for movie, rating in (vote for history in training.values() for vote in history):
        ratings_by_movie[movie].append(rating)
    global_mean = np.mean(
        [rating for ratings in ratings_by_movie.values() for rating in ratings]
    )
    baseline_errors = [
        np.mean(ratings_by_movie.get(row.movie_id, global_mean)) - row.rating
        for row in rows
    ]
    errors = [row.predicted - row.rating for row in rows]
    assert not data.has_patterns or np.linalg.norm(errors) <= 0.98 * np.linalg.norm(
        baseline_errors
    )


def test_held_out_rating_does_not_leak_into_prediction(spark):
    def predict(latest_rating):
        rows = [(1, movie, 2.0, movie) for movie in range(1, 5)] + [
            (1, 9, latest_rating, 9)
        ]
        return (
            predict_latest_votes(create_df(spark, RATINGS_SCHEMA, rows))
            .first()
            .predicted
        )

    assert predict(0.5) == predict(5.0) == 2.0


def test_fit_biases_converges(spark, tiny_dir):
    with BipartiteGraph(
        aggregate_by_user_movie(read_table(spark, tiny_dir, "ratings"))
    ) as graph:
        biases = fit_biases(graph, movie_damping=2, user_damping=4)
        edges, movie_biases, user_biases = map(
            tuples, (graph.rows, biases.movies, biases.users)
        )
    user_biases = dict(user_biases)
    residuals = Counter()
    counts = Counter()
    for user, movie, count, total in edges:
        residuals[movie] += total - count * (biases.mean + user_biases[user])
        counts[movie] += count
    assert (
        np.std([residuals[m] / (counts[m] + 2) - bias for m, bias in movie_biases])
        < TOLERANCE
    )


def test_recommendations_beat_popularity_baseline(spark, data):
    training, held_out = split(data.histories())
    popularity = Counter(movie for history in training.values() for movie, _ in history)
    ranked_movies = sorted(popularity, key=lambda movie: (-popularity[movie], movie))
    rows = sorted(queries.recommend_movies(spark, data.folder).collect())
    recs_by_user, baseline = defaultdict(list), {}
    for row in rows:
        recs_by_user[row.user_id].append(row)
        assert row.is_hit == (row.movie_id == held_out[row.user_id][0])

    for user in held_out:
        seen, recs = dict(training[user]), recs_by_user[user]
        baseline[user] = [movie for movie in ranked_movies if movie not in seen][:10]
        assert [row.place for row in recs] == list(range(1, len(baseline[user]) + 1))
        assert recs == sorted(recs, key=lambda row: (-row.score, row.movie_id))
        assert len({row.movie_id for row in recs} & (popularity.keys() - seen)) == len(
            recs
        )
    if data.has_patterns:
        baseline_hits = sum(
            held_out[user][0] in movies for user, movies in baseline.items()
        )
        assert sum(row.is_hit for row in rows) > baseline_hits
        assert len({row.movie_id for row in rows}) >= 2 * len(
            set().union(*baseline.values())
        )


def test_recommendations_match_brute_force_top_n_over_full_history(spark):
    rng = random.Random(3)
    histories = {
        user: rng.sample(range(user % 3 * 25, user % 3 * 25 + 40), rng.randint(1, 30))
        for user in range(60)
    }
    rows = [(user, movie) for user in histories for movie in histories[user]]
    edges = create_df(spark, "user_id BIGINT, movie_id BIGINT", rows)
    model = ClusterRecommender(clusters=4)
    with BipartiteGraph(edges) as graph:
        movies = model.cluster_movies(graph).collect()
    cluster_by_movie = {movie: cluster for movie, cluster, _ in movies}
    volumes = Counter(
        cluster_by_movie[movie] for history in histories.values() for movie in history
    )

    expected = []
    for user, history in histories.items():
        counts = Counter(map(cluster_by_movie.get, history))
        scores = {
            movie: (counts[c] / volumes[c] + 20 / volumes.total())
            / (len(history) + 20)
            * degree
            for movie, c, degree in movies
            if movie not in history
        }
        top_movies = sorted(scores, key=lambda movie: (-scores[movie], movie))[:10]
        expected += [
            (user, rank, movie, scores[movie])
            for rank, movie in enumerate(top_movies, 1)
        ]
    assert_same_rows(
        model.recommend(edges, edges.select("user_id").distinct()), expected
    )


def test_rating_older_than_latest_ten_affects_recommendation_score(spark):
    def score_movie_99(oldest_movies):
        history = [
            (1, movie, 3.0, rated_at)
            for rated_at, movie in enumerate([*oldest_movies, *range(12)])
        ]
        ratings = create_df(
            spark, RATINGS_SCHEMA, [*history, (2, 50, 3.0, 1), (2, 99, 3.0, 1)]
        )
        return recommend_with_holdout(ratings).filter("movie_id = 99").first().score

    assert score_movie_99(oldest_movies=[50]) > score_movie_99(oldest_movies=[51])


def test_taste_segments_beat_single_segment_baseline(spark, data):
    genres = sorted(set().union(*data.genres.values()))
    movie_counts, profiles = {}, {}
    for user, history in data.histories().items():
        genre_sets = [
            data.genres[movie] for movie, _ in history if data.genres.get(movie)
        ]
        if len(genre_sets) > 10:
            counts = np.array(
                [
                    sum(genre in genre_set for genre_set in genre_sets)
                    for genre in genres
                ]
            )
            movie_counts[user], profiles[user] = len(genre_sets), counts / counts.sum()

    rows = queries.rater_taste_segments(spark, data.folder).collect()
    assert_same_rows([row[:2] for row in rows], movie_counts.items())
    assert {row.segment for row in rows} <= set(range(8))
    for segment in {row.segment for row in rows}:
        members = [row for row in rows if row.segment == segment]
        points = np.array([profiles[row.user_id] for row in members])
        distances = np.linalg.norm(points - points.mean(axis=0), axis=1)
        assert [row.distance for row in members] == pytest.approx(distances, abs=1e-7)
    baseline_sse = np.var(list(profiles.values()), axis=0).sum() * len(profiles)
    assert (
        not data.has_patterns
        or sum(row.distance**2 for row in rows) <= 0.6 * baseline_sse
    )


def test_taste_segments_separate_users_differing_only_in_rare_genres(spark):
    genres = [movie if movie < 70 else movie // 100 + 70 for movie in range(900)]
    movies = create_df(
        spark,
        MOVIES_SCHEMA,
        [(m, "", f"Genre {genre}") for m, genre in enumerate(genres)],
    )
    histories = [
        [*range(70), *range(start, start + 30)] for start in range(100, 900, 100)
    ]
    ratings = create_df(
        spark,
        RATINGS_SCHEMA,
        [(u, m, 3.0, 1) for u in range(40) for m in histories[u % 8]],
    )
    rows = build_taste_segments(movies, ratings).collect()
    assert (
        len({r.segment for r in rows})
        == len({(r.user_id % 8, r.segment) for r in rows})
        == 8
    )
    assert max(row.distance for row in rows) < 1e-9


def test_taste_segments_handle_many_genres_and_fewer_raters_than_segments(spark):
    movies = create_df(
        spark, MOVIES_SCHEMA, [(movie, "", f"Genre {movie}") for movie in range(200)]
    )
    ratings = create_df(
        spark,
        RATINGS_SCHEMA,
        [(movie % 2, movie, None, None) for movie in range(200)] * 2,
    )
    rows = build_taste_segments(movies, ratings).collect()
    assert len({row.segment for row in rows}) == 2
    assert [(row.movie_count, row.distance) for row in rows] == [(100, 0.0)] * 2


def test_cold_start_scores_match_ridge_regression(spark, data):
    ratings_by_movie = {movie: [] for movie in data.genres}
    for _, movie, rating, _ in data.ratings:
        if movie in ratings_by_movie and on_scale(rating):
            ratings_by_movie[movie].append(rating)
    genres = sorted(set().union(*data.genres.values()))
    features = {
        m: [1.0, *(genre in genre_set for genre in genres)]
        for m, genre_set in data.genres.items()
    }
    train_ids = [
        movie for movie in ratings_by_movie if len(ratings_by_movie[movie]) > 10
    ]
    x = np.array([features[m] for m in train_ids])
    y = [np.mean(ratings_by_movie[m]) for m in train_ids]
    weights = np.linalg.solve(x.T @ x + np.diag([0] + [1] * len(genres)), x.T @ y)
    cold_start_counts = {
        movie: len(ratings)
        for movie, ratings in ratings_by_movie.items()
        if len(ratings) <= 10
    }
    assert_same_rows(
        queries.cold_start_scores(spark, data.folder),
        [
            (movie, count, float(weights @ features[movie]))
            for movie, count in cold_start_counts.items()
        ],
    )


@pytest.mark.parametrize(
    "examples, predicted",
    [
        ([], None),
        ([("A", 3.0)], 3.0),
        ([("A", 3.0), ("B", 3.0)], 3.0),
        ([("A", 2.0), ("A", 4.0)], 3.0),
        ([(None, 2.0), ("", 4.0)], 3.0),
        ([("A|B", 5.0), ("B", 2.0)], 4.0),
    ],
)
def test_cold_start_handles_degenerate_training_data(spark, examples, predicted):
    movies = [(n, "", genres) for n, (genres, _) in enumerate(examples)] + [
        (9, "", "A|Unseen")
    ]
    ratings = [(1, n, rating, 1) for n, (_, rating) in enumerate(examples)] * 11
    scores = cold_start_scores(
        create_df(spark, MOVIES_SCHEMA, movies),
        create_df(spark, RATINGS_SCHEMA, ratings),
    )
    assert_same_rows(scores, [(9, 0, predicted)])


def test_inferred_genres_beat_most_frequent_genre_baseline(spark, data):
    rater_counts = Counter(
        movie for history in data.histories().values() for movie, _ in history
    )
    genre_counts = Counter(
        genre for movie, genres in data.genres.items() if movie % 3 for genre in genres
    )
    rows = queries.infer_missing_genres(spark, data.folder).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (movie, "test" if data.genres.get(movie) else "missing", count)
            for movie, count in rater_counts.items()
            if movie % 3 == 0 or not data.genres.get(movie)
        ],
    )
    assert all(row.predicted_genre in genre_counts for row in rows)

    test_rows = [row for row in rows if row.role == "test" and row.rater_count > 10]
    hits = sum(row.predicted_genre in data.genres[row.movie_id] for row in test_rows)
    baseline_hits = sum(
        max(genre_counts, key=genre_counts.get) in data.genres[row.movie_id]
        for row in test_rows
    )
    assert not data.has_patterns or hits >= 1.5 * baseline_hits


def test_held_out_genres_do_not_leak_into_predictions(spark, edge_dir):
    movies, ratings = read_tables(spark, edge_dir, "movies", "ratings")
    masked_genres = F.when(F.col("movie_id") % 3 == 0, "Hidden").otherwise(
        F.col("genres")
    )
    actual = infer_missing_genres(movies.withColumn("genres", masked_genres), ratings)
    expected = infer_missing_genres(movies, ratings)
    assert_same_rows(actual.drop("role"), tuples(expected.drop("role")))


def test_forecast_beats_naive_baseline_without_leakage(spark, data):
    day_offsets = defaultdict(list)
    for _, movie, _, rated_at in data.ratings:
        if movie is not None and rated_at is not None and 0 < rated_at < 4e9:
            day_offsets[movie].append((rated_at - CUTOFF_TIMESTAMP) // SECONDS_PER_DAY)
    rows = queries.forecast_movie_reviews(spark, data.folder).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (
                movie,
                sum(-90 <= day < 0 for day in days),
                sum(0 <= day < 90 for day in days),
            )
            for movie, days in day_offsets.items()
            if sum(day < 0 for day in days) > 10
        ],
    )
    assert all(0 <= row.forecast < float("inf") for row in rows)
    total_error = sum(abs(row.forecast - row.actual_count) for row in rows)
    assert not data.has_patterns or total_error < sum(
        abs(r.recent_count - r.actual_count) for r in rows
    )

    pre_cutoff_ratings = read_table(spark, data.folder, "ratings").filter(
        F.col("rated_at") < CUTOFF_TIMESTAMP
    )
    pre_cutoff_forecast = forecast_reviews(pre_cutoff_ratings).select(
        "movie_id", "forecast"
    )
    assert_same_rows(
        pre_cutoff_forecast, [(row.movie_id, row.forecast) for row in rows]
    )


def test_forecast_lookback_window_covers_half_of_long_history(spark):
    def forecast(days_ago):
        rows = [
            (1, 1, 3.0, CUTOFF_TIMESTAMP - days * SECONDS_PER_DAY)
            for days in [4_000, *[days_ago] * 200]
        ]
        return (
            forecast_reviews(create_df(spark, RATINGS_SCHEMA, rows), backtests=0)
            .first()
            .forecast
        )

    assert (forecast(1_900), forecast(2_100)) == (9, 0)


def test_detects_fraud_ring_without_flagging_legitimate_users(spark, tmp_path):
    # All accounts are synthetic: background users, a fraud ring, one user who gives five stars in
    # bulk, and fans who each rate a few new movies shortly after release.
    rng, start = random.Random(11), 1_600_000_000
    background_rows = [
        (
            user,
            movie,
            rng.randint(1, 10) / 2,
            start + rng.randrange(700 * SECONDS_PER_DAY),
        )
        for user in range(600)
        for movie in {0, *rng.sample(range(60), rng.randint(0, 12))}
    ]
    ring_rows = [
        (
            user,
            movie,
            5.0 if movie % 2 else 0.5,
            start + movie * 9 * SECONDS_PER_DAY + rng.randrange(SECONDS_PER_DAY),
        )
        for user in range(1_000, 1_012)
        for movie in range(10, 15)
    ]
    bulk_rater_rows = [(2_000, movie, 5.0, start + movie) for movie in range(20, 60)]
    rows_with_nulls = [
        (None, 1, 5.0, start),
        (3_000, 1, 5.0, None),
        (3_001, 1, None, start),
    ]
    fan_rows = [
        (
            user,
            movie,
            5.0,
            start
            + (movie - 100) * 30 * SECONDS_PER_DAY
            + rng.randrange(3 * SECONDS_PER_DAY),
        )
        for user in range(4_000, 4_400)
        for movie in rng.sample(range(100, 110), 2 + user % 10 // 8)
    ]
    legitimate_rows = background_rows + bulk_rater_rows + rows_with_nulls + fan_rows
    ratings = create_df(spark, RATINGS_SCHEMA, legitimate_rows + ring_rows)

    scores = {row.user_id: row for row in score_fake_raters(ratings).collect()}
    assert {user for user, row in scores.items() if row.fake_score >= 0.9} == {
        r[0] for r in ring_rows
    }
    assert (
        max(scores[user].fake_score for user in range(600)) < scores[2_000].fake_score
    )
    assert scores[2_000].rushed_share == scores[2_000].extreme_share == 1
    assert_same_rows(drop_fake_raters(ratings), legitimate_rows)

    inflated_rows = [(user, 200, 5.0, start) for user in range(1_000, 1_012)]
    data_dir = write_data_dir(
        tmp_path, {"ratings": legitimate_rows + ring_rows + inflated_rows}
    )
    top_rated = queries.top_rated_without_fakes(spark, data_dir)
    review_counts = sorted(
        (n, movie) for movie, n in Counter(vote[1] for vote in fan_rows).items()
    )
    assert tuples(top_rated) == [
        (m, rank, "", 5.0, n) for rank, (n, m) in enumerate(review_counts, 1)
    ]


def test_detects_fraud_ring_whose_members_also_join_smaller_bursts(spark):
    # All accounts are synthetic: background users, and a fraud ring in which two subgroups each
    # produce an additional, smaller rating burst.
    start = 1_600_000_000
    background_rows = [
        (user, user % 7, 3.0, start + user % 700 * SECONDS_PER_DAY)
        for user in range(1_000, 11_000)
    ]
    bursts = {
        10: range(100),
        11: range(100),
        12: range(100),
        13: range(30),
        14: range(30, 60),
    }
    ring_rows = [
        (user, movie, 5.0, start + movie * 9 * SECONDS_PER_DAY)
        for movie in bursts
        for user in bursts[movie]
    ]

    fakes = score_fake_raters(
        create_df(spark, RATINGS_SCHEMA, background_rows + ring_rows)
    ).filter("fake_score >= 0.9")
    # The small bursts have under half the users of a large one, so they do not count as coordinated.
    expected = [(user, 3 / 4 if user < 60 else 1.0) for user in range(100)]
    assert_same_rows(fakes.select("user_id", "lockstep_share"), expected)
