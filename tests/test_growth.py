"""Test shuffle volume, output size and task size of expensive jobs using Spark's event log."""

import json
import random
from collections import Counter
from itertools import count

import pytest

from reeltally.functions.ratings import Thresholds
from reeltally.jobs.merges import as_vote_changes
from reeltally.jobs.queries import warehouse_load_job
from reeltally.jobs.vote_scores import VoteScores
from reeltally.models.holdout import split_leave_last_out
from reeltally.models.rating_prediction import predict_latest_votes, predict_scores
from reeltally.models.recommender import ClusterRecommender
from reeltally.models.taste_segments import build_taste_segments
from reeltally.operators import communities
from reeltally.operators.communities import find_communities
from reeltally.operators.cooccurrence import count_movie_pairs
from reeltally.operators.list_totals import Measure, selected_totals_in_place
from reeltally.operators.ordering import with_running_totals
from reeltally.operators.skew import balanced_join, repartition_evenly
from reeltally.plans import networks, trends
from reeltally.plans.affinity import movie_score_correlation
from reeltally.sources.keyed import KeyedTable
from reeltally.sources.lines import read_lines, restore_files
from reeltally.sources.scratch import materialize
from reeltally.sources.tables import LINE_ARCHIVE_SCHEMA, MOVIES_SCHEMA, RATINGS_SCHEMA
from reeltally.sources.versions import VersionedFolder
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    tuples,
    write_data_dir,
)

USERS, MOVIE_COUNT, LINKS = 1_000, 100, 20_000


@pytest.fixture(scope="module")
def ratings(spark):
    rng = random.Random(1)
    rows = [
        (user, movie, rng.randint(1, 10) / 2, rng.randint(1, 10**9))
        for user in range(USERS)
        for movie in rng.sample(range(MOVIE_COUNT), LINKS // USERS)
    ]
    return materialize(create_df(spark, RATINGS_SCHEMA, rng.sample(rows, LINKS)))


@pytest.fixture(scope="module")
def at_scale(spark_at_scale, ratings):
    """Return the ratings in a session with broadcast joins disabled."""
    return spark_at_scale.read.parquet(*ratings.inputFiles())


@pytest.fixture
def lopsided(spark):
    """Return skewed ratings in which one user accounts for half of the rows."""
    rows = [(0, movie, movie % 9 / 2 + 0.5, 1) for movie in range(30)]
    rows += [(n // 3 + 1, n * 7 % 40, n % 10 / 2 + 0.5, 1) for n in range(30)]
    return create_df(spark, RATINGS_SCHEMA, rows)


@pytest.fixture
def cost(spark, tmp_path):
    """Return a function that runs an action and aggregates its shuffle and output task metrics."""
    jvm = spark._jvm
    context = spark._jsc.sc()
    run_ids = count()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")

    def collect_metrics(action):
        log_name = f"events_{next(run_ids)}"
        log_dir = jvm.java.net.URI(tmp_path.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            log_name,
            jvm.scala.Option.empty(),
            log_dir,
            conf,
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            action()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        metrics = Counter()
        for line in (tmp_path / log_name).read_text().splitlines():
            if task := json.loads(line).get("Task Metrics"):
                metrics["shuffled"] += task["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics["bytes"] += task["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                metrics["written"] += task["Output Metrics"]["Records Written"]
                metrics["written_bytes"] += task["Output Metrics"]["Bytes Written"]
                records_read = task["Shuffle Read Metrics"]["Total Records Read"]
                metrics["largest_task"] = max(metrics["largest_task"], records_read)
        return metrics

    return collect_metrics


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the task and block size limits so the ratings span several tasks and blocks."""
    monkeypatch.setattr("reeltally.session.TASK_BYTES", 15_000)
    monkeypatch.setattr("reeltally.operators.blocks.BLOCK_LINKS", LINKS // 6)


def assert_block_size_invariant(monkeypatch, compute):
    expected = tuples(compute())
    monkeypatch.setattr("reeltally.operators.blocks.BLOCK_LINKS", 30)
    assert_same_rows(compute(), expected)


def test_recommender_does_not_shuffle_candidates(ratings, cost):
    users = materialize(ratings.select("user_id").distinct())
    model = ClusterRecommender(clusters=4, min_gain=1)
    assert cost(lambda: model.recommend(ratings, users))["shuffled"] < 3 * LINKS


def test_recommendations_are_unchanged_when_long_history_is_split(
    lopsided, monkeypatch
):
    users = lopsided.select("user_id").distinct()
    model = ClusterRecommender(limit=2, clusters=2, min_gain=1)
    expected = tuples(model.recommend(lopsided, users))
    monkeypatch.setattr("reeltally.operators.blocks.BLOCK_LINKS", 30)
    monkeypatch.setattr("reeltally.models.recommender.SHORT_HISTORY", 3)
    assert_same_rows(model.recommend(lopsided, users), expected)


def test_bias_iteration_does_not_shuffle_per_user_rows(at_scale, cost):
    baseline, with_extra_iteration = (
        cost(lambda n=n: networks.bias_adjusted_scores(at_scale, n)) for n in (2, 3)
    )
    assert with_extra_iteration["shuffled"] - baseline["shuffled"] < USERS / 2


def test_bias_adjusted_scores_are_exact_when_user_spans_blocks(lopsided, monkeypatch):
    assert_block_size_invariant(
        monkeypatch, lambda: networks.bias_adjusted_scores(lopsided, 2)
    )


def test_influence_iteration_does_not_shuffle_per_user_rows(at_scale, cost):
    baseline, with_extra_iteration = (
        cost(lambda n=n: networks.movie_influence_rank(at_scale, n)) for n in (1, 2)
    )
    assert with_extra_iteration["shuffled"] - baseline["shuffled"] < USERS / 2


def test_prediction_shuffles_votes_once(at_scale, cost):
    targets = at_scale.filter("user_id = 0")
    assert cost(lambda: predict_scores(at_scale, targets))["shuffled"] < 1.5 * LINKS


def test_predictions_are_not_duplicated_when_user_spans_blocks(lopsided, monkeypatch):
    assert_block_size_invariant(
        monkeypatch, lambda: predict_scores(lopsided, lopsided, 1)
    )


def test_community_iteration_prunes_weak_edges_before_shuffle(spark, cost):
    rows = [
        (a, b, 1.0 if a ^ b == 1 else 1e-4)
        for a in range(200)
        for b in range(200)
        if a != b
    ]
    edges = create_df(spark, "node BIGINT, neighbor BIGINT, weight DOUBLE", rows)
    assert cost(lambda: find_communities(edges, patience=1))["shuffled"] < 1.5 * len(
        rows
    )


def test_communities_are_unchanged_when_hub_spans_blocks(spark, monkeypatch):
    pairs = [(0, n, 1 / n) for n in range(1, 13)] + [
        (n, n + 1, 1.0) for n in (1, 4, 7, 10)
    ]
    rows = pairs + [(b, a, weight) for a, b, weight in pairs]
    edges = create_df(spark, "node BIGINT, neighbor BIGINT, weight DOUBLE", rows)
    assert_block_size_invariant(
        monkeypatch, lambda: find_communities(edges, patience=1)
    )


def test_reputation_iteration_does_not_shuffle_per_user_rows(at_scale, cost):
    compute_scores = networks.reputation_weighted_scores
    baseline, with_extra_iteration = (
        cost(lambda n=n: compute_scores(at_scale, n)) for n in (1, 2)
    )
    assert with_extra_iteration["shuffled"] - baseline["shuffled"] < USERS / 2


def test_initial_votes_are_shuffled_and_written_once(spark, ratings, cost, tmp_path):
    store = VersionedFolder(spark, str(tmp_path / "store"))
    with store.commit() as version:
        metrics = cost(
            lambda: VoteScores(store).apply(version, as_vote_changes(ratings))
        )
    assert max(metrics["shuffled"], metrics["written"]) < 1.5 * LINKS


@pytest.mark.parametrize("key", ["id % 4000", "least(id, 2000)"])
def test_large_initial_load_writes_directly_to_buckets(spark, cost, tmp_path, key):
    store = VersionedFolder(spark, str(tmp_path / "store"))
    table = KeyedTable(
        store, "t", "key BIGINT, id BIGINT", ["key"], ["id"], bucket_bytes=10_000
    )
    source_df = materialize(spark.range(5_000).selectExpr(f"{key} AS key", "id"))
    with store.commit() as version:
        assert cost(lambda: table.offer(version, source_df))["written"] <= 4_000
    expected = dict(sorted(tuples(source_df)))
    assert_same_rows(table.read(), expected.items())
    assert_same_rows(
        table.read(create_df(spark, "key BIGINT", [(7,)])), [(7, expected[7])]
    )


def test_top_rated_spells_parallelism_scales_with_input_size(
    ratings, cost, monkeypatch
):
    expected = tuples(trends.top_rated_spells(ratings, Thresholds(10, 2.75)))
    monkeypatch.setattr("reeltally.session.TASK_BYTES", 15_000)

    def run_and_verify():
        assert_same_rows(
            trends.top_rated_spells(ratings, Thresholds(10, 2.75)), expected
        )

    assert cost(run_and_verify)["largest_task"] < LINKS / 5


def test_taste_profile_parallelism_scales_with_input_size(ratings, cost, monkeypatch):
    rows = [(movie, "", f"{movie % 7}|{movie % 5}") for movie in range(MOVIE_COUNT)]
    movies = create_df(ratings.sparkSession, MOVIES_SCHEMA, rows)
    monkeypatch.setattr("reeltally.session.TASK_BYTES", 5_000)
    assert (
        cost(lambda: build_taste_segments(movies, ratings))["largest_task"] < LINKS / 4
    )


@pytest.mark.parametrize("levels", [1, 128, 129])
def test_movie_pairs_preserve_scores_at_any_cardinality(spark, levels):
    rows = [
        (user, movie, 1 / (user + 3), 1) for user in range(levels) for movie in (1, 2)
    ]
    measures = {"xy": Measure("sum", ["rating", "partner_rating"])}
    pairs = count_movie_pairs(create_df(spark, RATINGS_SCHEMA, rows), 1, measures)
    assert_same_rows(pairs.select("xy"), [(sum((n + 3) ** -2 for n in range(levels)),)])


def test_recommender_does_not_shuffle_candidates_with_broadcast_disabled(
    at_scale, cost
):
    users = materialize(at_scale.selectExpr("user_id", "-user_id AS tag").distinct())
    model = ClusterRecommender(clusters=4, min_gain=1)

    def run_and_verify():
        tags = model.recommend(at_scale, users, keep=["tag"]).select("user_id", "tag")
        assert_same_rows(tags, [(user, -user) for user in range(USERS)] * model.limit)

    assert cost(run_and_verify)["shuffled"] < 3 * LINKS


def test_leave_last_out_holds_out_only_latest_row_of_skewed_user(lopsided):
    distinct_ratings = lopsided.distinct()
    training, held_out = split_leave_last_out(distinct_ratings)
    assert_same_rows(held_out.select("user_id", "movie_id"), [(0, 29)])
    assert_same_rows(
        training, [row for row in tuples(distinct_ratings) if row[:2] != (0, 29)]
    )


def test_bias_adjustment_parallelism_scales_with_input_size(ratings, cost, small_tasks):
    assert (
        cost(lambda: networks.bias_adjusted_scores(ratings, 2))["largest_task"]
        < LINKS / 4
    )


def test_influence_rank_parallelism_scales_with_input_size(ratings, cost, small_tasks):
    assert (
        cost(lambda: networks.movie_influence_rank(ratings, 1))["largest_task"]
        < LINKS / 4
    )


def test_holdout_split_does_not_reshuffle_votes(at_scale, cost):
    assert cost(lambda: predict_latest_votes(at_scale))["shuffled"] < 3 * LINKS


def test_community_iteration_shuffles_edges_once(spark, monkeypatch):
    plans, original_move = [], communities._move

    def move_spy(*args):
        result = original_move(*args)
        plans.append(get_physical_plan(result))
        return result

    monkeypatch.setattr(communities, "_move", move_spy)
    rows = [(node, node ^ 1, 1.0) for node in range(8)]
    find_communities(
        create_df(spark, "node BIGINT, neighbor BIGINT, weight DOUBLE", rows),
        patience=1,
    )
    assert {plan.split("FlatMapCoGroups")[0].count("Exchange") for plan in plans} == {1}


def test_reputation_parallelism_scales_with_input_size(ratings, cost, small_tasks):
    metrics = cost(lambda: networks.reputation_weighted_scores(ratings, 1))
    assert metrics["largest_task"] < LINKS / 4


def test_lookup_too_large_to_broadcast_does_not_shuffle_table(at_scale, cost, tmp_path):
    store = VersionedFolder(at_scale.sparkSession, str(tmp_path / "store"))
    table = KeyedTable(
        store, "t", RATINGS_SCHEMA, ["user_id", "movie_id"], ["rated_at"]
    )
    with store.commit() as version:
        table.upsert(version, at_scale)
    lookup_df = materialize(at_scale.filter("rated_at % 25 = 0"))
    metrics = cost(lambda: assert_same_rows(table.read(lookup_df), tuples(lookup_df)))
    assert metrics["shuffled"] < LINKS / 4
    downcast_keys = lookup_df.selectExpr("int(user_id) AS user_id", "movie_id")
    assert_same_rows(table.read(downcast_keys), tuples(lookup_df))


def test_paired_movie_and_score_are_packed_into_one_int_for_sorting(spark, monkeypatch):
    array_types = []

    def totals_spy(lists_df, *args):
        array_types.extend(
            dtype for _, dtype in lists_df.dtypes if dtype.startswith("array")
        )
        return selected_totals_in_place(lists_df, *args)

    monkeypatch.setattr(
        "reeltally.operators.cooccurrence.selected_totals_in_place", totals_spy
    )
    rows = [(u, m, u + 1.0 if m == 1 else 5.0 - u, 1) for u in range(4) for m in (1, 2)]
    pairs = movie_score_correlation(
        create_df(spark, RATINGS_SCHEMA, rows), raters_above=3
    )
    assert_same_rows(pairs, [(1, 2, 4, -1.0)])
    assert array_types == ["array<int>"]


def test_range_boundaries_are_computed_without_sorting(ratings):
    amounts = {"total": ratings["rating"]}
    plan = get_physical_plan(
        with_running_totals(ratings, ["movie_id"], ["user_id"], amounts)
    )
    assert "HashAggregate" in plan.split("partial_min")[1].split("FileScan")[0]


def test_genre_join_has_bounded_task_size_with_broadcast_disabled(
    at_scale, cost, monkeypatch
):
    rows = [(movie, "", f"{movie % 7}|{movie % 5}") for movie in range(MOVIE_COUNT)]
    movies = create_df(at_scale.sparkSession, MOVIES_SCHEMA, rows)
    expected = tuples(build_taste_segments(movies, at_scale))
    monkeypatch.setattr("reeltally.session.TASK_BYTES", 2_000)
    metrics = cost(
        lambda: assert_same_rows(build_taste_segments(movies, at_scale), expected)
    )
    assert metrics["largest_task"] < LINKS / 4


def test_hot_key_salting_scales_with_join_parallelism(spark_at_scale, cost):
    rows = [(n % 2 * (n % 1_000), n) for n in range(LINKS)]
    facts = create_df(spark_at_scale, "id BIGINT, n BIGINT", rows)
    joined = balanced_join(facts, spark_at_scale.range(1_000), "id", tasks=60)
    assert cost(lambda: assert_same_rows(joined, rows))["largest_task"] < LINKS / 16


def test_hot_key_salting_scales_with_table_size(spark, cost, monkeypatch):
    rows = [(n % 2 * n, n) for n in range(LINKS)]
    monkeypatch.setattr("reeltally.session.TASK_BYTES", 2_000)
    repartitioned = repartition_evenly(
        materialize(create_df(spark, "id BIGINT, n BIGINT", rows)), ["id"]
    )
    assert (
        cost(lambda: assert_same_rows(repartitioned, rows))["largest_task"] < LINKS / 16
    )


def test_restore_files_parallelism_scales_with_archive_size(
    spark, cost, monkeypatch, tmp_path
):
    rows = [(f"{n % 25}.csv", n // 25 + 1, f"line {n}") for n in range(5_000)]
    archive = materialize(create_df(spark, LINE_ARCHIVE_SCHEMA, rows))
    output_dir = str(tmp_path / "files")
    monkeypatch.setattr("reeltally.session.TASK_BYTES", 1_000)
    assert (
        cost(lambda: restore_files(archive, output_dir))["largest_task"] < len(rows) / 4
    )
    restored = read_lines(spark, output_dir).select("file_name", "line")
    assert_same_rows(restored, [(name, line) for name, _, line in rows])


def test_warehouse_load_writes_fewer_bytes_than_raw_text(spark, cost, tmp_path):
    lines = [
        "header",
        *(f"{n // 50},{n % 100},3.5,{1_600_000_000 + n}" for n in range(5_000)),
    ]
    archive = [("ratings.csv", line_no, line) for line_no, line in enumerate(lines, 1)]
    data_dir = write_data_dir(tmp_path, {"rating_lines": archive})

    def run_and_verify():
        load_stats = warehouse_load_job(spark, data_dir).filter(
            "table_name = 'reviews'"
        )
        assert_same_rows(load_stats, [("reviews", 5_000, 100, 0, 0, 17_500.0)])

    assert cost(run_and_verify)["written_bytes"] < sum(map(len, lines))
