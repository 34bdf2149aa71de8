"""Test skew-resistant operators against brute force and check that they spread hot keys evenly."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from reeltally.operators.components import connected_components
from reeltally.operators.cooccurrence import _PairCounter, count_movie_pairs
from reeltally.operators.list_totals import (
    Measure,
    explode_and_aggregate,
    aggregate_and_filter,
)
from reeltally.operators.ordering import (
    top_n_per_group,
    with_row_number,
    with_running_totals,
)
from reeltally.operators.set_similarity import find_similar_users
from reeltally.operators.skew import SALT, balanced_join, find_hot_keys, add_salt
from reeltally.operators.suggestions import top_unrated_movies
from reeltally.operators.waves import split_into_batches
from reeltally.session import clone_session, slice_count
from reeltally.sources.scratch import Workspace
from tests.support import assert_same_rows, create_df, get_physical_plan, tuples

KEY_VALUE_SCHEMA = "key INT, value INT"
EDGES_SCHEMA = "user_id BIGINT, movie_id BIGINT"
SKEWED_ROWS = [
    (key, value) for value in range(300) for key in (0, value % 40 or None, value + 100)
]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark_at_scale, how):
    facts = create_df(spark_at_scale, KEY_VALUE_SCHEMA, SKEWED_ROWS + SKEWED_ROWS[:5])
    lookup_rows = [(0, "a"), (0, "b"), (1, "c"), (None, "")]
    lookup = create_df(spark_at_scale, "key INT, name STRING", lookup_rows)
    salted = balanced_join(facts, lookup, "key", how)
    assert SALT in get_physical_plan(salted)
    assert_same_rows(salted, facts.join(lookup, "key", how).collect())


def test_salting_limits_hot_key_group_size(spark_at_scale):
    facts = create_df(spark_at_scale, KEY_VALUE_SCHEMA, SKEWED_ROWS)
    hot_keys = find_hot_keys(facts, ["key"])
    assert [row.key for row in hot_keys.collect()] == [0]
    max_group_size = (
        add_salt(facts, hot_keys)
        .groupBy("key", SALT)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_group_size < 1.5 * len(SKEWED_ROWS) / slice_count(spark_at_scale)


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_hot_null_key_is_spread_across_partitions(spark_at_scale, how):
    spark = clone_session(spark_at_scale, {"spark.sql.shuffle.partitions": "10"})
    key = F.when(F.col("id") % 3 != 0, F.col("id")).alias("key")
    facts = spark.range(3_000).select("id", key)
    joined = balanced_join(facts, spark.range(100).toDF("key"), "key", how)
    rows = joined.select("key", F.spark_partition_id()).collect()
    nulls_by_partition = Counter(
        partition_id for key, partition_id in rows if key is None
    )
    assert nulls_by_partition.total() == 1_000
    assert max(nulls_by_partition.values()) < 400


def test_salting_spreads_duplicate_rows(spark):
    duplicates = spark.range(1_000, numPartitions=20).select(F.lit(1).alias("key"))
    salt_counts = (
        add_salt(duplicates, find_hot_keys(duplicates, ["key"])).groupBy(SALT).count()
    )
    assert salt_counts.agg(F.max("count")).first()[0] < 400


def test_join_broadcasts_only_tables_within_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    uniform = session.range(10_000)
    skewed = uniform.select(F.greatest("id", F.lit(5_000)).alias("id"))
    assert SALT not in get_physical_plan(balanced_join(skewed, session.range(10), "id"))
    assert SALT in get_physical_plan(balanced_join(skewed, session.range(1_000), "id"))
    uniform_plan = get_physical_plan(balanced_join(uniform, session.range(1_000), "id"))
    assert SALT not in uniform_plan and "Broadcast" not in uniform_plan


def test_finds_hot_keys_by_sampling_large_table(spark):
    key = F.when(F.col("id") % 3 != 0, F.col("id")).alias("key")
    assert tuples(find_hot_keys(spark.range(3_000_000).select(key), ["key"])) == [
        (None, 3)
    ]


def test_row_numbers_are_consecutive_across_partitions(spark_at_scale):
    numbered = with_row_number(
        create_df(spark_at_scale, KEY_VALUE_SCHEMA, SKEWED_ROWS), F.desc("value"), "key"
    )
    expected = sorted(
        SKEWED_ROWS, key=lambda row: (-row[1], -1 if row[0] is None else row[0])
    )
    assert tuples(numbered) == [
        (row_number, *row) for row_number, row in enumerate(expected, 1)
    ]
    assert numbered.select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("hot_key", [None, 2])
def test_running_totals_accumulate_across_partitions(spark_at_scale, hot_key):
    values_by_key = {1: range(3), hot_key: range(200), 3: range(5)}
    df = create_df(
        spark_at_scale,
        KEY_VALUE_SCHEMA,
        [(k, v) for k, values in values_by_key.items() for v in values],
    )
    odd_value = F.when(F.col("value") % 2 == 1, F.col("value"))
    assert_same_rows(
        with_running_totals(df, ["key"], ["value"], {"odd_sum": odd_value}),
        [
            (key, value, total)
            for key, values in values_by_key.items()
            for value, total in enumerate(accumulate(v * (v % 2) for v in values))
        ],
    )


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_n_per_group(
            create_df(spark, KEY_VALUE_SCHEMA, SKEWED_ROWS), "key", ["value"], 3
        )
    )
    assert plan.index("Exchange") < plan.rindex("WindowGroupLimit")


def test_batches_are_ordered_and_do_not_split_keys(spark):
    df = create_df(
        spark,
        KEY_VALUE_SCHEMA,
        [(key, value) for key in (1, 2, 3, 50, 51, 900) for value in (1, 2)],
    )
    batch_keys = [
        [row.key for row in batch.collect()]
        for batch in split_into_batches(df, F.col("key"), 3)
    ]
    assert batch_keys == [[1, 1, 2, 2], [3, 3, 50, 50], [51, 51, 900, 900]]


@pytest.mark.parametrize("rows_per_batch", ["1", "7", "10000"])
def test_array_aggregation_is_independent_of_arrow_batch_size(spark, rows_per_batch):
    rng, rows = random.Random(2), []
    for key in rng.choices([0] * 9 + list(range(9)), k=150):
        items = rng.choices([-(2**63), *range(40), 2**63 - 1], k=rng.randrange(6))
        rows.append(
            (key, rng.randrange(5), items, [rng.randrange(9) / 2 for _ in items])
        )
    conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch}
    schema = "key BIGINT, weight BIGINT, item ARRAY<BIGINT>, amount ARRAY<DOUBLE>"
    df = clone_session(spark, conf).createDataFrame(rows, schema)
    measures = {
        "entries": Measure("sum"),
        "weighted": Measure("sum", ["weight", "amount"]),
        "least": Measure("min", ["amount"]),
        "heaviest": Measure("max", ["weight"]),
    }
    assert_same_rows(
        aggregate_and_filter(df, ["key"], "item", measures, lambda totals: totals),
        explode_and_aggregate(df, ["key"], "item", measures).collect(),
    )


def test_top_unrated_movies_match_brute_force_with_skewed_user_activity(spark_at_scale):
    rng = random.Random(4)
    neighbor_scores = {
        seed: {m: rng.randint(1, 3) for m in rng.sample(range(99), 5)}
        for seed in range(90)
    }
    histories = {
        user: rng.sample(range(99), 60 if user == 0 else 3) for user in range(40)
    }
    expected = []
    for user, movies in histories.items():
        scores = sum(
            (Counter(neighbor_scores.get(movie, {})) for movie in movies), Counter()
        )
        top_movies = sorted(
            scores.keys() - movies, key=lambda movie: (-scores[movie], movie)
        )[:4]
        expected += [
            (user, m, float(scores[m]), rank) for rank, m in enumerate(top_movies, 1)
        ]

    rated = create_df(
        spark_at_scale,
        EDGES_SCHEMA,
        [(user, movie) for user in histories for movie in histories[user]],
    )
    neighbors = spark_at_scale.createDataFrame(
        [
            (seed, list(scores), list(scores.values()))
            for seed, scores in neighbor_scores.items()
        ],
        "seed BIGINT, movie_id ARRAY<BIGINT>, score ARRAY<BIGINT>",
    )
    assert_same_rows(
        top_unrated_movies(rated.toDF("user_id", "seed"), neighbors, rated, 4), expected
    )


@pytest.mark.parametrize(
    "at_least, longest_list", [(3, 1_000), (3, 8), (5, 8), (1, 8), (2, 1)]
)
def test_movie_pairs_match_brute_force_with_skewed_user_activity(
    spark_at_scale, at_least, longest_list
):
    rng = random.Random(at_least)
    sizes = [60, 40, 25, 20, 12, 9, *[rng.randint(1, 8) for _ in range(60)]]
    histories = [
        {movie: rng.randint(1, 10) / 2 for movie in rng.sample(range(60), n)}
        for n in sizes
    ]
    rater_counts = Counter(movie for history in histories for movie in history)
    diffs_by_pair = defaultdict(list)
    for history in histories:
        for popular, rare in combinations(
            sorted(history, key=lambda m: (-rater_counts[m], m)), 2
        ):
            diffs_by_pair[rare, popular].append(history[rare] - history[popular])

    rows = [
        (user, *vote)
        for user, history in enumerate(histories)
        for vote in history.items()
    ]
    edges = create_df(spark_at_scale, f"{EDGES_SCHEMA}, rating DOUBLE", rows)
    measures = {
        "rare": Measure("sum", ["rating"]),
        "popular": Measure("sum", ["partner_rating"]),
    }
    pairs = count_movie_pairs(edges, at_least, measures, longest_list)
    pairs = pairs.withColumn("gap", F.col("rare") - F.col("popular"))
    assert_same_rows(
        pairs.select(
            "movie_id", "other_id", "movie_users", "other_users", "shared_users", "gap"
        ),
        [
            (a, b, rater_counts[a], rater_counts[b], len(diffs), sum(diffs))
            for (a, b), diffs in diffs_by_pair.items()
            if len(diffs) >= at_least
        ],
    )


def test_long_movie_list_is_replicated_once_per_task(spark_at_scale):
    edges = spark_at_scale.range(1, 501).select(F.lit(1), "id", F.lit(0))
    with Workspace(spark_at_scale) as workspace:
        counter = _PairCounter(workspace, 1, {}, longest_list=1_000)
        bundles = counter._bundles(edges.toDF("user_id", "anchor", "skipped")).collect()
    assert sorted(bundle.task for bundle in bundles) == [0, 1, 2]
    assert sorted(edge.anchor for bundle in bundles for edge in bundle.own) == list(
        range(2, 501)
    )


def test_movie_pairs_avoid_quadratic_cost_when_user_rates_every_movie(spark):
    hot_user_edges = spark.range(100_000).select(F.lit(-1), "id")
    regular_user_edges = spark.range(200_000).select("id", F.floor(F.col("id") / 2))
    edges = hot_user_edges.union(regular_user_edges).union(
        create_df(spark, EDGES_SCHEMA, [(0, 9), (1, 9)])
    )
    pairs = count_movie_pairs(edges.toDF("user_id", "movie_id"), at_least=3)
    assert tuples(pairs.select("movie_id", "other_id", "shared_users")) == [(0, 9, 3)]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_similar_users_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(3)
    movie_sets = []
    for size in (4, 6, 8, 9, 10, 15, 30, 90):
        base_movies = rng.sample(range(size + 8), size)
        for _ in range(12):
            sampled_movies = rng.sample(base_movies, size - rng.randint(0, size // 4))
            movie_sets.append(
                {-1, *sampled_movies, *rng.sample(range(120), rng.randint(0, 1))}
            )
    edges = create_df(
        spark,
        EDGES_SCHEMA,
        [(user, m) for user, movies in enumerate(movie_sets) for m in movies],
    )
    assert_same_rows(
        find_similar_users(edges, 6, threshold),
        [
            (i, j, len(a & b), len(a & b) / len(a | b))
            for (i, a), (j, b) in combinations(enumerate(movie_sets), 2)
            if min(len(a), len(b)) >= 6 and len(a & b) / len(a | b) >= threshold
        ],
    )


def test_connected_components_of_long_chains(spark):
    ascending = list(range(1_000, 1_300))
    shuffled = random.Random(5).sample(range(-50, 50), 100)
    chains = [ascending, shuffled, [7_000, 7_000], [8_001, 8_000, 8_001]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:], strict=False)]
    assert_same_rows(
        connected_components(create_df(spark, "a BIGINT, b BIGINT", edges)),
        [(node, min(chain)) for chain in chains for node in set(chain) - {min(chain)}],
    )
