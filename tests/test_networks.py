"""Test graph algorithms that have no SQL equivalent against brute-force implementations."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reeltally.operators.communities import find_communities
from reeltally.plans import networks, queries, raters
from reeltally.session import clone_session
from reeltally.sources.tables import RATINGS_SCHEMA, read_table
from reeltally.sql import load_query_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    create_duckdb_connection,
)

EDGES_SQL = """
    SELECT DISTINCT user_id, movie_id FROM ratings WHERE user_id NOT NULL AND movie_id NOT NULL
"""


@pytest.fixture(
    params=[("spark", "tiny_dir"), ("spark_at_scale", "edge_dir")], ids="-".join
)
def case(request):
    return [request.getfixturevalue(name) for name in request.param]


def load_typed_edges(data_dir):
    return [
        (("user", u), ("movie", m))
        for u, m in create_duckdb_connection(data_dir).sql(EDGES_SQL).fetchall()
    ]


def find_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        small, large = sorted(
            (
                component_by_node.setdefault(a, {a}),
                component_by_node.setdefault(b, {b}),
            ),
            key=len,
        )
        if small is not large:
            large |= small
            component_by_node.update(dict.fromkeys(small, large))
    return list(
        {id(members): members for members in component_by_node.values()}.values()
    )


def test_connected_components_match_brute_force(case):
    expected = []
    for members in find_connected_components(load_typed_edges(case[1])):
        movies = [node_id for node_type, node_id in members if node_type == "movie"]
        expected += [
            (m, min(movies), len(movies), len(members) - len(movies)) for m in movies
        ]
    assert len({row[1] for row in expected}) > 1
    assert_same_rows(queries.rating_graph_components(*case), expected)


def test_rings_match_connected_components_of_lookalike_pairs(case):
    pairs = (
        create_duckdb_connection(case[1])
        .sql(load_query_sql("approx_lookalike_raters"))
        .fetchall()
    )
    rings = find_connected_components(pair[:2] for pair in pairs)
    expected = [(user, min(ring), len(ring)) for ring in rings for user in ring]
    assert expected
    assert_same_rows(queries.lookalike_rater_rings(*case), expected)


def test_duplicate_accounts_form_one_ring_without_pairwise_comparison(spark):
    edges = spark.range(50_000).select("id", F.explode(F.lit(list(range(6)))))
    rings = raters.lookalike_rings(edges.toDF("user_id", "movie_id"))
    assert_same_rows(
        rings.groupBy("ring_id", "ring_size").count(), [(0, 50_000, 50_000)]
    )


def test_influence_rank_matches_sql_with_mixed_broadcast_and_shuffle_joins(
    spark, tiny_dir
):
    low_threshold_session = clone_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}
    )
    ranks = queries.movie_influence_rank(low_threshold_session, tiny_dir)
    assert_matches_sql(ranks, load_query_sql("movie_influence_rank"), tiny_dir)


def test_k_core_matches_brute_force(case):
    core_edges, degrees = load_typed_edges(case[1]), None
    initial_degrees = Counter(node for edge in core_edges for node in edge)
    while degrees != (degrees := Counter(node for edge in core_edges for node in edge)):
        core_edges = [
            edge for edge in core_edges if min(degrees[node] for node in edge) > 10
        ]
    expected = [
        (*node, degree, initial_degrees[node]) for node, degree in degrees.items()
    ]
    assert expected
    assert_same_rows(queries.dense_rating_core(*case), expected)


def test_k_core_of_path_graph_is_empty(spark):
    ratings = create_df(
        spark,
        RATINGS_SCHEMA,
        [(n, n + step, 3.0, 1) for n in range(6) for step in (0, 1)],
    )
    assert networks.dense_rating_core(ratings, links_above=1).isEmpty()


def test_communities_are_connected_well_separated_and_deterministic(
    spark, spark_at_scale, tiny_dir
):
    fans = defaultdict(set)
    for user, movie in (
        create_duckdb_connection(tiny_dir)
        .sql(f"{EDGES_SQL} AND rating BETWEEN 4 AND 5")
        .fetchall()
    ):
        fans[movie].add(user)
    weights = {
        (a, b): len(fans[a] & fans[b]) / len(fans[a] | fans[b])
        for a in fans
        for b in fans
        if a != b and len(fans[a] & fans[b]) >= 3
    }

    rows = queries.movie_communities(spark, tiny_dir).collect()
    labels = {row.movie_id: row.community_id for row in rows}
    members = {
        label: {m for m in labels if labels[m] == label} for label in labels.values()
    }
    assert {row.movie_id: row.neighbor_count for row in rows} == Counter(
        a for a, _ in weights
    )
    assert all(label == min(movies) for label, movies in members.items())
    assert all(row.community_size == len(members[row.community_id]) for row in rows)
    assert all(
        any(ids <= component for component in find_connected_components(weights))
        for ids in members.values()
    )

    total_weight = sum(weights.values())
    volume = Counter()
    for (a, _), weight in weights.items():
        volume[labels[a]] += weight / total_weight
    internal_weight = sum(
        weight for (a, b), weight in weights.items() if labels[a] == labels[b]
    )
    assert (
        internal_weight / total_weight - sum(share**2 for share in volume.values())
        >= 0.3
    )

    repartitioned = read_table(spark_at_scale, tiny_dir, "ratings").repartition(5)
    assert_same_rows(networks.movie_communities(repartitioned), rows)


def test_extra_iterations_do_not_change_communities(spark):
    clique_edges = [(a, b) for a in range(30) for b in range(a // 5 * 5, a)]
    ring_edges = [(a, (a + 6) % 30) for a in range(0, 30, 5)]
    symmetric_edges = [
        (*nodes, 1.0)
        for edge in clique_edges + ring_edges
        for nodes in (edge, edge[::-1])
    ]
    edges = create_df(
        spark, "node BIGINT, neighbor BIGINT, weight DOUBLE", symmetric_edges
    )
    assignments = find_communities(edges).collect()
    assert (
        len({community for _, community in assignments})
        == len({(n // 5, c) for n, c in assignments})
        == 6
    )
    assert_same_rows(find_communities(edges, patience=4), assignments)
