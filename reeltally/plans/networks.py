"""Iterative algorithms on the bipartite user-movie rating graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.ratings import mean_rating
from reeltally.operators.biases import fit_biases
from reeltally.operators.blocks import NodeAggregation
from reeltally.operators.communities import find_communities
from reeltally.operators.components import connected_components, relabel
from reeltally.operators.cooccurrence import (
    symmetrize_pairs,
    jaccard,
    count_movie_pairs,
)
from reeltally.operators.graph import BipartiteGraph
from reeltally.operators.skew import balanced_join
from reeltally.operators.totals import pooled_mean
from reeltally.operators.votes import (
    USER_MOVIE_KEY,
    repartition_by_user,
    distinct_likes,
    distinct_links,
    aggregate_by_user_movie,
)
from reeltally.plans.affinity import MIN_SHARED_FANS
from reeltally.sources.scratch import Workspace, materialize


def bias_adjusted_scores(
    ratings: DataFrame,
    iterations: int = 10,
    movie_damping: float = 10,
    user_damping: float = 15,
) -> DataFrame:
    """Compute each movie's average rating, both raw and adjusted for user bias."""
    with BipartiteGraph(aggregate_by_user_movie(repartition_by_user(ratings))) as graph:
        biases = fit_biases(graph, movie_damping, user_damping, iterations)
        raw_stats = graph.rows.groupBy("movie_id").agg(
            F.sum("score_count").alias("score_count"), pooled_mean()
        )
        adjusted_rating = (F.col("movie_offset") + F.lit(biases.mean)).alias(
            "adjusted_rating"
        )
        return materialize(
            raw_stats.join(biases.movies, "movie_id").select(
                *raw_stats.columns, adjusted_rating
            )
        )


def reputation_weighted_scores(
    ratings: DataFrame, iterations: int = 5, tolerance: float = 0.25
) -> DataFrame:
    """Compute weighted movie averages that downweight users who deviate from the consensus.

    A user's vote is the mean of their ratings of a movie. Their weight is 1 / (MSE + `tolerance`),
    where MSE is the mean squared error of their votes against the current scores.
    """
    user_weight = NodeAggregation(
        "weight",
        lambda edge: (
            (edge["vote"] - edge["weighted_rating"]) ** 2,
            np.ones_like(edge["vote"]),
        ),
        lambda sums: 1 / (sums[0] / sums[1] + tolerance),
    )
    messages = {
        "weighted": lambda edge: edge["vote"] * edge["weight"],
        "weights": lambda edge: edge["weight"],
    }
    weighted_rating = (F.col("weighted") / F.col("weights")).alias("weighted_rating")
    totals = aggregate_by_user_movie(repartition_by_user(ratings))
    with BipartiteGraph(
        totals.select(*USER_MOVIE_KEY, mean_rating().alias("vote"))
    ) as graph:
        aggregates = [F.count("*").alias("vote_count"), F.avg("vote").alias("avg_vote")]
        raw_stats = graph.save(graph.rows.groupBy("movie_id").agg(*aggregates))
        scores = raw_stats.select(
            "movie_id", F.col("avg_vote").alias("weighted_rating")
        )
        for _ in range(iterations):
            sums = graph.blocks().exchange(scores, user_weight, **messages)
            scores = graph.save(sums.select("movie_id", weighted_rating))
        return materialize(raw_stats.join(scores, "movie_id"))


def movie_influence_rank(
    ratings: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over a movie-user-movie random walk.

    `influence` averages 1 over all movies.
    """
    rater_count = F.count("*").alias("rater_count")
    contribution = (F.col("influence") / F.col("rater_count")).alias("share")
    user_contribution = NodeAggregation(
        "passed_on",
        lambda edge: (edge["share"], np.ones_like(edge["share"])),
        lambda sums: sums[0] / sums[1],
    )
    influence = (F.col("got") * damping + (1 - damping)).alias("influence")
    with BipartiteGraph(distinct_links(repartition_by_user(ratings))) as graph:
        ranks = graph.rows.groupBy("movie_id").agg(
            rater_count, F.lit(1.0).alias("influence")
        )
        for _ in range(iterations):
            contributions = graph.save(ranks.select("movie_id", contribution))
            sums = graph.blocks().exchange(
                contributions, user_contribution, got=lambda edge: edge["passed_on"]
            )
            ranks = sums.select(
                "movie_id", F.col("links").alias("rater_count"), influence
            )
        return materialize(ranks)


def rating_graph_components(ratings: DataFrame) -> DataFrame:
    """Return each movie's connected component, with the component's movie and user counts.

    Each user is contracted into their smallest movie id, so the algorithm runs on movie nodes only
    and a user with n movies adds n - 1 edges.
    """
    with BipartiteGraph(distinct_links(ratings)) as graph:
        min_movie_id = F.min("movie_id").alias("component_id")
        users = graph.save(graph.rows.groupBy("user_id").agg(min_movie_id))
        edges = graph.attach(users).select("movie_id", "component_id").toDF("a", "b")
        roots = connected_components(edges)

        movies = graph.rows.select("movie_id").distinct()
        movies = movies.withColumn("component_id", F.col("movie_id"))
        movies = graph.save(relabel(movies, "component_id", roots))
        movie_counts = movies.groupBy("component_id").agg(
            F.count("*").alias("movie_count")
        )
        user_counts = (
            relabel(users.groupBy("component_id").count(), "component_id", roots)
            .groupBy("component_id")
            .agg(F.sum("count").alias("user_count"))
        )
        component_sizes = graph.save(movie_counts.join(user_counts, "component_id"))
        with_sizes = balanced_join(movies, component_sizes, "component_id")
        return materialize(
            with_sizes.select("movie_id", "component_id", "movie_count", "user_count")
        )


def dense_rating_core(ratings: DataFrame, links_above: int = 10) -> DataFrame:
    """Compute the k-core of the user-movie graph, where k = `links_above` + 1.

    Users and movies with degree below k are pruned alternately until convergence. Only the edges of
    newly pruned nodes are shuffled, to decrement their neighbors' degrees, so each edge is shuffled
    at most twice regardless of the number of iterations.
    """
    degree = F.count("*")
    meets_min_degree = F.col("core_links") > links_above
    with Workspace(ratings.sparkSession) as workspace:
        edges = workspace.save(distinct_links(ratings))
        degree_cols = degree.alias("core_links"), degree.alias("all_links")
        users, movies = workspace.save_all(
            *[edges.groupBy(id_col).agg(*degree_cols) for id_col in USER_MOVIE_KEY]
        )

        def decrement_degrees(nodes: DataFrame, neighbors: DataFrame) -> DataFrame:
            node_col = nodes.columns[0]
            neighbor_col = neighbors.columns[0]
            pruned = neighbors.filter(~meets_min_degree).select(neighbor_col)
            removed_edges = balanced_join(edges, pruned, neighbor_col, "left_semi")
            with_deltas = nodes.union(
                removed_edges.select(node_col, F.lit(-1), F.lit(None))
            )
            sums = [F.sum(name).alias(name) for name in nodes.columns[1:]]
            return workspace.save(
                with_deltas.groupBy(node_col)
                .agg(*sums)
                .filter(F.isnotnull("all_links"))
            )

        while not users.union(movies).filter(~meets_min_degree).isEmpty():
            users, movies = users.filter(meets_min_degree), decrement_degrees(
                movies, users
            )
            users, movies = decrement_degrees(users, movies), movies.filter(
                meets_min_degree
            )

        core = users.select(F.lit("user"), "*").union(
            movies.select(F.lit("movie"), "*")
        )
        return materialize(core.toDF("kind", "member_id", "core_links", "all_links"))


def movie_communities(
    ratings: DataFrame, min_shared_fans: int = MIN_SHARED_FANS
) -> DataFrame:
    """Detect communities of movies with shared fans, labeling each with its smallest movie id.

    Movies with at least `min_shared_fans` common fans are connected by an edge weighted by Jaccard
    similarity. Isolated movies are excluded.
    """
    pairs = count_movie_pairs(
        distinct_likes(repartition_by_user(ratings)), min_shared_fans
    )
    edges = symmetrize_pairs(pairs, jaccard()).toDF("node", "neighbor", "weight")
    members = find_communities(edges)
    communities = members.groupBy("community").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_size")
    )
    degrees = edges.groupBy("node").agg(F.count("*").alias("neighbor_count"))
    return (
        balanced_join(members, communities, "community")
        .join(degrees, "node")
        .select(
            F.col("node").alias("movie_id"),
            "neighbor_count",
            "community_id",
            "community_size",
        )
    )
