"""Cluster-based recommender that predicts the movies a user is likely to rate next.

Movies are clustered on the user-movie graph. A movie's score is the probability that the user's
next movie is in its cluster, estimated from their full history, times its share of the cluster's
links. The ranking within a cluster is therefore the same for all users, so the exact top N can be
read from the top of a few rankings. The cost is linear in the number of links, and users are never
cross joined with the catalog.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.models.holdout import split_leave_last_out
from reeltally.operators.blocks import Arrays
from reeltally.operators.graph import BipartiteGraph
from reeltally.operators.ordering import (
    top_n_per_group,
    with_row_number,
    with_running_totals,
)
from reeltally.operators.skew import balanced_join
from reeltally.operators.votes import USER_MOVIE_KEY, repartition_by_user
from reeltally.session import shuffle_partitions
from reeltally.sources.scratch import materialize

# The global ranking is treated as an extra cluster. It covers clusters where a user has no links.
_GLOBAL_CLUSTER_ID = -1

# Histories up to this length need a bounded ranking depth. Only longer ones have to be checked.
SHORT_HISTORY = 1_000

_LINKS_PER_TASK = 1 << 19

# Always broadcast rankings up to this many rows, to avoid shuffling every candidate in the join.
_MAX_BROADCAST_ENTRIES = 1 << 18


@dataclass(frozen=True)
class ClusterRecommender:
    """Recommend popular movies from each user's preferred clusters.

    `damping` smooths each history with that many pseudo-links from the global distribution.
    Clustering stops when an iteration improves modularity by less than `min_gain`.
    """

    limit: int = 10
    clusters: int = 32
    damping: float = 20
    min_gain: float = 0.002

    def recommend(
        self, history: DataFrame, users: DataFrame, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the top `limit` movies for each `user_id` in `users`, with `place` and `score`.

        `history` has one row per user and movie. Movies a user has already rated are excluded, and
        fewer than `limit` are returned only if `history` has no more candidates. `keep` names
        columns of `users` to pass through to the output; they must have one value per user.
        """
        with BipartiteGraph(history.select(*USER_MOVIE_KEY)) as graph:
            movies = self.cluster_movies(graph)
            entries = movies.withColumn(
                "cluster", F.explode(F.array("cluster", F.lit(_GLOBAL_CLUSTER_ID)))
            )
            order = [F.desc("links"), "movie_id"]
            rank = {"rank": F.lit(1)}
            rankings = graph.save(
                with_running_totals(entries, ["cluster"], order, rank, graph.save)
            )
            is_global = F.col("cluster") == _GLOBAL_CLUSTER_ID
            ranks = rankings.groupBy("movie_id").agg(
                F.max("cluster").alias("cluster"),
                F.max(F.when(~is_global, F.col("rank"))).alias("rank"),
                F.max(F.when(is_global, F.col("rank"))).alias("overall_rank"),
            )
            ranks, volumes = graph.save(ranks), self._totals(movies, "links")[0]

            # Truncated to the maximum depth any user needs, the rankings can usually be broadcast.
            top_ranked = graph.save(
                rankings.filter(F.col("rank") <= self._depth(graph, ranks, volumes))
            )
            rated_ranks = _join_movie_ranks(graph, ranks)
            target_users = users.select("user_id", *keep)
            unrated_ranks = self._first_unrated(
                rated_ranks, graph.rows.count(), target_users, volumes
            )
            if top_ranked.count() <= _MAX_BROADCAST_ENTRIES:
                candidates = unrated_ranks.join(
                    F.broadcast(top_ranked), ["cluster", "rank"]
                )
            else:
                candidates = balanced_join(
                    unrated_ranks, top_ranked, ["cluster", "rank"]
                )
            candidates = candidates.select(
                *USER_MOVIE_KEY,
                *keep,
                (F.col("weight") * F.col("links")).alias("score"),
            )

            # Each movie is in two rankings, so keep twice the limit before deduplicating.
            score_order = [F.desc("score"), "movie_id"]
            candidates = top_n_per_group(
                candidates, "user_id", score_order, 2 * self.limit
            )
            scores = candidates.groupBy(*USER_MOVIE_KEY, *keep).agg(
                F.max("score").alias("score")
            )
            top_movies = top_n_per_group(scores, "user_id", score_order, self.limit)
            return materialize(
                top_movies.select("user_id", "place", "movie_id", "score", *keep)
            )

    def cluster_movies(self, graph: BipartiteGraph) -> DataFrame:
        """Return each movie's `cluster` and `links`, using Barber's bipartite modularity method.

        Each cluster is seeded with one of the most rated movies. Users and movies are then
        alternately assigned to the cluster where their link count most exceeds its expected value.
        Movies that are never reached are assigned by hash.
        """
        degrees = graph.save(
            graph.rows.groupBy("movie_id").agg(F.count("*").alias("links"))
        )
        total = degrees.agg(F.sum("links")).first()[0] or 1
        most_rated = [F.desc("links"), "movie_id"]
        seeds = with_row_number(
            degrees.orderBy(*most_rated).limit(self.clusters), *most_rated
        )
        movies = seeds.select(
            "movie_id", (F.col("place") - 1).alias("cluster"), "links"
        )

        volumes = self._totals(movies, "links")[0]
        modularity = -math.inf
        gain = math.inf
        while gain >= self.min_gain:
            movies = self._regroup(graph, movies, volumes)
            volumes, surpluses = self._totals(movies, "links", "surplus")
            modularity, gain = (
                sum(surpluses) / total,
                sum(surpluses) / total - modularity,
            )

        cluster = F.coalesce(
            "cluster", F.pmod(F.hash("movie_id"), F.lit(self.clusters))
        )
        assignments = degrees.join(
            movies.select("movie_id", "cluster"), "movie_id", "left"
        )
        return graph.save(
            assignments.select("movie_id", cluster.alias("cluster"), "links")
        )

    def _regroup(
        self, graph: BipartiteGraph, movies: DataFrame, volumes: list[int]
    ) -> DataFrame:
        """Reassign users, then movies, to clusters. `surplus` is observed minus expected links."""
        movie_shares = np.array(_shares(volumes))[:, None]

        def select_cluster(counts: np.ndarray) -> np.ndarray:
            return np.argmax(counts - counts.sum(axis=0) * movie_shares, axis=0)

        labels = movies.select("movie_id", "cluster")
        label_counts = graph.save(
            graph.blocks().poll(labels, self.clusters, select_cluster)
        )
        # Weight each user by their number of links to labelled movies.
        user_weights = label_counts.filter("labelled").select(
            F.posexplode("counts").alias("cluster", "n")
        )
        shares = F.lit(_shares(*self._totals(user_weights, "n")))

        links = F.aggregate(
            "counts", F.lit(0).cast("bigint"), lambda acc, count: acc + count
        )
        reached = label_counts.filter(F.array_max("counts") > 0).withColumn(
            "links", links
        )
        surpluses = F.zip_with(
            "counts", shares, lambda count, share: count - F.col("links") * share
        )
        max_surplus = F.array_max("surpluses")
        cluster = (
            (F.array_position("surpluses", max_surplus) - 1)
            .cast("int")
            .alias("cluster")
        )
        scored = reached.withColumn("surpluses", surpluses)
        return scored.select("movie_id", cluster, "links", max_surplus.alias("surplus"))

    def _depth(
        self, graph: BipartiteGraph, ranks: DataFrame, volumes: list[int]
    ) -> int:
        """Return a rank cutoff that leaves every user `limit` unrated ranks in every ranking."""
        heavy_users = graph.save(
            graph.blocks().near_sizes().filter(F.col("links") > SHORT_HISTORY)
        )
        depth = SHORT_HISTORY + self.limit
        if heavy_users.isEmpty():
            return depth
        history = graph.save(
            balanced_join(graph.rows, heavy_users, "user_id", "left_semi")
        )
        rated_ranks = balanced_join(history, ranks, "movie_id").drop("movie_id")
        unrated_ranks = self._first_unrated(
            rated_ranks, history.count(), heavy_users.select("user_id"), volumes
        )
        return max(depth, unrated_ranks.agg(F.max("rank")).first()[0])

    def _first_unrated(
        self,
        rated_ranks: DataFrame,
        link_count: int,
        users: DataFrame,
        volumes: list[int],
    ) -> DataFrame:
        """Return the first `limit` unrated ranks per user and cluster, with the per-link `weight`.

        `rated_ranks` holds the movie's ranks for each link. The result retains the columns of
        `users` and is partitioned by user, so selecting the top N needs no further shuffle.
        """
        extra_cols = users.drop("user_id").columns
        # A row with no movie ranks marks a target user, who may have no history.
        rated_ranks = rated_ranks.unionByName(users, allowMissingColumns=True)
        num_partitions = max(
            shuffle_partitions(rated_ranks.sparkSession), link_count // _LINKS_PER_TASK
        )
        global_rank = F.struct(
            F.lit(_GLOBAL_CLUSTER_ID).alias("cluster"),
            F.col("overall_rank").alias("rank"),
        )
        user_window = Window.partitionBy("user_id")
        user_clusters = (
            rated_ranks.repartition(num_partitions, "user_id")
            .select(
                "user_id",
                *extra_cols,
                F.inline(F.array(F.struct("cluster", "rank"), global_rank)),
            )
            .filter(F.isnotnull("cluster"))
            .groupBy("user_id", "cluster")
            .agg(
                F.collect_list("rank").alias("rated"),
                F.max(F.isnull("rank")).alias("asks"),
                *[F.max(name).alias(name) for name in extra_cols],
            )
            .withColumn("count", F.size("rated").cast("bigint"))
            .withColumn("length", F.max("count").over(user_window))
            .withColumns(
                {name: F.max(name).over(user_window) for name in ("asks", *extra_cols)}
            )
            .filter("asks")
        )

        affinity = F.zeroifnull(
            F.try_divide("count", F.get(F.lit(volumes), F.col("cluster")))
        )
        weight = (affinity + self.damping / max(sum(volumes), 1)) / (
            F.col("length") + self.damping
        )
        unrated = F.array_except(
            F.sequence(F.lit(1), F.col("count") + self.limit), "rated"
        )
        rank = F.explode(F.slice(unrated, 1, self.limit)).alias("rank")
        weighted = user_clusters.withColumn("weight", weight)
        return weighted.select(*users.columns, "cluster", "weight", rank)

    def _totals(self, df: DataFrame, *columns: str) -> list[list]:
        """Return a list of per-cluster sums for each column."""
        sums = dict(df.groupBy("cluster").agg(F.struct(*map(F.sum, columns))).collect())
        rows = [
            sums.get(cluster, [0] * len(columns)) for cluster in range(self.clusters)
        ]
        return [list(column) for column in zip(*rows, strict=True)]


def _join_movie_ranks(graph: BipartiteGraph, ranks: DataFrame) -> DataFrame:
    """Return each link's user and movie ranks, joining per block to avoid shuffling the links."""
    schema = graph.rows.join(ranks, "movie_id").drop("movie_id").schema
    columns = schema.names

    def to_table(block: Arrays) -> pa.Table:
        return pa.table({name: block[name] for name in columns}).sort_by("user_id")

    return graph.blocks().apply(ranks, to_table, schema.simpleString())


def _shares(volumes: list[int]) -> list[float]:
    return [volume / max(sum(volumes), 1) for volume in volumes]


def recommend_with_holdout(ratings: DataFrame) -> DataFrame:
    """Return recommendations for each regular user, with `is_hit` flagging the held-out movie."""
    pairs = (
        repartition_by_user(ratings)
        .groupBy(*USER_MOVIE_KEY)
        .agg(F.max("rated_at").alias("rated_at"))
    )
    training, held_out = split_leave_last_out(pairs, judged_by=ratings)
    ground_truth = held_out.select("user_id", F.col("movie_id").alias("held_out_id"))
    recommended = ClusterRecommender().recommend(
        training, ground_truth, keep=["held_out_id"]
    )
    is_hit = F.col("movie_id") == F.col("held_out_id")
    return recommended.withColumn("is_hit", is_hit).drop("held_out_id")
