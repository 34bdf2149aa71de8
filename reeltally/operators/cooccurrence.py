"""Exact co-occurrence counts for movie pairs with enough common users, robust to user skew.

This is the sparse product of the user-by-movie matrix with itself, computed row by row. Each link
is shuffled by its movie (the anchor) with a stripe: the list of the user's *more popular* movies.
The anchor's task counts those partners and emits only pairs that can reach the threshold, so
per-user pairs never become Spark rows. Four optimizations bound and balance the work losslessly:

- A user's links with the same target task are shuffled as one bundle holding only their longest
  stripe. The other stripes are sliced from it after the shuffle, so no task receives a list twice.
- Movies with too few users, and users left with a single movie, are filtered out first.
- The most popular anchors are salted by user across several tasks. They have few partners, so
  merging their partial counts is cheap.
- A heavy user's movies are never collected into a single list. Each anchor also skips the stripes
  of up to threshold - 1 of its heaviest users. Any pair that reaches the threshold is still found
  through another user, and the skipped users are then looked up for those candidates only.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.list_totals import (
    ItemEncoding,
    Measure,
    selected_totals_in_place,
)
from reeltally.operators.ordering import top_n_per_group, with_row_number
from reeltally.operators.skew import balanced_join
from reeltally.session import shuffle_partitions, slice_count
from reeltally.sources.scratch import Workspace, materialize

# Users with more movies than this are treated as heavy users.
MAX_LIST_LENGTH = 2_000

# Ratings are dictionary-encoded if they have at most this many distinct values.
_MAX_SCORE_LEVELS = 128


def count_movie_pairs(
    links: DataFrame,
    at_least: int,
    measures: Mapping[str, Measure] | None = None,
    max_list_length: int = MAX_LIST_LENGTH,
) -> DataFrame:
    """Return one row per pair of movies with `at_least` or more common users.

    `links` has one row per `user_id` and `movie_id`. The result has `movie_id` and the more popular
    `other_id`, with their `movie_users`, `other_users` and `shared_users`. If the links have a
    `rating`, `measures` can aggregate the common users' `rating` and `partner_rating`.
    """
    with Workspace(links.sparkSession) as workspace:
        all_measures = {"shared_users": Measure("sum"), **(measures or {})}
        counter = _PairCounter(workspace, at_least, all_measures, max_list_length)
        links = workspace.save(
            links.select("user_id", "movie_id", *counter.scores("rating"))
        )
        user_counts = links.groupBy("movie_id").agg(F.count("*").alias("movie_users"))
        user_counts = user_counts.filter(F.col("movie_users") >= at_least)
        ranks = workspace.save(
            with_row_number(user_counts, F.desc("movie_users"), "movie_id")
        )
        anchors = ranks.toDF("anchor", "movie_id", "movie_users")
        ranked = balanced_join(links, anchors.drop("movie_users"), "movie_id").drop(
            "movie_id"
        )

        pairs = workspace.save(counter.count(workspace.save(ranked)))
        pairs = balanced_join(pairs, anchors, "anchor")
        pairs = balanced_join(
            pairs, ranks.toDF("partner", "other_id", "other_users"), "partner"
        )
        return materialize(pairs.drop("anchor", "partner"))


def symmetrize_pairs(pairs: DataFrame, *value_cols: str | Column) -> DataFrame:
    """Return each pair in both directions, as `movie_id`, `other_id` and `value_cols`."""
    directions = [
        F.struct(F.col(src).alias("movie_id"), F.col(dst).alias("other_id"))
        for src, dst in [("movie_id", "other_id"), ("other_id", "movie_id")]
    ]
    return pairs.select(F.inline(F.array(*directions)), *value_cols)


def jaccard() -> Column:
    """Return the Jaccard similarity of the two movies' user sets."""
    shared = F.col("shared_users")
    return shared / (F.col("movie_users") + F.col("other_users") - shared)


@dataclass(frozen=True)
class _StripeEncoding:
    """Packs each stripe entry into one integer, 32-bit if it fits, as stripes dominate the shuffle.

    The low bits hold the rating's index in `levels`. If `levels` is empty, ratings stay unencoded.
    """

    last_anchor: int
    levels: list[float]

    @classmethod
    def of(cls, links: DataFrame) -> Self:
        levels = []
        if ("rating", "double") in links.dtypes:
            distinct_ratings = (
                links.select("rating").distinct().limit(_MAX_SCORE_LEVELS + 1)
            )
            levels = [rating for (rating,) in distinct_ratings.collect()]
        max_anchor = links.agg(F.max("anchor")).first()[0] or 0
        return cls(max_anchor, levels if len(levels) <= _MAX_SCORE_LEVELS else [])

    @property
    def bits(self) -> int:
        return len(self.levels).bit_length()

    def pack(self, bundles: DataFrame) -> DataFrame:
        def encode_entry(movie: Column, rating: Column) -> Column:
            return (
                F.shiftleft(movie, self.bits)
                + F.array_position(F.lit(self.levels), rating)
                - 1
            )

        if self.levels:
            entries = F.zip_with("partner", "partner_rating", encode_entry)
            bundles = bundles.withColumn("partner", entries).drop("partner_rating")
        dtype = "int" if self.last_anchor.bit_length() + self.bits < 32 else "bigint"
        return bundles.withColumn("partner", F.col("partner").cast(f"array<{dtype}>"))

    def coding(self) -> ItemEncoding:
        """Return an encoding that unpacks entries only after the sort, just before aggregation."""
        bits, levels = self.bits, self.levels

        def decode(entries: pa.Array) -> dict[str, pa.Array]:
            columns = {"partner": pc.shift_right(entries.cast(pa.int64()), bits)}
            if levels:
                indices = pc.bit_wise_and(entries, (1 << bits) - 1)
                columns["partner_rating"] = pa.array(levels, pa.float64()).take(indices)
            return columns

        rating_types = {"partner_rating": "double"} if levels else {}
        return ItemEncoding({"partner": "bigint", **rating_types}, decode)


@dataclass(frozen=True)
class _PairCounter:
    """Counts pairs of movies identified by popularity rank: `anchor` 1 has the most users."""

    work: Workspace
    at_least: int
    measures: Mapping[str, Measure]
    longest_list: int

    def scores(self, *columns: str | Column) -> Sequence[str | Column]:
        """Return `columns` if any measure uses the ratings, otherwise an empty tuple."""
        return (
            columns
            if any(measure.factors for measure in self.measures.values())
            else ()
        )

    def count(self, links: DataFrame) -> DataFrame:
        """Compute the measures for each (`anchor`, `partner`) pair that reaches the threshold."""
        movie_counts = links.groupBy("user_id").agg(F.count("*").alias("movies"))
        heavy_users = self.work.save(
            movie_counts.filter(F.col("movies") > self.longest_list)
        )
        if heavy_users.isEmpty():
            bundles = self._bundles(links.withColumn("skipped", F.lit(0)))
            partial_totals = self._candidates(bundles, _StripeEncoding.of(links))
        else:
            partial_totals = self._count_with_busy_users(links, heavy_users)
        aggs = [measure.of_totals(name) for name, measure in self.measures.items()]
        pairs = partial_totals.groupBy("anchor", "partner").agg(*aggs)
        return pairs.filter(F.col("shared_users") >= self.at_least)

    def _count_with_busy_users(
        self, links: DataFrame, heavy_users: DataFrame
    ) -> DataFrame:
        """Return partial totals for candidate pairs, including the skipped users' contributions."""
        heavy_links = self.work.save(balanced_join(links, heavy_users, "user_id"))
        order = [F.desc("movies"), "user_id"]
        skipped = self.work.save(
            top_n_per_group(heavy_links, "anchor", order, self.at_least - 1)
        )
        skips = skipped.groupBy("anchor").agg(F.count("*").alias("skipped"))
        links = self.work.save(
            balanced_join(links, skips, "anchor", "left").fillna(0, "skipped")
        )

        regular_links = balanced_join(links, heavy_users, "user_id", "left_anti")
        included = balanced_join(links, heavy_users, "user_id", "left_semi")
        included = self.work.save(
            included.join(skipped, ["user_id", "anchor"], "left_anti")
        )
        bundles = self._bundles(regular_links).unionByName(
            self._busy_bundles(included, heavy_links)
        )
        candidates = self.work.save(
            self._candidates(bundles, _StripeEncoding.of(links))
        )

        probes = balanced_join(
            candidates.select("anchor", "partner").distinct(), skipped, "anchor"
        )
        partners = heavy_links.select("user_id", "anchor", *self.scores("rating"))
        partners = partners.toDF("user_id", "partner", *self.scores("partner_rating"))
        matches = balanced_join(probes, partners, ["user_id", "partner"])
        aggs = [
            measure.of_rows().alias(name) for name, measure in self.measures.items()
        ]
        return candidates.unionByName(matches.groupBy("anchor", "partner").agg(*aggs))

    def _bundles(self, links: DataFrame) -> DataFrame:
        """Bundle links by user and `task`, along with the prefix of the partner list they need."""

        def is_bundle_boundary(index: Column) -> Column:
            task_ids = [F.get("links", i)["task"] for i in (index - 1, index)]
            return ~task_ids[0].eqNullSafe(task_ids[1])

        lists = self._lists(links, "user_id").filter(F.size("partner") > 1)
        with_partners = F.slice(
            F.transform("links", self._routed), 2, F.size("partner")
        )
        lists = lists.withColumn("links", F.sort_array(with_partners))
        offsets = F.filter(F.sequence(F.lit(0), F.size("links")), is_bundle_boundary)
        bundles = lists.withColumn("borders", offsets).select(
            "*", F.posexplode_outer("borders")
        )
        start = F.get("borders", F.col("pos") - 1)
        end = F.col("col")
        bundle_links = F.slice("links", start + 1, end - start)
        bundles = bundles.filter("pos > 0").withColumn("own", bundle_links)
        last = F.element_at("own", -1)
        return bundles.select(
            last["task"].alias("task"), "own", *self._cut(last["earlier"])
        )

    def _busy_bundles(self, included: DataFrame, links: DataFrame) -> DataFrame:
        """Bundle heavy users' `included` links, hash-bucketing all their `links` into lists."""
        bucket = F.pmod(
            F.xxhash64("anchor"), F.ceil(F.col("movies") / self.longest_list)
        )
        lists = self._lists(
            links.withColumn("list_no", bucket), "user_id", "list_no"
        ).drop("links")
        num_partitions = shuffle_partitions(included.sparkSession)
        link = self._routed(F.struct(*included.columns), F.lit(None).cast("int"))
        # Each range of consecutive anchors sends about `longest_list` of them to each task.
        anchor_range = F.floor(F.col("anchor") / (num_partitions * self.longest_list))
        bundles = (
            included.select("user_id", link["task"], anchor_range, link)
            .toDF("user_id", "task", "stretch", "link")
            .repartition(num_partitions, "task")
            .groupBy("user_id", "task", "stretch")
            .agg(F.collect_list("link").alias("own"))
        )
        joined = balanced_join(bundles, lists, "user_id")
        return joined.select("task", "own", "partner", *self.scores("partner_rating"))

    def _routed(self, link: Column, stripe_length: Column) -> Column:
        """Build a link struct with its target `task`, salt (`slice`) and threshold (`needed`)."""
        spark = self.work.spark
        # The movie at rank n has at most 1/n of all links.
        num_salts = F.ceil(slice_count(spark) / link["anchor"])
        salt = F.pmod(F.xxhash64("user_id"), num_salts)
        task_id = F.pmod(F.hash(link["anchor"], salt), F.lit(shuffle_partitions(spark)))
        return F.struct(
            task_id.alias("task"),
            stripe_length.alias("earlier"),
            link["anchor"].alias("anchor"),
            salt.alias("slice"),
            F.when(num_salts > 1, 1)
            .otherwise(self.at_least - link["skipped"])
            .alias("needed"),
            *self.scores(link["rating"].alias("rating")),
        )

    def _lists(self, links: DataFrame, *keys: str) -> DataFrame:
        """Collect each key's `links`, most popular first, with parallel movie and rating arrays."""
        link = F.struct("anchor", *links.drop("anchor", *keys).columns)
        sorted_links = F.sort_array(F.collect_list(link))
        # Pin the partition count: the lists expand into far more work than their size suggests.
        grouped = links.repartition(
            shuffle_partitions(links.sparkSession), *keys
        ).groupBy(*keys)
        return grouped.agg(
            sorted_links.alias("links"),
            sorted_links["anchor"].alias("partner"),
            *self.scores(sorted_links["rating"].alias("partner_rating")),
        )

    def _cut(self, length: Column) -> list[Column]:
        array_cols = ["partner", *self.scores("partner_rating")]
        return [F.slice(name, 1, length).alias(name) for name in array_cols]

    def _candidates(self, bundles: DataFrame, encoding: _StripeEncoding) -> DataFrame:
        """Compute partial totals for the pairs that can still reach the threshold."""
        num_partitions = shuffle_partitions(bundles.sparkSession)
        shuffled = encoding.pack(bundles).repartitionById(num_partitions, "task")
        array_cols = shuffled.drop("task", "own").columns
        links = shuffled.select(*array_cols, F.inline("own"))
        more_popular = F.filter(
            "partner", lambda code: code < F.shiftleft("anchor", encoding.bits)
        )
        length = F.coalesce("earlier", F.size(more_popular))
        stripes = [F.slice(name, 1, length).alias(name) for name in array_cols]
        keys = ["anchor", "slice", "needed"]
        return selected_totals_in_place(
            links.select(*keys, *self.scores("rating"), *stripes),
            keys,
            "partner",
            self.measures,
            lambda pairs: pairs.filter(
                pc.greater_equal(pairs["shared_users"], pairs["needed"])
            ),
            encoding.coding(),
        ).drop("slice", "needed")
