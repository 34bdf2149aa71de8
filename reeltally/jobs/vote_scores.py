"""Per-movie metrics over current votes, updated incrementally as votes change or are withdrawn."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.jobs.merges import (
    VOTE_CHANGE_COLUMNS,
    is_valid_change,
    latest_votes_table,
)
from reeltally.sources.keyed import KeyedTable
from reeltally.sources.scratch import Workspace
from reeltally.sources.versions import Version, VersionedFolder

# Sum scores as decimals so that retracting a vote leaves no floating-point error.
_DECIMAL_TYPE = "DECIMAL(38, 17)"
_METRIC_TYPES = {
    "vote_count": "BIGINT",
    "vote_sum": _DECIMAL_TYPE,
    "withdrawn_count": "BIGINT",
}


class VoteScores:
    """Current votes and their per-movie totals, stored as two tables in a versioned folder.

    Each update looks up only the affected votes and movies, subtracts the previous votes from the
    totals and adds the resulting ones. Changes may arrive in any order.
    """

    def __init__(self, store: VersionedFolder) -> None:
        metrics_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in _METRIC_TYPES.items()
        )
        schema = f"movie_id BIGINT, {metrics_ddl}, version BIGINT"
        self._votes = latest_votes_table(store)
        self._scores = KeyedTable(store, "scores", schema, ["movie_id"], ["version"])

    def apply(self, version: Version, changes: DataFrame) -> None:
        """Apply valid vote inserts, updates and withdrawals to both tables as part of `version`."""
        valid_changes = changes.filter(is_valid_change()).select(*VOTE_CHANGE_COLUMNS)
        with Workspace(changes.sparkSession) as workspace:
            incoming = self._votes.offer(version, valid_changes)
            old_votes = workspace.save(self._votes.read(keys=incoming))
            combined = old_votes.unionByName(incoming)
            new_votes = (
                incoming if old_votes.isEmpty() else self._votes.resolve(combined)
            )
            scores = (
                self._scores.read(keys=incoming.select("movie_id").distinct())
                .drop("version")
                .unionByName(_compute_vote_deltas(new_votes, sign=1))
                .unionByName(_compute_vote_deltas(old_votes, sign=-1))
                .groupBy("movie_id")
                .agg(*[F.sum(name).alias(name) for name in _METRIC_TYPES])
                .withColumn("version", F.lit(version.number).cast("bigint"))
            )
            self._scores.upsert(version, scores)

    def read(self, as_of: Version | None = None) -> DataFrame:
        """Return each movie's `vote_count`, `vote_sum` and `withdrawn_count`."""
        return self._scores.read(as_of=as_of).drop("version")


def _compute_vote_deltas(votes: DataFrame, sign: int) -> DataFrame:
    is_withdrawn = F.col("withdrawn")
    return votes.select(
        "movie_id",
        F.when(is_withdrawn, 0).otherwise(sign).alias("vote_count"),
        F.when(is_withdrawn, 0)
        .otherwise(F.col("rating") * sign)
        .cast(_DECIMAL_TYPE)
        .alias("vote_sum"),
        F.when(is_withdrawn, sign).otherwise(0).alias("withdrawn_count"),
    )
