"""A persisted table with one row per key, where upsert cost is roughly proportional to its size."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.key_filter import (
    KEYS_PER_WORD,
    MOST_WORDS,
    split_by_bloom_filter,
)
from reeltally.operators.ordering import greatest_per_key
from reeltally.operators.skew import fits_broadcast, find_hot_keys
from reeltally.session import estimated_bytes, input_bytes
from reeltally.sources.filesystem import child_names
from reeltally.sources.versions import Version, VersionedFolder

_BUCKET_COLUMN = "key_bucket"


class _Layer(NamedTuple):
    """Rows upserted from version `since` onward. The bucket count is a power of two."""

    since: int
    buckets: int
    path: str


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the row with the highest `precedence` for each key.

    An upsert writes only the incoming rows, as a new layer. Beyond `most_pending` layers, the
    newest are compacted with layers of similar size, so a large layer is rewritten only once newer
    data reaches half its size. Layers are hash-partitioned by key into buckets of about
    `bucket_bytes`, and a lookup reads only the buckets that its keys hash to. Every version must
    include an upsert, even an empty one.
    """

    folder: VersionedFolder
    name: str
    schema: str
    key: Sequence[str]
    precedence: Sequence[str]
    most_pending: int = 8
    bucket_bytes: int = 16 << 20

    def read(
        self, keys: DataFrame | None = None, as_of: Version | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered to `keys`, which should be materialized."""
        layers = self._layers(as_of or self.folder.newest())
        df = self._rows(layers, keys)
        if keys is not None:
            df = self._matching(df, keys.select(*self.key))
        return self.resolve(df) if len(layers) > 1 else df

    def resolve(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the row with the highest precedence."""
        return greatest_per_key(df, self.key, self.precedence)

    def offer(
        self, version: Version, df: DataFrame, compact: bool = False
    ) -> DataFrame:
        """Deduplicate by key and upsert. A large initial load is shuffled only once."""
        num_buckets = 1 if version.number else self._bucket_count(input_bytes(df))
        if num_buckets == 1:
            return self.upsert(version, self.resolve(df), compact)
        if not find_hot_keys(df, self.key).isEmpty():
            df = self.resolve(df)
        self._write_merged(version, version.number, num_buckets, df)
        return self.read(as_of=version)

    def upsert(
        self, version: Version, df: DataFrame, compact: bool = False
    ) -> DataFrame:
        """Upsert rows with unique keys as part of a version, and return them as stored.

        `compact` forces a full compaction of all layers.
        """
        stored_df = version.write(f"{self.name}/changes", df)
        total_bytes = estimated_bytes(stored_df)
        new_layer, *older_layers = self._layers(version)
        to_merge = [new_layer]
        if compact or len(older_layers) > self.most_pending:
            for layer in older_layers:
                layer_bytes = estimated_bytes(self._rows([layer]))
                if layer_bytes > 2 * total_bytes and not compact:
                    break
                to_merge.append(layer)
                total_bytes += layer_bytes

        num_buckets = self._bucket_count(total_bytes)
        if len(to_merge) > 1 or num_buckets > 1:
            self._write_merged(
                version, to_merge[-1].since, num_buckets, self._rows(to_merge)
            )
        return stored_df

    def _matching(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Semi-join on `keys`. If they can't be broadcast, a Bloom filter reduces the shuffle."""
        key_types_match = keys.dtypes == df.select(*self.key).dtypes
        is_larger = estimated_bytes(df) > 2 * estimated_bytes(keys)
        if key_types_match and is_larger and not fits_broadcast(keys):
            num_words = min(keys.count() // KEYS_PER_WORD + 1, MOST_WORDS)
            df, _ = split_by_bloom_filter(df, keys, self.key, num_words)
        return df.join(keys, list(self.key), "left_semi").select(*df.columns)

    def _write_merged(
        self, version: Version, since: int, num_buckets: int, df: DataFrame
    ) -> None:
        """Deduplicate and write one bucket per task. The input must not contain hot keys."""
        bucketed_df = df.withColumn(
            _BUCKET_COLUMN, self._bucket(num_buckets).cast("int")
        )
        bucketed_df = bucketed_df.repartitionById(num_buckets, _BUCKET_COLUMN)
        path = version.path(f"{self.name}/merged_{since}_{num_buckets}")
        deduped_df = greatest_per_key(
            bucketed_df, [_BUCKET_COLUMN, *self.key], self.precedence
        )
        deduped_df.write.partitionBy(_BUCKET_COLUMN).parquet(path)

    def _bucket_count(self, size_bytes: int) -> int:
        return 1 << (size_bytes // self.bucket_bytes).bit_length()

    def _layers(self, version: Version | None) -> list[_Layer]:
        """Return the layers that make up the table as of a version, newest first."""
        layers = []
        while version:
            # A version's merged layer, if it has one, includes its changes and sorts after them.
            name = child_names(self.folder.spark, version.path(self.name))[-1]
            since, num_buckets = map(int, name.split("_")[1:] or (version.number, 1))
            layers.append(
                _Layer(since, num_buckets, version.path(f"{self.name}/{name}"))
            )
            version = self.folder.version(since - 1)
        return layers

    def _rows(self, layers: list[_Layer], keys: DataFrame | None = None) -> DataFrame:
        """Read and union the layers, pruning buckets that none of the `keys` hash to."""
        max_buckets = max((layer.buckets for layer in layers), default=1)
        bucket_ids = None
        if keys is not None and max_buckets > 1:
            bucket_ids = [
                row[0]
                for row in keys.select(self._bucket(max_buckets)).distinct().collect()
            ]

        dfs = [self.folder.read([], self.schema)]
        for layer in layers:
            paths = [layer.path]
            if bucket_ids is not None and layer.buckets > 1:
                bucket_dirs = {
                    f"{_BUCKET_COLUMN}={bucket % layer.buckets}"
                    for bucket in bucket_ids
                }
                existing_dirs = bucket_dirs.intersection(
                    child_names(self.folder.spark, layer.path)
                )
                paths = [f"{layer.path}/{name}" for name in sorted(existing_dirs)]
            dfs.append(self.folder.read(paths, self.schema).drop(_BUCKET_COLUMN))
        return reduce(DataFrame.unionByName, dfs)

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(num_buckets))
