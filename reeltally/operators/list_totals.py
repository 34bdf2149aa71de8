"""Streaming aggregation over array elements, for cases where most groups are filtered out.

Exploding and grouping would build a hash table of every group in a task, only to keep a few.
Instead, Spark shuffles whole arrays and sorts them by key. Each task then streams through its keys
in Arrow batches, keeping aggregation state only for the current key.
"""

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce
from typing import Literal, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reeltally.session import shuffle_partitions

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Measure(NamedTuple):
    """The sum, min or max of a product of columns. A sum without factors is a count."""

    combine: Literal["sum", "min", "max"]
    factors: Sequence[str] = ()

    def of_rows(self) -> Column:
        """Return the aggregate expression for exploded rows, one per array element."""
        product = reduce(lambda acc, name: acc * F.col(name), self.factors, F.lit(1))
        return F.call_function(self.combine, product)

    def of_totals(self, name: str) -> Column:
        """Return the aggregate expression that merges the partial totals in column `name`."""
        return F.call_function(self.combine, F.col(name)).alias(name)


class ItemEncoding(NamedTuple):
    """An encoding of several values per item. `decode` unpacks items into columns of `types`."""

    types: Mapping[str, str]
    decode: Callable[[pa.Array], Mapping[str, pa.Array]]


def collect_lists(df: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` and collect the other columns into parallel arrays. Groups must be small."""
    value_cols = df.drop(*keys).columns
    entries = F.collect_list(F.struct(*value_cols))
    return df.groupBy(*keys).agg(*[entries[name].alias(name) for name in value_cols])


def explode_and_aggregate(
    df: DataFrame, keys: Sequence[str], item: str, measures: Mapping[str, Measure]
) -> DataFrame:
    """Explode the arrays and compute `measures` per key and `item` with a regular aggregation.

    `item` and any other array columns must be parallel. Scalar columns repeat for each element.
    """
    array_cols = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    exploded = df.select(
        *df.drop(*array_cols).columns, F.inline(F.arrays_zip(*array_cols))
    )
    aggs = [measure.of_rows().alias(name) for name, measure in measures.items()]
    return exploded.groupBy(*keys, item).agg(*aggs)


def aggregate_and_filter(
    df: DataFrame,
    keys: Sequence[str],
    item: str,
    measures: Mapping[str, Measure],
    select: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    """Aggregate like `explode_and_aggregate`, filtering each key's complete totals with `select`.

    Nulls are not supported. Each key is processed in one task, so salt hot keys beforehand.
    """
    # Pin the partition count: the arrays expand into far more work than their size suggests.
    partitioned = df.repartition(shuffle_partitions(df.sparkSession), *keys)
    return selected_totals_in_place(partitioned, keys, item, measures, select)


def selected_totals_in_place(
    df: DataFrame,
    keys: Sequence[str],
    item: str,
    measures: Mapping[str, Measure],
    select: Callable[[pa.Table], pa.Table],
    encoding: ItemEncoding | None = None,
) -> DataFrame:
    """Aggregate like `aggregate_and_filter`, for input that is already partitioned by key."""
    types, decode = encoding or ({}, lambda _: {})
    placeholders = {
        name: F.lit(None).cast(f"array<{dtype}>") for name, dtype in types.items()
    }
    schema = explode_and_aggregate(
        df.withColumns(placeholders), keys, item, measures
    ).schema
    aggregate_partition = partial(
        _aggregate_batches,
        keys=keys,
        item=item,
        measures=measures,
        select=select,
        decode=decode,
    )
    return df.sortWithinPartitions(*keys).mapInArrow(aggregate_partition, schema)


def _aggregate_batches(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    item: str,
    measures: Mapping[str, Measure],
    select: Callable[[pa.Table], pa.Table],
    decode: Callable[[pa.Array], Mapping[str, pa.Array]],
) -> Iterator[pa.RecordBatch]:
    """Aggregate sorted batches, buffering the last key since it may continue in the next batch."""
    buffer: list[pa.Table] = []
    for batch in batches:
        buffer.append(_entries(batch, keys, item, measures, decode))
        # Merging only once the buffer doubles keeps the work linear when a key spans many batches.
        if sum(map(len, buffer)) >= 2 * len(buffer[0]):
            totals = _merge_partial_totals(buffer, [*keys, item], measures)
            is_last_key = reduce(
                pc.and_, [pc.equal(totals[key], batch[key][-1]) for key in keys]
            )
            yield from select(totals.filter(pc.invert(is_last_key))).to_batches()
            buffer = [totals.filter(is_last_key)]
    if buffer:
        yield from select(
            _merge_partial_totals(buffer, [*keys, item], measures)
        ).to_batches()


def _entries(
    batch: pa.RecordBatch,
    keys: Sequence[str],
    item: str,
    measures: Mapping[str, Measure],
    decode: Callable[[pa.Array], Mapping[str, pa.Array]],
) -> pa.Table:
    indices = pc.list_parent_indices(batch[item])
    columns = {
        name: (
            column.flatten() if pa.types.is_list(column.type) else column.take(indices)
        )
        for name, column in zip(batch.column_names, batch.columns, strict=True)
    }
    columns |= decode(columns[item])
    entries = {name: columns[name] for name in (*keys, item)}
    for name, measure in measures.items():
        factors = [columns[factor] for factor in measure.factors] or [
            pa.repeat(1, len(indices))
        ]
        entries[name] = reduce(pc.multiply, factors)
    return pa.table(entries)


def _merge_partial_totals(
    tables: list[pa.Table], keys: list[str], measures: Mapping[str, Measure]
) -> pa.Table:
    groups = pa.concat_tables(tables).group_by(keys, use_threads=False)
    totals = groups.aggregate(
        [(name, measure.combine) for name, measure in measures.items()]
    )
    return totals.rename_columns([*keys, *measures])
