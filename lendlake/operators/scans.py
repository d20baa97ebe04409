"""Running aggregates (prefix scans) over ordered groups of any size.

A window over `partitionBy(key).orderBy(...)` sorts all rows of a key in one task. This module
range-partitions rows by (key, order) into chunks of roughly equal size, so a skewed key spans many
chunks. Each chunk is scanned independently, then joined with the partial aggregates from the other
chunks of the same key.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from lendlake.operators.joins import join_aggregates
from lendlake.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class RunningAggregate:
    """Defines how to scan rows, aggregate a chunk, and merge in results from other chunks."""

    value: Column
    scan: Callable[[Column], Column]
    sum_up: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    backwards: bool = False

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        direction = desc if self.backwards else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return self.scan(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def sum_before(value: Column) -> RunningAggregate:
    """Sum `value` over the preceding rows of the group, or return 0 if there are none."""
    return RunningAggregate(
        value,
        scan=F.sum,
        sum_up=lambda value, _: F.sum(value),
        merge=lambda local, carry: zeroifnull(local) + zeroifnull(carry),
    )


def last_before(value: Column) -> RunningAggregate:
    """Find the last non-null `value` in the preceding rows of the group."""
    return _nearest_non_null(value, max_by, backwards=False)


def first_after(value: Column) -> RunningAggregate:
    """Find the first non-null `value` in the following rows of the group."""
    return _nearest_non_null(value, min_by, backwards=True)


def _nearest_non_null(
    value: Column, agg_func: Callable, backwards: bool
) -> RunningAggregate:
    return RunningAggregate(
        value,
        scan=lambda value: last(value, ignorenulls=True),
        sum_up=lambda value, sort_key: agg_func(
            value, when(value.isNotNull(), sort_key)
        ),
        merge=coalesce,
        backwards=backwards,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys`, ordered by `order` and range-partitioned into chunks.

    The scan order of rows that tie on `order` is nondeterministic.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    chunks: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Self:
        """Partition the rows into chunks, materialized so that task retries see the same chunks."""
        chunked = rows.repartitionByRange(*keys, *order_by).withColumn(
            "chunk", spark_partition_id()
        )
        chunked, max_chunk_id = materialize_with_metrics(chunked, F.max("chunk"))
        return cls(chunked, keys, order_by, chunks=(max_chunk_id or 0) + 1)

    def scan(self, **aggs: RunningAggregate) -> DataFrame:
        """Return the rows with one additional column per running aggregate."""
        return self._scan(aggs).drop("chunk")

    def keep(self, condition: Column, **aggs: RunningAggregate) -> Self:
        """Filter the rows by a condition on running aggregates, preserving the grouping."""
        filtered = self._scan(aggs).filter(condition).drop(*aggs)
        return replace(
            self, rows=materialize(filtered) if self.chunks > 1 else filtered
        )

    def _scan(self, aggs: dict[str, RunningAggregate]) -> DataFrame:
        chunk_keys = [*self.keys, "chunk"]
        carry_aggs = {f"far_{name}": agg for name, agg in aggs.items()}
        # Use one task per chunk; hash partitioning could colocate the chunks of a skewed key.
        scanned = self.rows.repartitionById(self.chunks, "chunk").withColumns(
            {
                name: agg.over(agg.value, chunk_keys, self.order)
                for name, agg in aggs.items()
            }
        )
        if self.chunks > 1:
            # Only a chunk's first and last keys can span chunks, so the broadcast has at most two
            # rows per chunk.
            carry_df = broadcast(self._from_other_chunks(carry_aggs))
            scanned = join_aggregates(scanned, carry_df, chunk_keys, "left")
        else:
            scanned = scanned.withColumns(dict.fromkeys(carry_aggs, lit(None)))
        merged = {
            name: agg.merge(col(name), col(f"far_{name}")) for name, agg in aggs.items()
        }
        return scanned.withColumns(merged).drop(*carry_aggs)

    def _from_other_chunks(self, aggs: dict[str, RunningAggregate]) -> DataFrame:
        """Compute the partial aggregates carried into each chunk of a key that spans chunks."""
        sort_key = struct(*self.order)
        carry_cols = {
            name: agg.over(col(name), self.keys, ["chunk"])
            for name, agg in aggs.items()
        }
        return (
            self._at_the_edges()
            .groupBy(*self.keys, "chunk")
            .agg(
                *(
                    agg.sum_up(agg.value, sort_key).alias(name)
                    for name, agg in aggs.items()
                )
            )
            .withColumns(carry_cols)
            .dropna("all", subset=list(aggs))
        )

    def _at_the_edges(self) -> DataFrame:
        """Return the rows for each chunk's first and last keys; no other key can span chunks."""
        if not self.keys:
            return self.rows
        key = struct(*self.keys)
        bounds = self.rows.groupBy("chunk").agg(
            array(F.min(key), F.max(key)).alias("edge_keys")
        )
        return self.rows.join(broadcast(bounds), "chunk").filter(
            array_contains("edge_keys", key)
        )
