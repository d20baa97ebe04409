"""Join helpers that limit skew and memory use on large tables."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from lendlake.session import shuffle_partitions
from lendlake.sources.scratch import materialize_with_metrics

# Minimum row count that justifies a separate task.
_TASK_ROWS = 20_000

# A hash table with this many rows of ids and numbers takes a few tens of megabytes.
_BROADCAST_ROWS = 200_000

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 19


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the side that grows with the loans, so that it can spill.

    Spark estimates size from compressed files, which greatly underestimates a column of ids.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and hint a broadcast or sort-merge join by its row count."""
    materialized, row_count = materialize_with_metrics(df, count("*"))
    return (
        broadcast(materialized)
        if row_count <= _BROADCAST_ROWS
        else never_broadcast(materialized)
    )


def join_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `aggregates`, which has one row per key, using null-safe equality.

    This replaces a window over the keys, which would send all rows of a hot key to one task.
    Spark splits a skewed join only if the join shuffles both sides itself and nothing downstream
    relies on its partitioning. A plain join with an aggregate reuses the aggregate's shuffle and
    is never split; the null-safe comparison partitions differently, so both conditions hold.
    """
    keys = [keys] if isinstance(keys, str) else keys
    key_aliases = {key: f"figures_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(aggregates.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of `key`, deduplicating map-side before the shuffle."""
    return df.select(key).filter(col(key).isNotNull()).distinct()


def apply_bloom_filter(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in `lookup`, plus some false positives, without shuffling `df`.

    Use this before an exact join between a large table and a batch that is too large to broadcast.
    With five million keys, the Bloom filter's false positive rate is about 1 in 15. The key must
    have the same type on both sides. Null keys are never added to the filter.
    """
    key_hash = xxhash64(key)
    word_idx = shiftright(key_hash, 32).bitwiseAND(_BLOOM_FILTER_WORDS - 1)
    one = lit(1).cast("long")
    a, b, c = (
        call_function("shiftleft", one, _extract_six_bits(key_hash, i))
        for i in range(3)
    )
    bitmask = a.bitwiseOR(b).bitwiseOR(c)
    bloom_filter = (
        lookup.dropna(subset=key)
        .groupBy(word_idx.alias("sieve_word"))
        .agg(bit_or(bitmask).alias("sieve_bits"))
    )
    conditions = [
        word_idx == col("sieve_word"),
        bitmask.bitwiseAND(bitwise_not("sieve_bits")) == 0,
    ]
    return df.join(broadcast(bloom_filter), conditions, "left_semi")


def _extract_six_bits(value: Column, chunk_idx: int) -> Column:
    return shiftright(value, 6 * chunk_idx).bitwiseAND(63).cast("int")


def flag_matching_keys(
    df: DataFrame, lookup: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add `flag_column`, true if the row's key exists in `lookup`. Null keys never match."""
    lookup_keys = distinct_keys(lookup, key).withColumn(flag_column, lit(True))
    return join_aggregates(df, lookup_keys, key, "left").withColumn(
        flag_column, col(flag_column).isNotNull()
    )


@contextmanager
def repeated_join(
    table: DataFrame, row_count: int, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Partition, sort and cache a materialized table, and yield a reusable inner join function.

    A key with more than half a partition's worth of rows is salted across several buckets, and the
    other side's row is replicated to each. Lost cached partitions are recomputed from the table.
    """
    num_partitions = min(
        shuffle_partitions(table.sparkSession), row_count // _TASK_ROWS + 1
    )
    rows_per_salt = max(math.ceil(row_count / num_partitions / 2), _TASK_ROWS)
    salt_counts = table.groupBy(key).agg(
        ceil(count("*") / rows_per_salt).alias("lanes")
    )
    hot_keys, hot_key_count = materialize_with_metrics(
        salt_counts.filter(col("lanes") > 1), count("*")
    )
    num_salts = coalesce("lanes", lit(1))
    join_keys = [key, "lane"] if hot_key_count else [key]

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        if not hot_key_count:
            return df
        # Safe to broadcast: there are at most two hot keys per partition.
        return (
            df.join(broadcast(hot_keys), key, "left")
            .withColumn("lane", salt)
            .drop("lanes")
        )

    row_salt = pmod(xxhash64(*table.columns), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    cached = (
        add_salt(table, row_salt)
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
    )
    cached.persist()
    try:
        yield lambda other: cached.join(add_salt(other, all_salts), join_keys).drop(
            "lane"
        )
    finally:
        cached.unpersist()
