"""Candidate pair generation using blocking to avoid all-pairs comparison within a group.

Items are assigned to blocks so that every true match shares a block. A block that would produce
too many pairs is repeatedly split on additional keys, until pairing costs no more than another
split. Splitting is lossless, so the candidates still include every true match.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lendlake.operators.joins import join_aggregates
from lendlake.session import shuffle_partitions, union_all
from lendlake.sources.scratch import materialize_with_metrics

# Approximate maximum number of rows per join key on each side of the pair join.
TILE_ROWS = 512


class PairBudget(NamedTuple):
    """Limits on the number of pairs a block may produce before it is split.

    Blocks with up to `per_block` pairs are never worth another pass. `per_entry` is the approximate
    cost of assigning one entry to a sub-block, measured in pair comparisons.
    """

    per_block: int = 10_000
    per_entry: int = 8


DEFAULT_PAIR_BUDGET = PairBudget()


def candidate_pairs(
    entries: DataFrame,
    split_blocks: Callable[[DataFrame], DataFrame],
    budget: PairBudget,
) -> DataFrame:
    """Pair each `home` entry (`a`) with every entry in its final block (`b`).

    `entries` has the columns `block`, `item`, `home` and `fanout`. `fanout` is the number of entries
    `split_blocks` would produce from the row, or 0 if its block cannot be split. `split_blocks`
    maps the entries of oversized blocks to sub-block entries with the same columns.
    """
    home_count = col("homes")
    block_size = col("block_size")
    fanout = col("block_fanout")
    max_pairs = greatest(lit(budget.per_block), fanout * budget.per_entry)
    is_oversized = (fanout > 0) & (home_count.cast("double") * block_size > max_pairs)
    final_dfs, max_block_size = [], 0
    while True:
        block_stats = (
            entries.groupBy("block")
            .agg(
                count_if("home").alias("homes"),
                count("*").alias("block_size"),
                F.sum("fanout").alias("block_fanout"),
            )
            .filter((home_count > 0) & (block_size > 1))
            .select("block", home_count, block_size, is_oversized.alias("crowded"))
        )
        entries_with_stats, any_oversized, pass_max_size = materialize_with_metrics(
            join_aggregates(entries, block_stats, "block"),
            F.max("crowded"),
            F.max(when(~col("crowded"), block_size)),
        )
        final_dfs.append(
            entries_with_stats.filter(~col("crowded")).select(
                "block", "item", "home", home_count, block_size
            )
        )
        max_block_size = max(max_block_size, pass_max_size or 0)
        if not any_oversized:
            break
        entries = split_blocks(
            entries_with_stats.filter("crowded").select(*entries.columns)
        )

    final_entries = union_all(final_dfs)
    if max_block_size <= TILE_ROWS:
        return _join_pairs(final_entries.filter("home"), final_entries, ["block"])
    return pairs_in_tiles(
        final_entries.filter("home"), final_entries, home_count, block_size
    )


def pairs_in_tiles(
    left: DataFrame, right: DataFrame, left_size: Column, right_size: Column
) -> DataFrame:
    """Pair the `item`s of both sides on `block`, salting large blocks to spread them across tasks.

    Adaptive query execution detects skew from join input size, so it misses small blocks that
    produce many pairs. `left_size` and `right_size` give the block's row count on each side.
    """

    def add_salt(
        df: DataFrame,
        salt_col: str,
        size: Column,
        other_salt_col: str,
        other_size: Column,
    ):
        return (
            df.withColumn(salt_col, pmod(xxhash64("item"), ceil(size / TILE_ROWS)))
            .withColumn(
                other_salt_col,
                explode(sequence(lit(0), ceil(other_size / TILE_ROWS) - 1)),
            )
            .repartition(shuffle_partitions(df.sparkSession), *join_keys)
        )

    join_keys = ["block", "tile_row", "tile_column"]
    return _join_pairs(
        add_salt(left, "tile_row", left_size, "tile_column", right_size),
        add_salt(right, "tile_column", right_size, "tile_row", left_size).hint("merge"),
        join_keys,
    )


def _join_pairs(left: DataFrame, right: DataFrame, join_keys: list[str]) -> DataFrame:
    return (
        left.select(*join_keys, col("item").alias("a"))
        .join(right.select(*join_keys, col("item").alias("b")), join_keys)
        .select("a", "b")
    )
