"""Exact co-occurrence counts for item pairs that appear together in multiple sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    lit,
    posexplode,
    size,
    sort_array,
)

from lendlake.operators.blocking import pairs_in_tiles
from lendlake.operators.joins import join_aggregates
from lendlake.operators.ranking import top_n_per_group
from lendlake.operators.sets import SetFamily
from lendlake.sources.scratch import materialize

LARGE_SET_THRESHOLD = 128


def frequent_pairs(
    family: SetFamily, min_support: int, large_set: int = LARGE_SET_THRESHOLD
) -> DataFrame:
    """Return `(a, b, shared)` for item ids `a < b` that co-occur in at least `min_support` sets.

    Infrequent items are pruned first. Sets of up to `large_set` items are then counted directly,
    at a bounded cost per item. Prefix filtering avoids pairing most larger sets: a qualifying pair
    must share a set that is not among either item's `min_support - 1` largest, so those sets are
    deferred and only checked for candidate pairs found in other sets.
    """
    entries = family.entries.filter(
        (col("item_size") >= min_support) & (col("set_size") > 1)
    )
    small_sets = entries.filter(col("set_size") <= large_set)
    if family.largest_set <= large_set:
        return _count_pairs(_explode_pairs(small_sets)).filter(
            col("shared") >= min_support
        )

    large_sets = entries.filter(col("set_size") > large_set)
    largest_first = [desc("set_size"), "set_id"]
    deferred = materialize(
        top_n_per_group(large_sets, ["item_id"], largest_first, min_support - 1)
    )
    prefix_entries = materialize(
        large_sets.join(deferred, ["set_id", "item_id"], "left_anti")
    )
    candidates = _count_pairs(
        _explode_pairs(small_sets).union(_generate_tiled_pairs(prefix_entries))
    )
    return _add_deferred_set_counts(candidates, deferred, large_sets, min_support)


def _explode_pairs(small_sets: DataFrame) -> DataFrame:
    items = col("items")
    return (
        small_sets.groupBy("set_id")
        .agg(sort_array(collect_list("item_id")).alias("items"))
        .select(items, posexplode(items).alias("index", "a"))
        .select("a", explode(F.slice(items, col("index") + 2, size(items))).alias("b"))
    )


def _generate_tiled_pairs(kept: DataFrame) -> DataFrame:
    with_counts = join_aggregates(kept, kept.groupBy("set_id").count(), "set_id")
    entries = with_counts.select(
        col("set_id").alias("block"), col("item_id").alias("item"), "count"
    )
    return pairs_in_tiles(entries, entries, col("count"), col("count")).filter("a < b")


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(count("*").alias("shared"))


def _add_deferred_set_counts(
    found: DataFrame, deferred: DataFrame, large_sets: DataFrame, min_support: int
) -> DataFrame:
    """Add shared sets deferred by either item to each pair's count and apply `min_support`."""
    deferred_by_item = deferred.groupBy("item_id").agg(collect_list("set_id"))
    for side in "ab":
        found = join_aggregates(
            found, deferred_by_item.toDF(side, f"aside_{side}"), side, "left"
        )
    empty_array = array().cast("array<long>")
    deferred_ids = array_union(
        coalesce("aside_a", empty_array), coalesce("aside_b", empty_array)
    )
    candidates = found.filter(col("shared") + size(deferred_ids) >= min_support).select(
        "a", "b", "shared", explode_outer(deferred_ids).alias("set_id")
    )
    for side in "ab":
        membership = large_sets.select(
            "set_id", col("item_id").alias(side), lit(True).alias(f"has_{side}")
        )
        candidates = candidates.join(membership, ["set_id", side], "left")
    return (
        candidates.groupBy("a", "b")
        .agg((F.max("shared") + count_if(col("has_a") & col("has_b"))).alias("shared"))
        .filter(col("shared") >= min_support)
    )
