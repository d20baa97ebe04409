"""Exact set similarity join using prefix filtering.

Each set's items are sorted by ascending frequency. If two sets overlap enough, their first shared
item, their second and so on must appear early in both lists (Xiao, Wang, Lin and Yu, "Efficient
similarity joins for near duplicate detection", WWW 2008). Sets are blocked by size class and a
candidate first shared item, and oversized blocks are split on the next item. Frequent items sort
last in every list, so they rarely become blocking keys.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    call_function,
    col,
    collect_list,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lendlake.operators.blocking import DEFAULT_PAIR_BUDGET, PairBudget, candidate_pairs
from lendlake.operators.scans import OrderedGroups, sum_before
from lendlake.operators.sets import SetFamily
from lendlake.sources.scratch import materialize

# Sets are compared in slices of roughly 2**SLICE_BITS items.
SLICE_BITS = 10


def similar_sets(
    family: SetFamily,
    threshold: Fraction,
    min_size: int,
    *,
    budget: PairBudget = DEFAULT_PAIR_BUDGET,
    slice_bits: int = SLICE_BITS,
) -> DataFrame:
    """Return `(a, b, shared, either)` for set ID pairs with Jaccard similarity >= `threshold`.

    `shared` and `either` are the intersection and union sizes. Only sets with at least `min_size`
    items are compared, and each pair appears once.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and at most at 1")
    bounds = _Bounds(threshold, min_size)
    entries = family.entries.filter(col("set_size") >= min_size)
    # Items unique to one set count toward positions but can never be shared.
    ranked_items = materialize(
        OrderedGroups.of(entries, ["set_id"], ["item_size", "item_id"])
        .scan(before=sum_before(lit(1)))
        .filter(col("item_size") > 1)
        .select("set_id", "set_size", "item_id", (col("before") + 1).alias("position"))
    )
    # Pairs are matched in the smaller set's size class, so replicate each set to smaller classes.
    size_classes = sequence(
        _size_class(bounds.least_partner()), _size_class(col("set_size"))
    )
    items_by_class = ranked_items.withColumn("size_class", explode(size_classes))

    def split_blocks(oversized: DataFrame) -> DataFrame:
        prefix_end = col("item.position").alias("after")
        prefixes = oversized.select(
            "block", "size_class", "item.set_id", "item.depth", prefix_end
        )
        return bounds.file(
            prefixes.join(ranked_items, "set_id").filter("position > after")
        )

    initial_blocks = bounds.file(
        items_by_class.withColumns({"block": col("size_class"), "depth": lit(0)})
    )
    a, b = col("a"), col("b")
    max_suffix_overlap = least(a.set_size - a.position, b.set_size - b.position)
    candidates = materialize(
        candidate_pairs(initial_blocks, split_blocks, budget)
        .filter((a < b) & (a.set_id != b.set_id))
        .filter(a.depth + max_suffix_overlap >= bounds.overlap(a.set_size + b.set_size))
        .select(
            a.set_id.alias("a"),
            b.set_id.alias("b"),
            _size_class(a.set_size).alias("size_class"),
            (a.set_size + b.set_size).alias("sizes"),
        )
        .distinct()
    )
    min_overlap = bounds.overlap(col("sizes"))
    union_size = (col("sizes") - col("shared")).alias("either")
    return _verify_candidates(
        candidates, items_by_class, min_overlap, slice_bits
    ).select("a", "b", "shared", union_size)


def _size_class(size: Column) -> Column:
    """Return floor(log2(`size`))."""
    return length(F.bin(size)) - 1


def _power_of_two(exponent: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), exponent)


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    dividend = count * fraction.numerator + (fraction.denominator - 1)
    return call_function("div", dividend, lit(fraction.denominator))


@dataclass(frozen=True)
class _Bounds:
    """Integer bounds on set sizes and item positions, derived from the similarity threshold."""

    threshold: Fraction
    min_size: int

    def overlap(self, total_size: Column) -> Column:
        """Return the minimum overlap required of two sets whose sizes sum to `total_size`."""
        return _ceil_fraction(total_size, self.threshold / (1 + self.threshold))

    def least_partner(self) -> Column:
        """Return the minimum size of a set that can be similar to this row's set."""
        return greatest(
            _ceil_fraction(col("set_size"), self.threshold), lit(self.min_size)
        )

    def file(self, df: DataFrame) -> DataFrame:
        """Extend each row's `block` key, which encodes `depth` shared items, with its item."""
        size = col("set_size")
        size_class = col("size_class")
        depth = col("depth") + 1
        class_min_size = greatest(_power_of_two(size_class), lit(self.min_size))
        max_overlap = depth + size - col("position")
        slack = max_overlap - self.overlap(
            size + greatest(class_min_size, self.least_partner())
        )
        can_be_smaller = (size_class == _size_class(size)) & (
            max_overlap >= self.overlap(size * 2)
        )
        needs_more_overlap = depth < self.overlap(class_min_size * 2)
        return df.filter(slack >= 0).select(
            xxhash64("block", "item_id").alias("block"),
            struct(size, "set_id", "position", depth.alias("depth")).alias("item"),
            can_be_smaller.alias("home"),
            when(needs_more_overlap, slack + 1).otherwise(0).alias("fanout"),
            size_class,
        )


def _verify_candidates(
    candidates: DataFrame,
    items_by_class: DataFrame,
    min_overlap: Column,
    slice_bits: int,
) -> DataFrame:
    """Keep the pairs that meet `min_overlap`, intersecting per slice to keep arrays small."""
    num_slices = _power_of_two(greatest(col("size_class") - slice_bits, lit(0)))
    slices = materialize(
        items_by_class.withColumn("slice", pmod(xxhash64("item_id"), num_slices))
        .groupBy("set_id", "size_class", "slice")
        .agg(collect_list("item_id").alias("items"))
    )
    return (
        candidates.join(
            slices.toDF("a", "size_class", "slice", "items_a"), ["a", "size_class"]
        )
        .join(
            slices.toDF("b", "size_class", "slice", "items_b"),
            ["b", "size_class", "slice"],
        )
        .withColumn("shared", F.size(array_intersect("items_a", "items_b")))
        .filter((num_slices > 1) | (col("shared") >= min_overlap))
        .groupBy("a", "b", "sizes")
        .agg(F.sum("shared").alias("shared"))
        .filter(col("shared") >= min_overlap)
    )
