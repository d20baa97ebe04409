"""Exact string similarity join with an edit distance threshold.

If a string is split into k + 1 segments, k edits leave one segment intact with a bounded shift
(Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Strings are first blocked by group and length.
An oversized block is subdivided by such a segment, which is then removed from its strings so the
step can repeat on the remainder. A phrase common to many titles thus never creates a large block.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    reverse,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from lendlake.functions.text import common_prefix_length
from lendlake.operators.blocking import DEFAULT_PAIR_BUDGET, PairBudget, candidate_pairs
from lendlake.operators.joins import join_aggregates


def edit_distance_self_join(
    texts: DataFrame, max_edits: int, budget: PairBudget = DEFAULT_PAIR_BUDGET
) -> DataFrame:
    """Find all pairs of rows in the same `group` whose `text` is at most `max_edits` edits apart.

    Rows must be distinct, and both columns must be non-null. Each pair is returned once, with the
    rows as structs `a` and `b` and their edit `distance`.
    """
    length, width = F.length("text"), col("width")
    # Index each string in the block for its own length (`home`) and probe slightly shorter lengths.
    widths = sequence(greatest(length - max_edits, lit(0)), length)
    entries = texts.withColumn("width", explode(widths)).select(
        xxhash64("group", width).alias("block"),
        struct(length.alias("length"), *texts.columns).alias("item"),
        (width == length).alias("home"),
        col("text").alias("rest"),
        width,
    )
    fanout = when(width > max_edits, len(_segment_shifts(max_edits, 0))).otherwise(0)
    pairs = candidate_pairs(
        entries.withColumn("fanout", fanout),
        lambda oversized: _block_by_segment(
            _trim_common_affixes(oversized), max_edits
        ).withColumn("fanout", fanout),
        budget,
    )
    return (
        pairs.filter((col("a.group") == col("b.group")) & (col("a") < col("b")))
        .withColumn("distance", levenshtein("a.text", "b.text", max_edits).cast("long"))
        .filter(col("distance") >= 0)
        .distinct()
    )


def _segment_shifts(max_edits: int, length_diff: int) -> list[tuple[int, int]]:
    """List the (segment, shift) pairs where a longer string may match a shorter one's segment."""
    return [
        (segment, shift)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _trim_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip the prefix and suffix common to all strings in a block, preserving edit distances."""
    remainder = col("rest")
    reversed_remainder = reverse("rest")
    prefix_len = least(
        common_prefix_length(F.min(remainder), F.max(remainder)), F.min("width")
    )
    suffix_len = least(
        common_prefix_length(F.min(reversed_remainder), F.max(reversed_remainder)),
        F.min("width") - prefix_len,
    )
    affix_lengths = entries.groupBy("block").agg(
        prefix_len.alias("head"), (prefix_len + suffix_len).alias("cut")
    )
    trim_len = col("cut")
    trimmed = remainder.substr(col("head") + 1, F.length(remainder) - trim_len)
    return join_aggregates(entries, affix_lengths, "block").withColumns(
        {"rest": trimmed, "width": col("width") - trim_len}
    )


def _block_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to a sub-block per segment it may share with an indexed (`home`) string."""
    remainder, width = col("rest"), col("width")
    shifts_by_length_diff = lit(
        [
            [list(pair) for pair in _segment_shifts(max_edits, diff)]
            for diff in range(max_edits + 1)
        ]
    )
    exploded = entries.withColumn(
        "place", explode(shifts_by_length_diff[F.length(remainder) - width])
    )
    segment = col("place")[0]
    shift = col("place")[1]
    start, end = (
        (width * boundary / (max_edits + 1)).cast("int") + shift
        for boundary in (segment, segment + 1)
    )
    return exploded.filter((start >= 0) & (end <= F.length(remainder))).select(
        xxhash64("block", segment, remainder.substr(start + 1, end - start)).alias(
            "block"
        ),
        "item",
        (col("home") & (shift == 0)).alias("home"),
        concat(left(remainder, start), substr(remainder, end + 1)).alias("rest"),
        (width - (end - start)).alias("width"),
    )
