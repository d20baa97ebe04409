"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots, each holding one fixed-size block of words. Slot n maps to the n-th
van der Corput point and is assigned to the source whose cumulative weight interval contains that
point. As a result, every contiguous range of slots approximates the weights, as does the full mix.
A source's k-th slot receives the k-th block of its shuffled documents.

All ranks and running sums are computed over range partitions, so neither a very large source nor a
very large number of sources ends up in a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    conv,
    explode,
    greatest,
    isnull,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_count,
    reverse,
    sequence,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from lendlake.llm.corpus import (
    WORD,
    doc_id,
    deduplicate_by_key,
    row_key,
    text_or_empty,
    join_doc_results,
)
from lendlake.operators.joins import join_aggregates
from lendlake.operators.scans import OrderedGroups, sum_before
from lendlake.session import shuffle_partitions
from lendlake.sources.scratch import materialize, materialize_with_metrics

# Bin size, in blocks, used to turn the range join of points to sources into an equi-join.
_CELL = 256


@dataclass(frozen=True)
class Mix:
    """A plan for mixing sources.

    `sources` has `source`, `source_size`, `weight` and `target`. `schedule` has one row per
    document segment in a block: `length` words from word `start`, at `offset` in the block of
    `slot`, in the source's given `epoch`. Slot indices are below `n_slots`; some are unused.
    """

    sources: DataFrame
    schedule: DataFrame
    n_slots: int
    _docs: DataFrame
    _sizes: DataFrame

    def usage(self) -> DataFrame:
        """Return `(doc_id, source, size, source_size, target, taken)` for every input row.

        `taken` is the number of words sampled from the document, including repeats.
        """
        sampled = self.schedule.groupBy("row").agg(F.sum("length").alias("taken"))
        return (
            join_aggregates(
                self._sizes.join(sampled, "row", "left"), self.sources, "source"
            )
            .withColumn("taken", zeroifnull("taken"))
            .select("doc_id", "source", "size", "source_size", "target", "taken")
        )

    def documents(self) -> DataFrame:
        """Return whole documents with all their columns, in schedule order and once per epoch.

        The document truncated by a source's target is included if at least half of it fits.
        """
        doc_epochs = (
            self.schedule.groupBy("row", "epoch", "doc_id", "row_key", "size")
            .agg(
                F.min(struct("slot", "offset")).alias("place"),
                F.sum("length").alias("taken"),
            )
            .filter(2 * col("taken") >= col("size"))
            .select("doc_id", "row_key", "place")
        )
        key = row_key("source")
        joined, result_col = join_doc_results(
            deduplicate_by_key(self._docs, key), doc_epochs, key
        )
        position = col(result_col)["place"]
        n_partitions = shuffle_partitions(joined.sparkSession)
        # Slots are evenly filled, so range partitioning needs no sampling.
        partition_id = (position["slot"] / self.n_slots * n_partitions).cast("int")
        return (
            joined.repartitionById(n_partitions, partition_id)
            .sortWithinPartitions(position)
            .drop(result_col)
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> Mix:
    """Plan a mix of `budget` times the corpus word count, allocated by `weights(source, weight)`.

    Each source is capped at `max_epochs` times its size, and the excess is redistributed among the
    others by weight. Each source contributes its target, rounded to a whole word, so its last block
    may be partial. Sources without a positive weight contribute nothing, and null is treated as a
    regular source. Texts with no words are never sampled, and duplicate rows count as separate
    documents. The mix depends only on the rows and the seed, not on row order or partitioning.
    """
    sizes = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"),
            doc_id(),
            row_key("source").alias("row_key"),
            col("source").cast("string").alias("source"),
            regexp_count(text_or_empty(), lit(WORD)).cast("long").alias("size"),
        )
    )
    sources = _allocate_targets(sizes, weights, budget, max_epochs)
    quotas = sources.select(
        "source", "source_size", F.round("target").cast("long").alias("quota")
    )
    quotas = quotas.filter(col("quota") > 0)
    slots, n_slots = _assign_slots(quotas, block_words)
    schedule = join_aggregates(
        _build_blocks(sizes, quotas, block_words, seed), slots, ["source", "block"]
    )
    return Mix(sources, schedule.drop("block"), n_slots, docs, sizes)


def cyclic_weights(docs: DataFrame, period: int = 3) -> DataFrame:
    """Assign weights 1, 2, ... `period`, 1, 2, ... to sources in code point order, nulls last."""
    sources = docs.select(col("source").cast("string").alias("source")).distinct()
    flagged = sources.withColumn("last", isnull("source"))
    ranked = OrderedGroups.of(flagged, [], ["last", "source"]).scan(
        rank=sum_before(lit(1))
    )
    return ranked.select("source", (col("rank") % period + 1).alias("weight"))


def _allocate_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by water-filling in a single scan.

    Sort the sources by the level at which they reach their cap. For each source, assume all earlier
    ones are capped and compute the remaining words per unit of remaining weight. The maximum of
    these ratios is the water level that exhausts the budget.
    """
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = join_aggregates(
        source_sizes, source_weights, "source", "left"
    ).withColumns(
        {"weight": greatest("weight", lit(0.0)), "cap": col("source_size") * max_epochs}
    )
    sources, total_words, total_weight = materialize_with_metrics(
        sources, zeroifnull(F.sum("source_size")), zeroifnull(F.sum("weight"))
    )
    active = sources.filter(col("weight") > 0).withColumn(
        "dry_at", col("cap") / col("weight")
    )
    prefix_sums = OrderedGroups.of(active, [], ["dry_at", "source"]).scan(
        spent=sum_before(col("cap")), served=sum_before(col("weight"))
    )
    words_left = budget * total_words - col("spent")
    weight_left = total_weight - col("served")
    level = (
        prefix_sums.agg(F.max(try_divide(words_left, weight_left))).first()[0] or 0.0
    )
    return sources.withColumn("target", least("cap", col("weight") * level)).drop("cap")


def _assign_slots(quotas: DataFrame, block_words: int) -> tuple[DataFrame, int]:
    """Return the `(slot, source, block)` assignments and the total number of slots.

    The slot count is a power of two, so the points form a permutation and each source gets exactly
    one slot per block. Slots whose points fall beyond the last source's interval are unused.
    """
    block_counts = quotas.select(
        "source", _ceil_div(col("quota"), lit(block_words)).alias("blocks")
    )
    intervals, n_blocks = materialize_with_metrics(
        OrderedGroups.of(block_counts, [], ["source"]).scan(
            low=sum_before(col("blocks"))
        ),
        zeroifnull(F.sum("blocks")),
    )
    low = col("low")
    high = col("low") + col("blocks") - 1
    bins = intervals.withColumn(
        "cell", explode(sequence(_div(low, _CELL), _div(high, _CELL)))
    )

    n_bits = max(n_blocks - 1, 1).bit_length()
    bit_reversed = conv(reverse(lpad(F.bin("id"), n_bits, "0")), 2, 10).cast("long")
    points = quotas.sparkSession.range(1 << n_bits).select(
        col("id").alias("slot"), bit_reversed.alias("point")
    )
    assigned = (
        points.withColumn("cell", _div(col("point"), _CELL))
        .join(bins, "cell")
        .filter(col("point").between(low, high))
        .select("slot", "source")
    )
    ranked = OrderedGroups.of(assigned, ["source"], ["slot"]).scan(
        block=sum_before(lit(1))
    )
    return ranked, 1 << n_bits


def _build_blocks(
    sizes: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents per epoch and split them into blocks up to its quota."""
    epochs = sequence(lit(0), _ceil_div(col("quota"), col("source_size")) - 1)
    doc_epochs = (
        join_aggregates(sizes.filter(col("size") > 0), quotas, "source")
        .withColumn("epoch", explode(epochs))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "row_key"))
        .drop("source_size")
    )
    shuffled = OrderedGroups.of(
        doc_epochs, ["source"], ["epoch", "draw", "doc_id", "row"]
    )
    doc_start = col("first")
    doc_end = least(col("first") + col("size"), "quota")
    blocks = sequence(_div(doc_start, block_words), _div(doc_end - 1, block_words))
    block_start = col("block") * block_words
    segment_start = greatest(doc_start, block_start)
    return (
        shuffled.scan(first=sum_before(col("size")))
        .filter(doc_start < col("quota"))
        .withColumn("block", explode(blocks))
        .withColumns(
            {
                "offset": segment_start - block_start,
                "start": segment_start - doc_start,
                "length": least(doc_end, block_start + block_words) - segment_start,
            }
        )
        .drop("first", "quota", "draw")
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    """Divide `dividend` by `divisor`, rounding up."""
    return _div(dividend + divisor - 1, divisor)
