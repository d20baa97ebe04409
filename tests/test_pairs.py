"""Test pair joins against brute-force results, using input that forces large blocks to split."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from lendlake.operators import blocking, cooccurrence, edit_distance
from lendlake.operators.set_similarity import similar_sets
from lendlake.operators.sets import SetFamily
from lendlake.session import literal_rows
from tests.support import sort_rows, rows_of


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def make_set_family(spark, sets: list[set]) -> SetFamily:
    pairs = [(set_key, item) for set_key, items in enumerate(sets) for item in items]
    return SetFamily.of(literal_rows(spark, pairs, "number int, item int"))


def resolve_pair_names(pairs_df, names_df) -> list[tuple]:
    names = dict(rows_of(names_df))
    return sort_rows(
        (*sorted([names[a], names[b]]), *rest) for a, b, *rest in rows_of(pairs_df)
    )


@pytest.fixture
def counted(monkeypatch):
    """Return a helper that patches a function to record how many pairs each call returns."""

    def spy_on(module, name: str) -> list[int]:
        original, counts = getattr(module, name), []

        def wrapper(*args):
            pairs_df = original(*args)
            counts.append(pairs_df.count())
            return pairs_df

        monkeypatch.setattr(module, name, wrapper)
        return counts

    return spy_on


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_join_matches_brute_force_with_fully_split_blocks(
    spark, max_edits
):
    rng = random.Random(max_edits)
    words = {"".join(rng.choices("ab📚", k=rng.randint(0, 8))) for _ in range(250)}
    rows = [(group, word) for word in words for group in ("g", word[:1])]
    texts_df = literal_rows(spark, rows, "group string, text string")
    pairs_df = edit_distance.edit_distance_self_join(
        texts_df, max_edits, blocking.PairBudget(0, 0)
    )
    expected = [
        (group_a, *sorted([a, b]), distance)
        for (group_a, a), (group_b, b) in combinations(rows, 2)
        if group_a == group_b and (distance := levenshtein(a, b)) <= max_edits
    ]
    text_cols = ["a.text", "b.text"]
    pairs_df = pairs_df.select(
        "a.group", least(*text_cols), greatest(*text_cols), "distance"
    )
    assert rows_of(pairs_df) == sort_rows(expected)


def test_long_common_prefix_keeps_candidate_pairs_bounded(spark, counted):
    rng = random.Random(0)
    codes = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(1500)
    ]
    titles = [
        f"{'annual report ' * 40}{code}, revised"
        for code in [*codes, codes[0][1:] + "!"]
    ]
    texts_df = literal_rows(
        spark, [("g", title) for title in titles], "group string, text string"
    )
    candidate_counts = counted(edit_distance, "candidate_pairs")
    assert rows_of(edit_distance.edit_distance_self_join(texts_df, 2), "distance") == [
        (2,)
    ]
    assert candidate_counts[0] < 5 * len(titles)


@pytest.mark.parametrize(
    ("threshold", "min_size", "budget"),
    [
        (Fraction(1, 2), 5, blocking.PairBudget(0, 0)),
        (Fraction(3, 10), 1, blocking.PairBudget()),
    ],
)
def test_similar_sets(spark, threshold, min_size, budget):
    rng = random.Random(min_size)
    sets = [
        set(rng.sample(range(24), rng.randint(1, 18))) | {100 + n % 90}
        for n in range(120)
    ]
    family = make_set_family(spark, sets)
    pairs_df = similar_sets(family, threshold, min_size, budget=budget, slice_bits=1)
    expected = [
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if min(len(x), len(y)) >= min_size and len(x & y) >= threshold * len(x | y)
    ]
    assert (
        resolve_pair_names(pairs_df, family.sets.select("set_id", "set_key"))
        == expected
    )


@pytest.mark.parametrize("min_shared", [1, 3])
def test_frequent_pairs_with_large_and_small_sets(spark, min_shared):
    rng = random.Random(0)
    sets = [
        set(rng.sample(range(60), rng.choice([1, 2, 4, 5, 6, 20, 55])))
        for _ in range(30)
    ]
    family = make_set_family(spark, sets)
    counts = Counter(pair for items in sets for pair in combinations(sorted(items), 2))
    pairs_df = cooccurrence.frequent_pairs(family, min_shared, large_set=5)
    expected = sort_rows(
        (*pair, count) for pair, count in counts.items() if count >= min_shared
    )
    assert (
        resolve_pair_names(pairs_df, family.items.select("item_id", "item_key"))
        == expected
    )


def test_large_sets_contribute_to_counts_without_generating_pairs(spark, counted):
    all_items = set(range(20_000))
    family = make_set_family(
        spark, [all_items, all_items, *({n, n + 1} for n in range(0, 20_000, 2))]
    )
    tiled_pair_counts = counted(cooccurrence, "pairs_in_tiles")
    pairs_df = cooccurrence.frequent_pairs(family, 3)
    assert rows_of(pairs_df.groupBy("shared").count()) == [(3, 10_000)]
    assert tiled_pair_counts == [0]


def test_tiling_splits_large_block_across_partitions_and_emits_each_pair_once(spark):
    size = 2500
    block_df = literal_rows(
        spark, [(0, item) for item in range(size)], "block long, item long"
    )
    pairs_df = blocking.pairs_in_tiles(block_df, block_df, lit(size), lit(size))
    pair_id = col("a") * size + col("b")
    stats = rows_of(
        pairs_df.groupBy(spark_partition_id()).agg(F.count("*"), F.sum(pair_id))
    )
    _, counts, sums = zip(*stats, strict=True)
    assert (sum(counts), sum(sums)) == (size**2, sum(range(size**2)))
    assert max(counts) < size**2 / 3


def test_set_family_handles_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        "lendlake.operators.sets._hashed", lambda key: xxhash64(key) % 2 * 256
    )
    pairs = [(set_key, item) for set_key in range(12) for item in range(set_key + 1)]
    family = SetFamily.of(
        literal_rows(spark, pairs * 2, "number int, item int"),
        known_sets=literal_rows(
            spark, [(set_key,) for set_key in range(10)] * 2, "number int"
        ),
    )
    joined_df = family.entries.join(family.sets, ["set_id", "set_size"])
    joined_df = joined_df.join(family.items, ["item_id", "item_size"])
    expected = [
        (set_key, item, set_key + 1, 10 - item)
        for set_key, item in pairs
        if set_key < 10
    ]
    assert (
        rows_of(joined_df, "set_key", "item_key", "set_size", "item_size") == expected
    )
    assert (family.set_count, family.entry_count, family.items.count()) == (10, 55, 10)
