"""Tests that the signature join finds the same groups as a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from lendlake.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from lendlake.llm.overlaps import intersection_sizes
from lendlake.llm.partenum import PartEnum
from lendlake.llm.queries import near_duplicate_components
from tests.llm.support import (
    make_docs_df,
    id_sort_key,
    edge_case_docs,
    generate_text,
    split_words,
)
from tests.support import assert_rows, rows_of


def expected_components(
    docs, width: int = 5, threshold_percent: int = 75
) -> list[tuple]:
    """Return the expected `(doc_id, shingle count, component ID, link count)` for each row."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    for row, (_, text, *_) in enumerate(docs):
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(row)
    labels, link_counts = list(range(len(docs))), Counter()
    overlaps = Counter(
        pair for rows in inverted_index.values() for pair in combinations(rows, 2)
    )
    for (a, b), overlap in overlaps.items():
        if 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts.update((a, b))
            labels = [labels[a] if label == labels[b] else label for label in labels]
    component_ids = {}
    for doc, label in sorted(
        zip(docs, labels), key=lambda pair: id_sort_key(pair[0][0])
    ):
        component_ids.setdefault(label, doc[0])
    return [
        (doc[0], len(shingle_sets[n]), component_ids[labels[n]], link_counts[n])
        for n, doc in enumerate(docs)
    ]


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate clusters of randomly edited documents, many near the similarity threshold."""
    rng = random.Random(seed)
    word_lists = [
        split_words(generate_text((seed, size), size)) for size in (6, 12, 34, 66, 70)
    ]
    for edit_index in range(350):
        words = list(rng.choice(word_lists))
        position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[position : position + rng.randint(0, 3)] = split_words(
            generate_text(edit_index % 60, rng.randint(0, 9))
        )
        word_lists.append(words)
    return list(
        enumerate(" ".join(words) for words in rng.sample(word_lists, len(word_lists)))
    )


def test_components_match_all_pairs_comparison(spark, corpus):
    corpus_dir, docs = corpus
    actual = near_duplicate_components(spark, corpus_dir).drop("component_size")
    assert_rows(actual, [row[:3] for row in expected_components(docs)])


@pytest.mark.parametrize(
    ("width", "scheme", "tile"),
    [(5, PartEnum(), 2048), (2, PartEnum(90, 4, 2), 1 << 19)],
)
def test_finds_all_links_across_tiles_and_batches(spark, width, scheme, tile):
    docs = [*generate_near_duplicates(width), (900, None), (901, "")]
    size_options = {"tile_shingles": tile, "batch_bytes": 9000}
    groups = near_duplicate_groups(
        make_docs_df(spark, docs),
        shingle_words=width,
        scheme=scheme,
        count_links=True,
        **size_options
    )
    expected = expected_components(docs, width, scheme.percent)
    assert 20 < len({component for *_, component, _ in expected}) < 300
    assert_rows(
        groups.select("doc_id", "n_shingles", "component_id", "n_links"), expected
    )


@pytest.mark.parametrize(
    "scheme", [PartEnum(), PartEnum(50, 4, 2), PartEnum(100, 1, 0)]
)
def test_sets_at_threshold_share_signature_regardless_of_element_counts(scheme):
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 140), 511, 512, 513, 683] * 6:
        elements = rng.integers(0, 2**64, union_size, np.uint64)
        counts = rng.integers(2, 4, union_size)
        hamming_distance = union_size * (100 - scheme.percent) // 100
        num_left_only = rng.choice(
            [0, hamming_distance, rng.integers(hamming_distance + 1)]
        )
        counts[
            num_left_only : union_size - hamming_distance + num_left_only
        ] += rng.integers(3)
        set_slices = (
            slice(0, union_size - hamming_distance + num_left_only),
            slice(num_left_only, union_size),
        )
        assert np.intersect1d(
            *(scheme.signatures(elements[s], counts[s]) for s in set_slices)
        ).size


def test_common_passage_yields_no_signatures_for_otherwise_unique_sets():
    elements = np.random.default_rng(0).integers(0, 2**64, 400, np.uint64)
    assert not PartEnum().signatures(elements, np.repeat([1, 9999], 200)).size


def test_intersection_sizes_across_multiple_matrix_products():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 5000, size)) for size in (1, 40, 900, 3000, 4000)]
    overlaps = intersection_sizes(sets)
    for a, b in combinations(range(len(sets)), 2):
        assert overlaps[a, b] == overlaps[b, a] == np.intersect1d(sets[a], sets[b]).size


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs = make_docs_df(spark, edge_case_docs())
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [doc_id for (doc_id,) in rows_of(deduplicated, "doc_id")] == [
        None,
        -9,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        8,
        2**40,
    ]
