"""Source mixing meets its targets, both overall and in every prefix of the output."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lendlake.llm.mixing import cyclic_weights, mix_sources
from lendlake.llm.queries import source_mix
from lendlake.session import literal_rows
from tests.llm.support import make_docs_df, generate_text, split_words
from tests.support import assert_rows, rows_of

DOCS = [(n, generate_text(n, 5 + n % 40), "aabc"[n % 4]) for n in range(400)]


def weights(spark, **source_weights: float):
    return literal_rows(spark, source_weights.items(), "source string, weight double")


def expected_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {source: n % 3 + 1 for n, source in enumerate(sources)}
    capped_targets = {}
    while True:
        scale = (sizes.total() - sum(capped_targets.values())) / (
            sum(uncapped_weights.values()) or 1
        )
        over_cap = [
            source
            for source, w in uncapped_weights.items()
            if w * scale > 3 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: w * scale for source, w in uncapped_weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3.0 * sizes[source]
            del uncapped_weights[source]


def test_each_source_meets_target_word_count(spark, corpus):
    folder, docs = corpus
    sizes, sampled_by_source = Counter(), Counter()
    for _, text, source in docs:
        sizes[source] += len(split_words(text))
    targets = expected_targets(sizes)
    mix_df = source_mix(spark, folder)
    expected = [
        (n, len(split_words(text)), sizes[source], targets[source], source)
        for n, text, source in docs
    ]
    assert_rows(mix_df.drop("taken"), expected)
    for source, size, sampled_words in rows_of(mix_df, "source", "size", "taken"):
        assert 0 <= sampled_words <= 3 * size
        sampled_by_source[source] += sampled_words
    assert all(
        abs(sampled_by_source[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_blocks_have_equal_size_and_prefixes_approximate_weights(scattered):
    shares = {"a": 0.1, "b": 0.3, "c": 0.6}
    mix = mix_sources(
        make_docs_df(scattered, DOCS), weights(scattered, **shares), block_words=10
    )
    blocks = rows_of(mix.schedule.groupBy("slot", "source").agg(F.sum("length")))
    assert len({slot for slot, _, _ in blocks}) == len(blocks) > 900
    assert sum(size != 10 for _, _, size in blocks) <= len(shares)
    running_counts = Counter()
    for count, (_, source, _) in enumerate(blocks, start=1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - share * count) < 5
            for name, share in shares.items()
        )


def test_mix_depends_on_seed_not_partitioning(spark, scattered):
    def collect_usage(session, docs, seed: int) -> list[tuple]:
        docs_df = make_docs_df(session, docs, partitions=2 + seed)
        return rows_of(mix_sources(docs_df, cyclic_weights(docs_df), seed=seed).usage())

    assert (
        collect_usage(spark, DOCS, 0)
        == collect_usage(scattered, DOCS[::-1], 0)
        != collect_usage(spark, DOCS, 1)
    )


def test_whole_documents_are_returned_in_mix_order(scattered):
    docs_df = make_docs_df(scattered, [*DOCS, DOCS[3]])
    mix = mix_sources(
        docs_df, weights(scattered, b=1.0, c=50.0, unknown=4.0), block_words=100
    )
    mixed_df = mix.documents()
    assert mixed_df.columns == docs_df.columns
    rows = mixed_df.collect()
    repeats = Counter(row.doc_id for row in rows if row.source == "c")
    assert repeats == {n: 6 if n == 3 else 3 for n in range(3, 400, 4)}
    for half in (rows[: len(rows) // 2], rows[len(rows) // 2 :]):
        source_counts = Counter(row.source for row in half)
        assert source_counts["a"] == 0 and source_counts["b"] / len(
            half
        ) == pytest.approx(0.21, abs=0.05)
