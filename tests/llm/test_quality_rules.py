"""Tests for boilerplate removal and text statistics on synthetic pages."""

from collections import Counter
from itertools import product

import pytest

from lendlake.llm.corpus import text_or_empty
from lendlake.llm.quality_rules import (
    LineLimits,
    remove_frequent_lines,
    text_statistics,
)
from lendlake.llm.queries import quality_report
from tests.llm.support import write_corpus, make_docs_df, generate_text, split_words
from tests.support import assert_rows, rows_of


def expected_statistics(text: str | None, window: int = 5) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [
        tuple(words[start : start + window]) for start in range(len(words) - window + 1)
    ]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(window)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    repeated_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        repeated_lines,
        len(repeated_positions),
        failed,
    )


def assert_statistics(spark, folder, docs):
    report_df = quality_report(spark, folder)
    assert_rows(
        report_df.select(report_df.columns[:7]),
        [(d[0], *expected_statistics(d[1])) for d in docs],
    )
    return report_df


def test_statistics_match_reference_and_clean_documents_are_kept(spark, corpus):
    outcome_counts = Counter(
        rows_of(assert_statistics(spark, *corpus), "base_failed", "kept")
    )
    assert outcome_counts[True, True] == 0
    assert outcome_counts[False, False] <= 0.01 * outcome_counts.total()


def test_statistics_for_all_short_repetition_patterns(spark, tmp_path):
    texts = [
        " ".join(text)
        for size in range(12)
        for text in product(["a", "b#\n"], repeat=size)
    ]
    docs = list(enumerate(texts))
    assert_statistics(spark, write_corpus(spark, tmp_path, docs), docs)


@pytest.mark.parametrize("window", [1, 2, 3, 8, 11])
def test_statistics_with_custom_window_sizes(spark, window):
    texts = [
        None,
        " \t",
        *(f"{generate_text(1, n)} between  {generate_text(1, n)}" for n in range(14)),
    ]
    counts = text_statistics(text_or_empty(), window).alias("counts")
    stats_df = make_docs_df(spark, list(enumerate(texts))).select("doc_id", counts)
    expected = [
        (n, *expected_statistics(text, window)[:5]) for n, text in enumerate(texts)
    ]
    assert_rows(stats_df.select("doc_id", "counts.*"), expected)


def test_line_is_removed_only_from_hosts_where_it_is_frequent(scattered):
    def make_page(doc_id: int, host: str | None) -> tuple:
        return doc_id, f"Page {doc_id}\t OF 7 \n\n{generate_text(doc_id, 15)}", host

    docs = [
        *(make_page(n, None) for n in range(4)),
        *(make_page(n, "few") for n in range(4, 7)),
    ]
    limits = LineLimits(max_documents=3, max_share=1)
    cleaned_df = remove_frequent_lines(make_docs_df(scattered, docs), limits=limits)
    expected = [
        (
            n,
            text if host else f"\n{generate_text(n, 15)}",
            0 if host else 4,
            False,
            "extra",
        )
        for n, text, host in docs
    ]
    columns = ("doc_id", "clean_text", "n_removed_words", "depleted", "row_key")
    assert_rows(cleaned_df.select(*columns), expected)


def test_small_host_uses_share_threshold(spark):
    docs = [
        (n, f"menu\n{generate_text(n, 20)}", "small" if n < 5 else "large")
        for n in range(10)
    ]
    docs += [(n, generate_text(n, 20), "large") for n in range(10, 60)]
    modified_df = remove_frequent_lines(make_docs_df(spark, docs)).filter(
        "n_removed_lines = 1"
    )
    assert rows_of(modified_df, "doc_id") == [(n,) for n in range(5)]


def test_repeated_lines_within_document_and_duplicate_rows_count_once(spark):
    docs = [(1, "refrain\n" * 30)] * 30
    assert (
        rows_of(remove_frequent_lines(make_docs_df(spark, docs)), "n_removed_lines")
        == [(0,)] * 30
    )


def test_mostly_boilerplate_documents_are_flagged_as_depleted(spark):
    body_word_counts = {0: 0, 1: 9, 2: 19, None: 20, 4: 200}
    docs = [
        (n, generate_text("footer", 60) + generate_text(n, count))
        for n, count in body_word_counts.items()
    ]
    cleaned_df = remove_frequent_lines(
        make_docs_df(spark, [*docs, (5, None), (6, "short")])
    )
    assert rows_of(cleaned_df.filter("depleted"), "doc_id") == [(0,), (1,), (2,)]
    assert cleaned_df.count() == 7
