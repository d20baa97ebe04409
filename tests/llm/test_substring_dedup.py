"""Suffix-array deduplication matches a brute-force search for previously seen substrings."""

import os
import random
import re
from hashlib import sha256
from itertools import pairwise

import pytest

from lendlake.llm.bwt import build_suffix_index
from lendlake.llm.queries import repeated_substring_report
from lendlake.llm.substring_dedup import remove_repeated_substrings
from tests.llm.support import make_docs_df, id_sort_key
from tests.support import assert_rows, rows_of


def expected_removals(docs, window: int) -> list[tuple]:
    """Return `(doc_id, byte count, removed spans, retained bytes)` for each row."""
    texts = [(doc[0], (doc[1] or "").encode()) for doc in docs]
    first_positions = {}
    results = []
    for doc_id, text in texts:
        for start in range(len(text) - window + 1):
            substring = text[start : start + window]
            position = (id_sort_key(doc_id), start)
            first_positions[substring] = min(
                first_positions.get(substring, position), position
            )
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if first_positions[text[start : start + window]] < (
                id_sort_key(doc_id),
                start,
            ):
                removal_mask[start : start + window] = b"x" * window
        retained = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(text),
                [run.span() for run in re.finditer(b"x+", removal_mask)],
                retained,
            )
        )
    return results


@pytest.mark.parametrize("chunk", [1, 3, 16, 1000])
def test_index_has_sorted_suffixes_and_correct_lcp_array(tmp_path, chunk):
    rng = random.Random(chunk)
    for alphabet in (b"a", b"ab", b"\x00a\xf4") * 5:
        strings = [bytes(rng.choices(alphabet, k=rng.randint(0, 14))) for _ in range(8)]
        strings += [b"ab" * 150] * (chunk == 1000)
        index = build_suffix_index(strings, str(tmp_path), chunk)
        suffixes = [
            strings[string_id][start:]
            for string_id, start in zip(index.string, index.start)
        ]
        assert suffixes == sorted(
            text[start:] for text in strings for start in range(len(text))
        )
        assert len(set(zip(index.string, index.start))) == len(suffixes)
        expected_lcp = [
            len(os.path.commonprefix(pair)) for pair in pairwise([b"", *suffixes])
        ]
        assert index.lcp.tolist() == expected_lcp
    assert not list(tmp_path.iterdir())


def test_report_matches_brute_force_search(spark, corpus):
    folder, docs = corpus
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for doc_id, size, spans, retained in expected_removals(docs, 100)
    ]
    assert_rows(repeated_substring_report(spark, folder), expected)


@pytest.mark.parametrize(
    ("window", "crowd"), [(8, 10**6), (21, 10**6), (21, 3), (50, 40)]
)
def test_removes_overlapping_and_frequent_repeats_across_batches(
    scattered, window, crowd
):
    rng = random.Random(window)
    fragments = ["".join(rng.choices("abé\0", k=rng.randint(1, 25))) for _ in range(9)]
    docs = [
        (rng.randrange(60), "".join(rng.choices(fragments, k=n % 15)))
        for n in range(90)
    ]
    deduped_df = remove_repeated_substrings(
        make_docs_df(scattered, docs), window, batch_bytes=2000, crowd=crowd
    )
    expected = [
        (
            doc_id,
            size,
            [start for start, _ in spans],
            [end for _, end in spans],
            retained,
        )
        for doc_id, size, spans, retained in expected_removals(docs, window)
    ]
    assert_rows(
        deduped_df.select("doc_id", "n_bytes", "spans.start", "spans.end", "kept"),
        expected,
    )


def test_splitting_multibyte_character_produces_valid_utf8(spark):
    docs_df = make_docs_df(spark, [(1, "0123456789é"), (2, "0123456789è!")])
    texts = rows_of(remove_repeated_substrings(docs_df, 10), "doc_id", "text")
    assert texts == [(1, "0123456789é"), (2, "�!")]
